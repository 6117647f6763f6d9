"""Tests for quarantine replay, external result imports, the change feed and log compaction."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest

from scoreboard.cli import main
from scoreboard.errors import (
    ChecksFailed,
    InvalidArgument,
    MissingColumns,
    UnsupportedColumns,
)
from scoreboard.jobs import change_feed, compaction, imports
from scoreboard.plans.history import History
from scoreboard.plans.mapped import ColumnMapping, build_entity_leaderboards
from scoreboard.session import session_settings
from scoreboard.sources import files
from scoreboard.sources.inputs import parse_messages
from scoreboard.streaming.runner import FEED_SCHEMA
from tests.helpers import (
    PowerCut,
    get_parquet_mtimes,
    make_df,
    make_inputs,
    plan_of,
    tuples,
)


def test_quarantine_replay_recovers_day_first_dates_idempotently(
    spark, warehouse, tmp_path, capsys
):
    races = [
        "1,1999-02-01",
        "1,01/01/1990",
        "2, 03/04/1999 ",
        "2,04/05/1999",
        "3,1999-06-01",
    ]
    csv_lines = {
        "races": ["raceId,date", *races, "4,31/02/1999"],
        "constructors": ["constructorId,name", "1,Alder"],
        "constructor_results": [
            "raceId,constructorId,points",
            *("1,1,2", "2,1,3", "2,1,4", "3,1,8", "4,1,9"),
        ],
    }
    for dataset, lines in csv_lines.items():
        (tmp_path / f"{dataset}.csv").write_text("\n".join(lines))
    options = ["--csv", str(tmp_path), "--root", warehouse.root]
    replay_command = ["replay-quarantine", *options, "--date-format", "DD/MM/YYYY"]
    assert main(["full-refresh", *options]) == 0
    capsys.readouterr()
    assert main(replay_command) == 0
    # A result is quarantined once per matching race row with no valid date. Race 1 must keep its date.
    expected_metrics = {"races_repaired": 1, "rows_released": 4, "rows_left": 2}
    assert json.loads(capsys.readouterr().out) == expected_metrics
    gold_rows = tuples(warehouse.gold.read(), "month(m)", "points_m", "mom_growth")
    assert gold_rows == [(2, 2, None), (4, 4, 1), (6, 8, 1)]
    quarantined = spark.read.parquet(warehouse.path("quarantine", "month_layer"))
    assert tuples(quarantined, "race_id") == [(1,), (4,)]

    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert (
        main(replay_command) == 0
        and get_parquet_mtimes(warehouse.root) == mtimes_before
    )
    assert main([*replay_command[:-1], "DD/MM"]) == 1


@pytest.fixture
def foreign_bronze(spark):
    return spark.sql("""SELECT * FROM VALUES
             ('R1', TIMESTAMP '2021-03-31 23:30:00-05:00', 'A17', 'Alder', 2),
             ('R2', TIMESTAMP '2021-04-01 00:30:00-05:00', 'A17', 'Alder', 3),
             ('R2', TIMESTAMP '2021-04-01 00:30:00-05:00', 'B2', 'Birch', 1)
           AS bronze(race_id, race_date, constructor_id, constructor_name, points)""")


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_bronze_import_preserves_string_ids_and_source_local_time(
    spark, warehouse, foreign_bronze, tmp_path, session_zone
):
    foreign_bronze.write.parquet(path := str(tmp_path / "foreign"))
    command = ["import-bronze", "--bronze", path, "--zone", "America/Chicago"]
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert main([*command, "--root", warehouse.root, "--split-by", "month"]) == 0
    assert tuples(
        warehouse.gold.read(), "constructor_id", "month(m)", "mom_growth"
    ) == [
        ("A17", 3, None),
        ("A17", 4, 0.5),
        ("B2", 4, None),
    ]


def test_import_errors_identify_invalid_column_or_time_zone(
    warehouse, foreign_bronze, tmp_path
):
    error_cases = {
        MissingColumns: (foreign_bronze.drop("points"), "points"),
        UnsupportedColumns: (
            foreign_bronze.withColumn("race_date", foreign_bronze["points"]),
            r"race_date \(int\)",
        ),
    }
    for error_type, (df, pattern) in error_cases.items():
        df.write.parquet(path := str(tmp_path / error_type.__name__))
        with pytest.raises(error_type, match=pattern):
            imports.run_import(path, "UTC", warehouse)
    with pytest.raises(InvalidArgument, match="Mars"):
        imports.run_import(path, "Mars/Olympus", warehouse)


def test_column_mapping_supports_string_ids_and_requires_unit_for_numeric_dates(spark):
    sales = make_df(
        spark, "o string, shop string, x double", [("a", "A17", 1.0), ("a", "B2", 2.0)]
    )
    orders = make_df(spark, "o string, at long", [("a", 1_600_000_000)])
    columns = {
        "event": "o",
        "entity": "shop",
        "score": "x",
        "event_key": "o",
        "date": "at",
    }
    with pytest.raises(UnsupportedColumns, match="ticks_per_second"):
        ColumnMapping(**columns).inputs(sales, orders)
    leaderboards = build_entity_leaderboards(
        ColumnMapping(**columns, ticks_per_second=1).inputs(sales, orders)
    )
    assert tuples(leaderboards, "ym", "pos", "entity_id") == [
        ("2020-09", 1, "B2"),
        ("2020-09", 2, "A17"),
    ]


def test_consolidation_merges_archive_and_official_history_by_resolved_id(
    spark, warehouse
):
    teams = [(1, "Alder Racing"), (2, "Birch A"), (3, "Birch B")]
    inputs = make_inputs(spark, [(1, 1, "4")], [(1, "2020-01-05")], teams)
    archive = make_df(
        spark,
        "race_id long, constructor_id long, constructor_name string, points string, m string",
        [
            (1, 1, "Sponsor Alder", "1", "2020-01-01"),
            (1, None, "alder racng", "2", "2020-01-01"),
            (2, None, "ALDER RACING", "3", "2020-03-01"),
            (2, None, "Birch C", "9", "2020-03-01"),
            (2, 7, "Unlisted", "-1", "2020-03-01"),
        ],
    ).selectExpr("*", "m AS race_date")
    imports.run_consolidation(
        History(inputs).scores, archive, inputs.constructors, warehouse
    )
    assert tuples(warehouse.table(imports.CONSOLIDATED_GOLD).read()) == [
        (1, "Alder Racing", date(2020, 1, 1), 4, 2, 6, None),
        (1, "Alder Racing", date(2020, 3, 1), None, 3, 3, -0.5),
        (7, None, date(2020, 3, 1), None, None, None, None),
    ]


def test_change_feed_tracks_voided_and_reinstated_result(spark, warehouse):
    races = [(1, "2001-01-05"), (2, "2002-01-05"), (3, "2020-01-05")]
    history = History(
        make_inputs(spark, [(1, 1, "2"), (2, 1, "4"), (3, 1, "8")], races, [])
    )
    # (kind, points, day issued, day received). The second event is stale; the last two cancel out.
    events = [("void", None, 5, 10), ("score", "9", 4, 11), ("score", "1", 6, 12)]
    events += [("score", "7", 7, 13), ("score", "1", 8, 13)]
    messages = [
        (n, 2, 1, kind, points, datetime(2025, 1, issued), datetime(2025, 1, received))
        for n, (kind, points, issued, received) in enumerate(events)
    ]
    feed = parse_messages(make_df(spark, FEED_SCHEMA, messages))
    changes = change_feed.gold_changes(history.scores, feed, history.dates)
    stored_changes = change_feed.get_change_table(warehouse).replace(changes)
    assert tuples(
        stored_changes, "day(received_day)", "year(m)", *stored_changes.columns[3:]
    ) == [
        (10, 2002, "delete", 4, None, 1, None),
        (10, 2020, "update", 8, 8, 1, 3),
        (12, 2002, "insert", None, 1, None, -0.5),
        (12, 2020, "update", 8, 8, 3, 7),
    ]
    later_changes = change_feed.read_changes_after(warehouse, date(2025, 1, 10))
    assert later_changes.count() == 2 and "GreaterThan(received_day" in plan_of(
        later_changes
    )


@pytest.fixture
def messages(spark):
    timestamps = [datetime(2025, 1, 20) + timedelta(hours=n) for n in range(500)]
    rows = [
        (n, n % 7, None, "note", str(n), None, ts) for n, ts in enumerate(timestamps)
    ]
    june_row = (999, 1, 1, "score", "1", None, datetime(2025, 6, 1))
    return make_df(spark, FEED_SCHEMA, [*rows, *rows[:9], june_row])


def test_compaction_recovers_from_crash_and_skips_compacted_partitions(
    spark, messages, tmp_path
):
    compaction.append_daily_files(messages, log_path := str(tmp_path / "log"))
    june_mtimes = get_parquet_mtimes(f"{log_path}/received_m=2025-06-01")
    moves = iter([files.move] * 4 + [mock.Mock(side_effect=PowerCut)])
    with mock.patch.object(
        files, "move", lambda *args: next(moves)(*args)
    ), pytest.raises(PowerCut):
        compaction.run_compaction(spark, log_path)
    metrics = compaction.run_compaction(spark, log_path)
    assert (metrics["files_after"], metrics["months_rewritten"]) == (3, 0)
    assert tuples(spark.read.parquet(log_path).drop("received_m")) == tuples(
        messages.distinct()
    )
    assert get_parquet_mtimes(f"{log_path}/received_m=2025-06-01") == june_mtimes


def test_compaction_splits_files_by_target_size_and_is_idempotent(
    spark, messages, tmp_path
):
    compaction.append_daily_files(messages, log_path := str(tmp_path / "log"))
    metrics = compaction.run_compaction(spark, log_path, target_bytes=5_000)
    assert 3 < metrics["files_after"] < metrics["files_before"] == 22
    assert (
        compaction.run_compaction(spark, log_path, target_bytes=5_000)[
            "months_rewritten"
        ]
        == 0
    )


def test_compaction_rejects_conflicting_duplicates(spark, messages, tmp_path):
    conflicting = messages.limit(1).withColumn("kind", messages["points"])
    compaction.append_daily_files(
        messages.union(conflicting), log_path := str(tmp_path / "log")
    )
    mtimes_before = get_parquet_mtimes(log_path)
    with pytest.raises(ChecksFailed, match="same_messages"):
        compaction.run_compaction(spark, log_path)
    assert get_parquet_mtimes(log_path) == mtimes_before and not list(
        Path(log_path).glob("_previous/*")
    )
