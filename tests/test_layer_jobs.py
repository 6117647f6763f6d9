"""Tests for the rules and failure modes of the layer jobs. The invalid values are synthetic."""

import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoreboard.errors import (
    ChecksFailed,
    EmptyMonthError,
    InvalidArgument,
    EmptyOverwriteError,
    MissingColumns,
)
from scoreboard.jobs import exports, layers, reports
from scoreboard.plans.history import History, StoredHistory
from scoreboard.plans.layers import with_month, to_bronze, to_gold, to_silver
from scoreboard.plans.leaderboards import get_leaderboard, leaderboards_from_history
from scoreboard.sources.inputs import InputTables, parse_results
from scoreboard.sources.warehouse import BRONZE, MONTH_LAYER, SILVER
from tests.helpers import (
    get_parquet_mtimes,
    folders_summarized,
    make_df,
    make_inputs,
    plan_of,
    power_cut_while_publishing,
    tuples,
)

RACES = [(1, "2020-01-05"), (2, "2021-03-31T23:30:00-05:00")]
TEAMS = [(1, "Alder"), (2, "NA")]
VALID_RESULTS = [(1, 1, "10"), (2, 1, "15"), (2, 2, "oops")]
ARCHIVE_SCHEMA = (
    "race_id long, race_date string, constructor_id long, constructor_name string, "
    "points string, m string"
)


def test_lenient_run_cleans_data_and_reconciles_row_counts(spark, warehouse):
    results = [
        *[(1, 1, points) for points in ("9", "10", None)],
        *[(1, 2, points) for points in ("-5", "\\N")],
        *[(2, 1, points) for points in ("-5", "3")],
        (404, 1, "7"),
    ]
    assert layers.run_bronze(make_inputs(spark, results, RACES, TEAMS), warehouse) == {
        "n_rows": 8,
        "missing_points": 2,
        "missing_dates": 1,
    }
    month_metrics = {
        "n_months": 2,
        "first_m": date(2020, 1, 1),
        "last_m": date(2021, 3, 1),
    }
    silver_metrics = {
        "n_rows": 3,
        "dropped": 4,
        "neg_points_found": 1,
        "missing_points": 1,
        "missing_constructor_name": 1,
        **month_metrics,
    }
    assert layers.run_silver(warehouse) == {
        "source": "bronze",
        "quarantined": 1,
        **silver_metrics,
    }
    quarantined = spark.read.parquet(warehouse.path("quarantine", "silver"))
    assert tuples(quarantined, "race_id", "reason") == [(404, "missing_date")]

    assert layers.run_month_layer(warehouse) == {
        "n_rows": 7,
        "quarantined": 1,
        **month_metrics,
    }
    undated = spark.read.parquet(warehouse.path("quarantine", "month_layer"))
    assert tuples(undated, "race_id") == [(404,)]
    assert layers.run_silver(warehouse) == {
        "source": "month_layer",
        "quarantined": 0,
        **silver_metrics,
    }

    assert layers.run_gold(warehouse) == {
        "n_rows": 3,
        "n_keys": 3,
        "split_keys": 0,
        **month_metrics,
    }
    silver_view = spark.sql("SELECT race_id, constructor_id, points FROM silver")
    assert tuples(silver_view) == [(1, 1, 10.0), (1, 2, None), (2, 1, 3.0)]


def test_each_layer_is_validated_and_counted_in_one_pass(spark, warehouse):
    results = [
        *VALID_RESULTS,
        *VALID_RESULTS,
        (1, None, "1"),
        (1, None, None),
        (None, None, "2"),
    ]
    layers.run_bronze(make_inputs(spark, results, RACES, TEAMS), warehouse)
    with folders_summarized(spark) as summarized:
        silver_metrics = layers.run_silver(warehouse)
        gold_metrics = layers.run_gold(warehouse)
    assert summarized == ["bronze", "silver", "gold"]
    assert [silver_metrics[name] for name in ("n_rows", "dropped", "quarantined")] == [
        4,
        4,
        1,
    ]
    assert (gold_metrics["n_rows"], gold_metrics["n_months"]) == (4, 2)


@pytest.mark.parametrize("results", [[], [(404, 1, "7")]])
def test_layers_without_valid_rows_report_empty_metrics(spark, warehouse, results):
    layers.run_bronze(make_inputs(spark, results, RACES, TEAMS), warehouse)
    silver_metrics = layers.run_silver(warehouse)
    gold_metrics = layers.run_gold(warehouse)
    assert (silver_metrics.pop("source"), silver_metrics.pop("quarantined")) == (
        "bronze",
        len(results),
    )
    assert len(silver_metrics) == 8 and not any(
        [*silver_metrics.values(), *gold_metrics.values()]
    )


def test_gold_rejects_invalid_months(spark, warehouse):
    rows = [
        (1, None, m, 1, "Alder", 1.0)
        for m in (date(2020, 1, 1), date(2020, 1, 2), None)
    ]
    warehouse.silver.replace(make_df(spark, SILVER.schema, rows))
    with pytest.raises(ChecksFailed, match=r"month_start \(2\)"):
        layers.run_gold(warehouse)
    assert not warehouse.gold.exists()


@pytest.mark.parametrize(
    ("results", "races", "teams", "check"),
    [
        ([*VALID_RESULTS, (1, 1, "3")], RACES, TEAMS, "unique_pair"),
        (VALID_RESULTS, RACES, [*TEAMS, (1, "Alder")], "unique_pair"),
        (VALID_RESULTS, [*RACES, (3, "2021-13-01")], TEAMS, "readable_date"),
    ],
)
def test_strict_bronze_fails_before_writing(
    spark, warehouse, results, races, teams, check
):
    with pytest.raises(ChecksFailed, match=check):
        layers.run_bronze(
            make_inputs(spark, results, races, teams), warehouse, strict=True
        )
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    ("extra", "check"),
    [((404, 1, "7"), "month_start"), (VALID_RESULTS[0], "unique_pair")],
)
def test_strict_month_layer_failure_preserves_existing_table(
    spark, warehouse, extra, check
):
    layers.run_bronze(
        make_inputs(spark, VALID_RESULTS, RACES, TEAMS), warehouse, strict=True
    )
    layers.run_month_layer(warehouse, strict=True)
    mtimes_before = get_parquet_mtimes(warehouse.month_layer.path)
    layers.run_bronze(
        make_inputs(spark, [*VALID_RESULTS, extra], RACES, TEAMS), warehouse
    )
    with pytest.raises(ChecksFailed, match=check):
        layers.run_month_layer(warehouse, strict=True)
    assert get_parquet_mtimes(warehouse.month_layer.path) == mtimes_before


@pytest.mark.parametrize("job", [layers.run_month_layer, layers.run_silver])
def test_error_lists_missing_columns(spark, warehouse, job):
    make_df(spark, BRONZE.schema, []).drop("points", "race_date").write.parquet(
        warehouse.bronze.path
    )
    with pytest.raises(MissingColumns, match="points, race_date"):
        job(warehouse)


def test_month_layer_recomputes_month_but_silver_preserves_it(spark, warehouse):
    row = (1, "2020-01-31", 1, "A", "1", "2020-02-01", "an extra column")
    month_mismatch_df = make_df(spark, f"{ARCHIVE_SCHEMA}, note string", [row])
    month_mismatch_df.write.parquet(warehouse.month_layer.path)
    layers.run_silver(warehouse)
    expected = (1, datetime(2020, 1, 31), date(2020, 2, 1), 1, "A", 1.0)
    assert tuples(spark.read.parquet(warehouse.silver.path)) == [expected]
    assert tuples(with_month(month_mismatch_df), "m") == [(date(2020, 1, 1),)]


def test_invalid_archive_rows_are_quarantined_with_reason_or_fail_strict_mode(
    spark, warehouse
):
    archive = make_df(
        spark,
        ARCHIVE_SCHEMA,
        [
            (1, None, 1, "Alder", "3", "2020-02-01 06:00"),
            (2, "2020-02-09", 1, "ALDER", "6", "2020-02-01"),
            (3, "soon", 1, "Alder", "1", "2020-02-01"),
            (4, "2020-02-09", 1, "Alder", "1", "NA"),
            (5, "2020-02-09", 1, "Alder", "1", "February"),
            (6, "2020-02-09", 1, "Alder", "1", "2020-02-02"),
        ],
    )
    with pytest.raises(ChecksFailed, match=r"usable_row \(4\)"):
        layers.run_archive_silver(archive, warehouse, strict=True)
    assert not Path(warehouse.root).exists()

    assert layers.run_archive_silver(archive, warehouse)["n_rows"] == 2
    quarantined = spark.read.parquet(warehouse.archive.path("quarantine", "silver"))
    assert tuples(quarantined, "race_id", "reason") == [
        (3, "unreadable_date"),
        (4, "missing_month"),
        (5, "unreadable_month"),
        (6, "month_not_first_day"),
    ]
    metrics = layers.run_archive_gold(warehouse)
    assert (metrics["n_rows"], metrics["n_keys"]) == (2, 1)
    gold = warehouse.archive.gold.read()
    assert tuples(gold, "constructor_name", "mom_growth") == [
        ("ALDER", None),
        ("Alder", -0.5),
    ]


def test_silver_is_idempotent_and_ignores_row_order_and_duplicates(
    spark, odd_dir, many_partitions
):
    tables = InputTables(spark, odd_dir)
    bronze = to_bronze(tables)
    silver = to_silver(to_silver(bronze.union(bronze).repartition(7)))
    columns = [
        "race_id",
        "constructor_id",
        "string(race_date)",
        "m",
        "constructor_name",
        "points",
    ]
    assert tuples(silver, *columns) == tuples(History(tables).silver, *columns)


def test_gold_matches_with_and_without_history_slicing(spark, odd_dir, many_partitions):
    silver = to_silver(InputTables(spark, odd_dir).archive, keep_undated=True)
    assert tuples(to_gold(silver, many_names=True)) == tuples(to_gold(silver))


def test_leaderboards_scan_each_input_once_with_column_pruning(spark, small_dir):
    plan = plan_of(leaderboards_from_history(History.load(spark, small_dir)))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "constructor_id:bigint,constructor_name:string",
        "race_id:bigint,constructor_id:bigint,points:string",
        "race_id:bigint,race_date:string",
    ]
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def read_rows_in_file_order(directory: str) -> list[dict]:
    filenames = sorted(get_parquet_mtimes(directory))
    assert len(filenames) > 1
    return pa.concat_tables(
        pq.read_table(f"{directory}/{name}") for name in filenames
    ).to_pylist()


def test_gold_and_export_are_written_in_sorted_order(
    spark, small_dir, warehouse, many_partitions
):
    gold = warehouse.gold.replace(History.load(spark, small_dir).gold)
    exports.export_history(gold, warehouse)
    gold_rows = read_rows_in_file_order(warehouse.gold.path)
    sort_keys = [
        (row["constructor_id"] is None, row["constructor_id"], row["m"])
        for row in gold_rows
    ]
    assert sort_keys == sorted(sort_keys)
    exported_rows = read_rows_in_file_order(warehouse.path(exports.HISTORY_EXPORT))
    assert exported_rows == [
        {"pos": pos, **row} for pos, row in enumerate(gold_rows, start=1)
    ]


def test_month_store_is_fully_overwritten_and_prunes_partitions_on_read(
    spark, warehouse
):
    month_layer = with_month(to_bronze(make_inputs(spark, VALID_RESULTS, RACES, TEAMS)))
    exports.write_month_store(month_layer, warehouse)
    all_months = exports.read_month_store(warehouse)
    assert all_months.dtypes == list(MONTH_LAYER.columns.items())
    assert tuples(all_months) == tuples(month_layer)

    march = exports.read_month_store(warehouse, "2021-03")
    assert tuples(march) == tuples(month_layer.where("race_id = 2"))
    assert all("m=2021-03-01" in name for name in march.inputFiles())

    manifest = exports.write_month_store(month_layer.where("race_id = 1"), warehouse)
    assert tuples(manifest, "m", "n_rows") == [(date(2020, 1, 1), 1)]
    assert exports.read_month_store(warehouse, "2021-03").isEmpty()


@pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz", "string"])
def test_month_report_accepts_date_timestamp_and_string_months(spark, warehouse, kind):
    gold = History(make_inputs(spark, VALID_RESULTS, RACES, TEAMS)).gold
    gold.withColumn("m", gold["m"].cast(kind)).write.parquet(warehouse.gold.path)
    report = reports.run_month_report(warehouse, "2021-03", 5)
    assert report["path"].endswith("top5_2021-03")
    assert tuples(spark.read.parquet(report["path"])) == [
        ("2021-03", 1, 1, "Alder", 15.0, 0.5),
        ("2021-03", 2, 2, None, None, None),
    ]


def test_reads_layer_from_single_file_with_nanosecond_timestamps(spark, warehouse):
    month_end = pd.Timestamp("1958-05-31 23:59:59.999999999")
    Path(warehouse.root).mkdir(parents=True)
    pd.DataFrame(
        [(1, month_end, 1, "A", 2.0)], columns=list(BRONZE.columns)
    ).to_parquet(warehouse.bronze.path)
    layers.run_month_layer(warehouse, strict=True)
    expected = (datetime(1958, 5, 31, 23, 59, 59, 999_999), date(1958, 5, 1))
    assert tuples(warehouse.month_layer.read(), "race_date", "m") == [expected]


def test_gold_rejects_months_not_truncated_to_first_day(spark, warehouse):
    silver = History(make_inputs(spark, VALID_RESULTS, RACES, TEAMS)).silver
    warehouse.silver.replace(silver.withColumn("m", silver["race_date"].cast("date")))
    with pytest.raises(ChecksFailed, match="gold failed.*month_start"):
        layers.run_gold(warehouse)
    assert not warehouse.gold.exists()


def test_reports_reject_invalid_requests_and_publish_index_last(spark, warehouse):
    warehouse.gold.replace(
        History(make_inputs(spark, VALID_RESULTS, RACES, TEAMS)).gold
    )
    assert "EqualTo(m,2021-03-01)" in plan_of(
        get_leaderboard(reports.read_gold(warehouse), "2021-03")
    )
    with pytest.raises(EmptyMonthError, match="2020-03"):
        reports.run_month_report(warehouse, "2020-03")
    for month, k in [("2021-03", 0), ("March", 10)]:
        with pytest.raises(InvalidArgument):
            reports.run_month_report(warehouse, month, k)
    with power_cut_while_publishing(warehouse.leaderboards.path):
        reports.run_all_reports(warehouse)
    assert {path.name for path in Path(warehouse.root).glob("[!_]*")} == {"gold"}


def test_truncated_input_file_leaves_bronze_unchanged(
    spark, small_dir, warehouse, tmp_path
):
    layers.run_bronze(make_inputs(spark, VALID_RESULTS, RACES, TEAMS), warehouse)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    results_dir = tmp_path / "results"
    results_dir.mkdir()
    parquet_bytes = Path(small_dir, "constructor_results.parquet").read_bytes()
    (results_dir / "a.parquet").write_bytes(parquet_bytes)
    (results_dir / "b.parquet").write_bytes(parquet_bytes[: len(parquet_bytes) // 2])
    corrupt_df = parse_results(spark.read.parquet(str(results_dir)))
    with pytest.raises(Exception, match="b.parquet"):
        layers.run_bronze(
            replace(make_inputs(spark, [], RACES, TEAMS), results=corrupt_df), warehouse
        )
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_empty_input_creates_bronze_but_cannot_overwrite_existing_data(
    spark, warehouse
):
    empty_inputs = make_inputs(spark, [], RACES, TEAMS)
    assert layers.run_bronze(empty_inputs, warehouse)["n_rows"] == 0
    layers.run_bronze(make_inputs(spark, VALID_RESULTS, RACES, TEAMS), warehouse)
    with pytest.raises(EmptyOverwriteError, match="bronze"):
        layers.run_bronze(empty_inputs, warehouse)
    assert warehouse.bronze.read().count() == len(VALID_RESULTS)


def test_month_filter_is_applied_before_aggregation(spark, small_dir):
    totals = History.load(spark, small_dir).totals_in("2012-08")
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.index("Aggregate [race_id#")
        < plan.index("Join Inner")
        < plan.index("2012-08-01")
    )
    assert "max(points" not in plan[plan.index("Join Inner") :]
    assert "IsNotNull(race_id)" in plan_of(totals)


def test_stored_history_matches_computed_history(spark, warehouse):
    history = History(make_inputs(spark, VALID_RESULTS, RACES, TEAMS))
    warehouse.gold.replace(to_gold(warehouse.silver.replace(history.silver)))
    stored_history = StoredHistory(warehouse)
    for view in ("scored_entries", "team_totals", "gold"):
        assert tuples(getattr(stored_history, view)) == tuples(getattr(history, view))
        assert "Exchange" not in plan_of(getattr(stored_history, view))
