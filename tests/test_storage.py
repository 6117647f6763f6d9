"""Tests for table storage, JSON metadata files and the shared checkpoint directory."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from scoreboard.errors import MissingColumns, ScoreboardError, TableNotReadyError
from scoreboard.session import materialize, new_scratch_path, get_checkpoint_dir
from scoreboard.sources import files, keyed_log
from scoreboard.sources.table import TableSpec, compute_changes
from tests.helpers import (
    PowerCut,
    get_parquet_mtimes,
    make_df,
    power_cut_while_publishing,
    tuples,
)

SPEC = TableSpec("scores", {"id": "bigint", "m": "date", "x": "bigint"}, key=("id",))
CHANGES_SCHEMA = f"{SPEC.schema}, deleted boolean"
EARLY = date(1999, 1, 1)
MIDDLE = date(2010, 6, 1)
LATE = date(2024, 3, 1)
ROWS = [(1, EARLY, 1), (2, MIDDLE, 2), (3, LATE, 3), (None, LATE, 4)]


@pytest.fixture
def table(spark, warehouse):
    partitioned_table = replace(warehouse, split_by="season").table(SPEC)
    partitioned_table.replace(make_df(spark, SPEC.schema, ROWS))
    return partitioned_table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    mtimes_before = get_parquet_mtimes(f"{table.path}/season=1999")
    changes = [
        (2, MIDDLE, None, True),
        (None, LATE, 40, False),
        (5, date(2030, 1, 1), 5, False),
    ]
    table.upsert(make_df(spark, CHANGES_SCHEMA, changes))
    expected = [(1, 1), (3, 3), (5, 5), (None, 40)]
    assert tuples(table.read(), "id", "x") == expected
    assert tuples(spark.read.parquet(table.path), "id", "x") == expected
    assert get_parquet_mtimes(f"{table.path}/season=1999") == mtimes_before


def test_read_around_prunes_unrelated_partitions(spark, table):
    df = table.read(around=make_df(spark, "m date", [(date(2024, 12, 1),)]))
    assert tuples(df, "x") == [(3,), (4,)]
    assert {Path(path).parent.name for path in df.inputFiles()} == {"season=2024"}


def test_interrupted_upsert_blocks_reads_until_next_upsert_recovers_it(spark, table):
    with power_cut_while_publishing(table.path):
        table.upsert(make_df(spark, SPEC.schema, [(6, LATE, 6)]))
    with pytest.raises(TableNotReadyError, match="unfinished"):
        table.read()
    table.upsert(make_df(spark, SPEC.schema, [(1, EARLY, 10)]))
    assert tuples(table.read(), "x") == [(2,), (3,), (4,), (6,), (10,)]


def test_first_upsert_partitions_unpartitioned_table_even_if_interrupted(
    spark, warehouse
):
    table = warehouse.table(SPEC)
    update_df = make_df(spark, SPEC.schema, [(3, LATE, 30)])
    table.replace(make_df(spark, SPEC.schema, ROWS))
    table.leave_receipt({"run_no": 1})
    with power_cut_while_publishing(table.path):
        table.upsert(update_df)
    table.upsert(update_df)
    assert tuples(table.read(), "x") == [(1,), (2,), (4,), (30,)]
    partitions = {Path(path).parent.name for path in get_parquet_mtimes(table.path)}
    assert partitions == {"season=1999", "season=2010", "season=2024"}
    assert table.receipt() == {"run_no": 1}
    table.replace(update_df)
    assert table.receipt() is None


def test_partially_written_table_rejects_reads_and_upserts(spark, warehouse):
    table = warehouse.table(SPEC)
    Path(table.path, "_temporary").mkdir(parents=True)
    with pytest.raises(TableNotReadyError):
        table.read_or_empty()
    with pytest.raises(TableNotReadyError):
        table.upsert(make_df(spark, SPEC.schema, ROWS))


def test_partitioned_table_missing_required_column_raises(spark, warehouse):
    table = warehouse.table(SPEC)
    incomplete_df = make_df(spark, SPEC.schema, ROWS).selectExpr(
        "id", "m", "year(m) AS season"
    )
    incomplete_df.write.partitionBy("season").parquet(table.path)
    with pytest.raises(MissingColumns, match="x"):
        table.read()
    with pytest.raises(MissingColumns, match="x"):
        table.upsert(make_df(spark, SPEC.schema, ROWS[:1]))


def test_replace_leaves_table_unchanged_on_write_failure(spark, table):
    mtimes_before = get_parquet_mtimes(table.root)
    failing_df = spark.range(9).selectExpr(
        "id", "DATE '2000-01-01' m", "bigint(raise_error('no')) x"
    )
    with pytest.raises(Exception, match="no"):
        table.replace(failing_df)
    assert get_parquet_mtimes(table.root) == mtimes_before


@pytest.mark.parametrize("moves_done", [1, 2])
def test_recover_completes_replace_interrupted_during_move(spark, table, moves_done):
    moves = iter([files.move] * moves_done + [mock.Mock(side_effect=PowerCut)])
    with mock.patch.object(
        files, "move", lambda *args: next(moves)(*args)
    ), pytest.raises(PowerCut):
        table.replace(make_df(spark, SPEC.schema, ROWS[:1]))
    with pytest.raises(TableNotReadyError, match="unfinished"):
        table.read()
    table.recover()
    assert tuples(table.read()) == ROWS[:1]
    (backup_path,) = Path(table.root).glob("_previous/*/scores")
    assert spark.read.parquet(str(backup_path)).count() == len(ROWS)


def test_keyed_log_reads_one_bucket_per_key_and_compacts_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_log, "COMPACT_EVERY", 4)
    log = warehouse.log("log", "id long, batch int", "id")
    keys_df = spark.range(7, 8)
    for batch in (0, 1, 1):
        log.append(spark.range(200).selectExpr("id", f"{batch} AS batch"))
    assert len(log.find(keys_df).inputFiles()) == 3
    with power_cut_while_publishing(f"{log.path}/rows"):
        log.append(spark.range(200).selectExpr("id", "2 AS batch"))
    matched_df = replace(log, buckets=5).find(keys_df)
    assert (
        tuples(matched_df) == [(7, 0), (7, 1), (7, 2)]
        and len(matched_df.inputFiles()) == 1
    )


def test_compute_changes_excludes_unchanged_rows(spark):
    old_df = make_df(spark, SPEC.schema, ROWS[:3])
    new_df = make_df(spark, SPEC.schema, ROWS[1:])
    assert tuples(compute_changes(old_df, new_df), "x", "deleted") == [
        (1, True),
        (4, False),
    ]


def test_read_json_treats_truncated_file_as_missing(spark, tmp_path):
    files.write_json(spark, str(tmp_path / "whole.json"), {"run_no": 1})
    # Simulate a JSON file truncated by an interrupted write.
    (tmp_path / "torn.json").write_text('{"run_')
    parsed = [
        files.read_json(spark, str(tmp_path / f"{stem}.json"))
        for stem in ("whole", "torn", "none")
    ]
    assert parsed == [{"run_no": 1}, None, None]


def test_checkpoints_and_scratch_tables_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark).startswith(checkpoint_dir)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_checkpoint_dir_is_required_except_in_local_mode():
    session = mock.Mock(**{"conf.get.return_value": None})
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ScoreboardError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.sparkContext.master = "local[2]"
    assert Path(get_checkpoint_dir(session)).is_dir()
