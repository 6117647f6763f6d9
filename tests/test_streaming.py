"""Tests that streams produce the same tables regardless of batching, restarts and redelivery."""

import shutil
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from scoreboard.catalog import get_all_queries, get_expected_sql
from scoreboard.plans.history import History
from scoreboard.plans.leaderboards import leaderboards
from scoreboard.sources.csv import HEADER_MAPPINGS
from scoreboard.sources.warehouse import Warehouse
from scoreboard.streaming import arrivals, layers, monitors
from scoreboard.streaming.runner import FEED_SCHEMA, read_feed
from tests.compare import query_reference_layers
from tests.helpers import make_df, paths_read, run_concurrently, tuples

LAYER_STREAMS = {
    "stream_bronze": (
        layers.start_bronze,
        lambda wh: layers.FEED_BRONZE.read(wh).union(layers.FEED_QUARANTINE.read(wh)),
    ),
    "stream_silver": (
        layers.start_silver,
        lambda wh: wh.table(layers.FEED_SILVER).read(),
    ),
    "stream_gold": (layers.start_gold, lambda wh: wh.gold.read()),
    "stream_leaderboard": (
        layers.start_leaderboards,
        lambda wh: wh.leaderboards.read(),
    ),
}
MONITORS = {
    "stream_quality_windows": (
        monitors.start_quality_windows,
        lambda wh: wh.table(monitors.QUALITY_WINDOWS).read(),
    ),
    "stream_race_sessions": (
        monitors.start_race_sessions,
        lambda wh: wh.table(monitors.RACE_SESSIONS).read(),
    ),
    "stream_stale_messages": (monitors.start_stale_alerts, monitors.STALE_ALERTS.read),
    "stream_withdrawn_scores": (
        monitors.start_withdrawn_scores,
        monitors.WITHDRAWN_SCORES.read,
    ),
}


def delete_last_checkpoint_commit(warehouse: Warehouse) -> None:
    """Simulate a crash after the last batch was written but before it was committed."""
    (commits_dir,) = Path(warehouse.root).glob("streams/*/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def split_feed_into_two_batches(data_dir: str) -> list[pa.Table]:
    """Sort the feed by arrival time and split it into two batches.

    The split separates two messages for the same result that were received at the same time.
    The second batch also redelivers the last 20 messages of the first.
    """
    feed = pq.read_table(f"{data_dir}/result_updates.parquet").sort_by(
        [("received_at", "ascending"), ("issued_at", "descending")]
    )
    rows = feed.to_pylist()
    split_index = next(
        i
        for i in range(1, len(rows))
        if all(
            rows[i - 1][c] == rows[i][c]
            for c in ("received_at", "race_id", "constructor_id")
        )
        and rows[i - 1]["issued_at"] != rows[i]["issued_at"]
    )
    redelivered = feed[split_index - 20 : split_index]
    return [feed[:split_index], pa.concat_tables([feed[split_index:], redelivered])]


def follow_feed(name: str, spark, data_dir: str, work_dir: Path) -> pa.Table:
    warehouse = Warehouse(spark, str(work_dir / "root"), "decade")
    history = History.load(spark, data_dir)
    start_stream, read_output = (LAYER_STREAMS | MONITORS)[name]
    extra_args = [history.dimensions.materialized()] if name in LAYER_STREAMS else []
    if name == "stream_leaderboard":
        warehouse.silver.replace(history.silver)
        warehouse.leaderboards.replace(
            leaderboards(warehouse.gold.replace(history.gold))
        )

    (work_dir / "feed").mkdir()
    for batch_index, batch in enumerate(split_feed_into_two_batches(data_dir)):
        if batch_index:
            delete_last_checkpoint_commit(warehouse)
        pq.write_table(batch, work_dir / "feed" / f"{batch_index}.parquet")
        start_stream(
            read_feed(spark, str(work_dir / "feed")), *extra_args, warehouse
        ).awaitTermination()
    return read_output(warehouse).toArrow()


def follow_files(spark, data_dir: str, work_dir: Path) -> pa.Table:
    """Stream the CSV files in two batches, check the rejected files and return the gold table.

    Most results arrive before their calendar files, one of which also reschedules a known race.
    """
    warehouse = Warehouse(spark, str(work_dir / "root"), "decade")
    landing_dirs = {dataset: work_dir / dataset for dataset in HEADER_MAPPINGS}
    for path in landing_dirs.values():
        path.mkdir()
    csv_files = pq.read_table(f"{data_dir}/csv_files.parquet")
    csv_files = csv_files.filter(
        pc.field("dataset").isin(list(HEADER_MAPPINGS))
    ).to_pylist()

    def is_in_first_batch(row):
        body = row["body"] or ""
        return row["dataset"] == "constructor_results" or body.startswith(
            '\ufeff"date",date'
        )

    for is_first_batch in (True, False):
        if not is_first_batch:
            delete_last_checkpoint_commit(warehouse)
            redelivered_file = next(landing_dirs["constructor_results"].iterdir())
            shutil.copy(redelivered_file, redelivered_file.with_name("again.csv"))
        for row in csv_files:
            if is_in_first_batch(row) == is_first_batch:
                path = landing_dirs[row["dataset"]] / f"{row['file_id']}.csv"
                path.write_bytes((row["body"] or "\n").encode())
        lines = arrivals.watch_folders(
            spark, {name: str(path) for name, path in landing_dirs.items()}
        )
        arrivals.start_arrivals(lines, warehouse).awaitTermination()

    column_checks = query_reference_layers(
        data_dir, get_expected_sql(get_all_queries()["check_columns"])
    ).to_pylist()
    rejected_df = arrivals.REJECTED_ARRIVALS.read(warehouse).filter(
        "file_id NOT LIKE '%again.csv'"
    )
    assert sorted(
        int(Path(row.file_id).stem) for row in rejected_df.collect()
    ) == sorted(row["file_id"] for row in column_checks if not row["passed"])
    return warehouse.gold.read().toArrow()


@pytest.fixture(scope="module")
def final_tables(spark, odd_dir, tmp_path_factory):
    runners = {"stream_csv_arrivals": follow_files}
    runners |= {name: partial(follow_feed, name) for name in LAYER_STREAMS | MONITORS}
    return run_concurrently(
        {
            name: partial(run_stream, spark, odd_dir, tmp_path_factory.mktemp(name))
            for name, run_stream in runners.items()
        }
    )


def test_late_message_merges_two_sessions_in_running_stream(spark, warehouse, tmp_path):
    def append_messages(*minute_offsets: int) -> None:
        timestamps = [
            datetime(2024, 12, 31, 23, 30) + timedelta(minutes=m)
            for m in minute_offsets
        ]
        rows = [
            (m, 1, m % 2, "score", "1", ts, ts)
            for m, ts in zip(minute_offsets, timestamps)
        ]
        make_df(spark, FEED_SCHEMA, rows).coalesce(1).write.mode("append").parquet(
            feed_path
        )

    feed_path = str(tmp_path / "feed")
    sessions = warehouse.table(monitors.RACE_SESSIONS)
    append_messages(0, 59)
    query = monitors.start_race_sessions(
        read_feed(spark, feed_path), warehouse, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert tuples(sessions.read(), "n_messages") == [(1,), (1,)]
        append_messages(30, 59)
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(sessions.read(), "n_messages", "n_constructors") == [(3, 2)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_stale_alerts_ignore_file_order_and_unrelated_races(
    spark, warehouse, tmp_path, order
):
    def ingest_batch(rows: list[tuple]) -> None:
        make_df(spark, FEED_SCHEMA, rows).coalesce(1).write.mode("append").parquet(
            feed_path
        )
        monitors.start_stale_alerts(
            read_feed(spark, feed_path), warehouse
        ).awaitTermination()

    feed_path = str(tmp_path / "feed")
    day = partial(datetime, 2025, 1)
    issue_days = [5, 9, 2]
    first, *remaining = (
        (n, 1, 1, "score", "1", day(issue_days[n]), day(10 + n)) for n in order
    )
    ingest_batch(
        [first, *((n, n, 1, "note", None, day(1), day(1)) for n in range(100, 200))]
    )
    with paths_read() as paths:
        for message in remaining:
            ingest_batch([message])
    assert len({path for path in paths if "/messages/" in path}) == 1
    assert tuples(
        monitors.get_latest_stale_alerts(warehouse), "update_id", "newest_issued"
    ) == [(2, day(9))]
