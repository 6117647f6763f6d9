"""Result feed monitors: data quality, sessions, out-of-order messages and withdrawn scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreboard.catalog import query
from scoreboard.functions.dates import time_bucket
from scoreboard.functions.scores import null_if_negative
from scoreboard.operators.joins import lookup, semi_join
from scoreboard.operators.ordered import max_before, scan
from scoreboard.plans.corrections import filter_valid_messages
from scoreboard.session import materialize
from scoreboard.sources.table import TableSpec, compute_changes
from scoreboard.sources.warehouse import PAIR_KEY, Warehouse
from scoreboard.streaming.runner import (
    AppendFolder,
    Stream,
    deduplicate_messages,
    open_feed,
)

SESSION_GAP_MINUTES = 30
WITHDRAWAL_LOOKBACK_DAYS = 7

QUALITY_WINDOWS = TableSpec(
    "feed_quality",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "n_messages": "bigint",
        "n_scores": "bigint",
        "n_bad_points": "bigint",
        "n_missing_ids": "bigint",
        "n_delayed": "bigint",
    },
    key=("window_start",),
    day="window_start",
)
RACE_SESSIONS = TableSpec(
    "race_sessions",
    {
        "race_id": "bigint",
        "first_issued": "timestamp_ntz",
        "last_issued": "timestamp_ntz",
        "n_messages": "bigint",
        "n_constructors": "bigint",
        "n_voids": "bigint",
    },
    key=("race_id", "first_issued"),
    day="first_issued",
)
STALE_ALERTS = AppendFolder(
    "stale_messages",
    "update_id bigint, race_id bigint, constructor_id bigint, "
    "issued_at timestamp_ntz, newest_issued timestamp_ntz",
)
WITHDRAWN_SCORES = AppendFolder(
    "withdrawn_scores",
    "void_id bigint, score_id bigint, race_id bigint, constructor_id bigint, points double, "
    "scored_at timestamp_ntz, voided_at timestamp_ntz",
)


def compute_quality_metrics(messages: DataFrame) -> DataFrame:
    """Count messages and data quality issues over 24-hour windows that slide every six hours."""
    return (
        messages.groupBy(F.window("issued_at", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("n_messages"),
            F.expr("count_if(kind = 'score') AS n_scores"),
            F.expr(
                "count_if(kind = 'score' AND (points IS NULL OR points < 0)) AS n_bad_points"
            ),
            F.expr(
                "count_if(race_id IS NULL OR constructor_id IS NULL) AS n_missing_ids"
            ),
            F.expr("count_if(received_at > issued_at + INTERVAL 1 HOUR) AS n_delayed"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select(*QUALITY_WINDOWS.columns)
    )


def sessionize_messages(
    messages: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each race's messages into sessions separated by more than `gap_minutes`.

    Messages in the same time bucket of that width always share a session, so only the buckets are
    sorted. This bounds the sort by a race's time span, regardless of its message count.
    """
    bucketed = messages.withColumn(
        "slot", time_bucket(F.col("issued_at"), 60 * gap_minutes)
    )
    race_window = Window.partitionBy("race_id").orderBy("slot")
    session_expiry = F.lag("last").over(race_window) + F.expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    bucket_sessions = (
        bucketed.groupBy("race_id", "slot")
        .agg(F.min("issued_at").alias("first"), F.max("issued_at").alias("last"))
        .withColumn("opens", F.col("first") > session_expiry)
        .select(
            "race_id", "slot", F.count_if("opens").over(race_window).alias("session")
        )
    )
    return (
        lookup(bucketed, bucket_sessions, ["race_id", "slot"])
        .groupBy("race_id", "session")
        .agg(
            F.min("issued_at").alias("first_issued"),
            F.max("issued_at").alias("last_issued"),
            F.count("*").alias("n_messages"),
            F.count_distinct("constructor_id").alias("n_constructors"),
            F.expr("count_if(kind = 'void') AS n_voids"),
        )
        .drop("session")
    )


def find_out_of_order_messages(messages: DataFrame, batch_id: int) -> DataFrame:
    """Return messages received after a later-issued message for the same result.

    Only alerts that are new or changed in batch `batch_id` are returned. `messages` must hold the
    full log for each result it covers, with the ingesting batch's ID in the `batch` column.
    """
    arrival_key = [*PAIR_KEY, "received_at"]
    arrivals = messages.groupBy(*arrival_key).agg(
        F.max("issued_at").alias("newest"),
        F.max(F.when(F.col("batch") < batch_id, F.col("issued_at"))).alias(
            "newest_known"
        ),
    )
    running_maxes = {
        "newest_issued": max_before("newest"),
        "reported": max_before("newest_known"),
    }
    return (
        lookup(
            messages,
            scan(arrivals, PAIR_KEY, ["received_at"], **running_maxes),
            arrival_key,
        )
        .filter("newest_issued > issued_at")
        .filter(f"batch = {batch_id} OR newest_issued IS DISTINCT FROM reported")
        .select("update_id", *PAIR_KEY, "issued_at", "newest_issued")
    )


def get_latest_stale_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the latest alert for each stale message."""
    alerts = STALE_ALERTS.read(warehouse).groupBy("update_id", *PAIR_KEY, "issued_at")
    return alerts.agg(F.max("newest_issued").alias("newest_issued"))


def match_voids_to_scores(
    voids: DataFrame, scores: DataFrame, lookback_days: int = WITHDRAWAL_LOOKBACK_DAYS
) -> DataFrame:
    """Join each void to the scores issued for the same result in the preceding `lookback_days`.

    The join key includes a time bucket of that width, so each void is compared with only two
    buckets of scores rather than the result's full history.
    """
    bucket = time_bucket(F.col("issued_at"), lookback_days * 24 * 3600)
    voids = voids.filter("kind = 'void'").select(
        *PAIR_KEY,
        F.explode(F.array(bucket - 1, bucket)).alias("slot"),
        F.col("update_id").alias("void_id"),
        F.col("issued_at").alias("voided_at"),
    )
    scores = scores.filter("kind = 'score'").select(
        *PAIR_KEY,
        bucket.alias("slot"),
        F.col("update_id").alias("score_id"),
        F.col("issued_at").alias("scored_at"),
        null_if_negative(F.col("points")).alias("points"),
    )
    return (
        lookup(scores, voids, [*PAIR_KEY, "slot"], "inner")
        .filter(
            f"scored_at BETWEEN voided_at - INTERVAL {lookback_days} DAYS AND voided_at"
        )
        .select("void_id", "score_id", *PAIR_KEY, "points", "scored_at", "voided_at")
    )


def start_quality_windows(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each window's quality metrics, regardless of how late its messages arrive."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table(QUALITY_WINDOWS).upsert(batch_df)

    metrics = compute_quality_metrics(deduplicate_messages(feed))
    return Stream(warehouse, "quality_windows", every).for_each_batch(
        metrics, upsert_batch, "update"
    )


def start_race_sessions(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the race sessions table. A late message may extend a session or merge two.

    Spark's session windows emit only once a watermark closes them, which would drop late messages,
    so sessions for the races in each micro-batch are recomputed from the message log.
    """
    stream = Stream(warehouse, "race_sessions", every)
    table = warehouse.table(RACE_SESSIONS)

    def recompute_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_messages, log = stream.remember("messages", batch_df, "race_id")
        messages = materialize(log.find(new_messages))
        # Each stored session starts at one of these messages, so use them for partition pruning.
        existing = table.find(
            messages.withColumnRenamed("issued_at", "first_issued"), ["race_id"]
        )
        table.upsert(compute_changes(existing, sessionize_messages(messages)))

    messages = deduplicate_messages(
        feed.filter("race_id IS NOT NULL AND issued_at IS NOT NULL")
    )
    projected = messages.select("update_id", *PAIR_KEY, "kind", "issued_at")
    return stream.start(projected.writeStream.foreachBatch(recompute_sessions))


def start_stale_alerts(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each stale message.

    If files arrive out of `received_at` order, a message may be staler than first reported. Another
    alert is then appended, so `get_latest_stale_alerts` returns the same rows for any file order.
    """
    stream = Stream(warehouse, "stale_messages", every)

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        related = _log_and_fetch_related_messages(stream, batch_df, batch_id)
        STALE_ALERTS.append(
            warehouse, find_out_of_order_messages(related, batch_id), batch_id
        )

    messages = deduplicate_messages(filter_valid_messages(feed)).drop("kind", "points")
    return stream.start(messages.writeStream.foreachBatch(append_alerts))


def start_withdrawn_scores(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each void-score match in the first micro-batch in which both are available."""
    stream = Stream(warehouse, "withdrawn_scores", every)

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        related = _log_and_fetch_related_messages(stream, batch_df, batch_id)
        current = related.filter(f"batch = {batch_id}")
        prior = related.filter(f"batch < {batch_id}")
        matches = match_voids_to_scores(current, related).unionByName(
            match_voids_to_scores(prior, current)
        )
        WITHDRAWN_SCORES.append(warehouse, matches, batch_id)

    messages = deduplicate_messages(
        filter_valid_messages(feed).filter("kind IN ('score', 'void')")
    )
    return stream.start(messages.writeStream.foreachBatch(append_matches))


def _log_and_fetch_related_messages(
    stream: Stream, df: DataFrame, batch_id: int
) -> DataFrame:
    """Log a micro-batch and return all messages for its results, each tagged with its `batch`."""
    new_messages, log = stream.remember(
        "messages", df.withColumn("batch", F.lit(batch_id)), "race_id"
    )
    return materialize(semi_join(log.find(new_messages), new_messages, PAIR_KEY))


@query
def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count bad points, missing IDs and delays over sliding 24-hour windows."""
    feed, warehouse = open_feed(spark, data_dir)
    start_quality_windows(feed, warehouse).awaitTermination()
    return warehouse.table(QUALITY_WINDOWS).read_or_empty()


@query
def stream_race_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each race's streamed messages: the initial classification, then any hearings."""
    feed, warehouse = open_feed(spark, data_dir)
    start_race_sessions(feed, warehouse).awaitTermination()
    return warehouse.table(RACE_SESSIONS).read_or_empty()


@query
def stream_stale_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed messages that arrived after a newer message for the same result."""
    feed, warehouse = open_feed(spark, data_dir)
    start_stale_alerts(feed, warehouse).awaitTermination()
    return get_latest_stale_alerts(warehouse)


@query
def stream_withdrawn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed withdrawal to the scores it cancels from the preceding week."""
    feed, warehouse = open_feed(spark, data_dir)
    start_withdrawn_scores(feed, warehouse).awaitTermination()
    return WITHDRAWN_SCORES.read(warehouse)
