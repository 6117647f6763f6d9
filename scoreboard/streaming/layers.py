"""Streaming jobs that update bronze, silver, gold and the leaderboards from the result feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreboard.catalog import query
from scoreboard.jobs.reports import republish_months
from scoreboard.jobs.updates import (
    correct_results,
    merge_results,
    open_for_updates,
    recompute_gold_totals,
)
from scoreboard.plans.history import Dimensions, History
from scoreboard.plans.layers import nullify_negative_points, to_gold
from scoreboard.plans.leaderboards import DEFAULT_TOP_K, leaderboards
from scoreboard.session import materialize
from scoreboard.sources.inputs import late_results
from scoreboard.sources.warehouse import PAIR_KEY, SILVER, Warehouse
from scoreboard.streaming.runner import (
    FEED_TABLE,
    AppendFolder,
    Stream,
    deduplicate_messages,
    open_feed,
    read_feed,
)

_MESSAGE_SCHEMA = f"update_id bigint, {SILVER.schema}, outcome string"
FEED_BRONZE = AppendFolder("feed_bronze", _MESSAGE_SCHEMA)
FEED_QUARANTINE = AppendFolder("quarantine/feed", _MESSAGE_SCHEMA)
FEED_SILVER = replace(
    SILVER, name="feed_silver", columns={**SILVER.columns, "n_messages": "bigint"}
)


def start_bronze(
    feed: DataFrame,
    dimensions: Dimensions,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate messages, enrich with dates and names, and append to bronze or quarantine."""
    outcome_sql = """
        CASE WHEN kind IS DISTINCT FROM 'score' THEN 'ignored'
             WHEN race_date IS NULL THEN 'undated'
             ELSE 'accepted' END AS outcome"""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched = dimensions.describe(batch_df)
        classified = materialize(
            enriched.selectExpr("update_id", *SILVER.columns, outcome_sql)
        )
        FEED_BRONZE.append(
            warehouse, classified.filter("outcome = 'accepted'"), batch_id
        )
        FEED_QUARANTINE.append(
            warehouse, classified.filter("outcome <> 'accepted'"), batch_id
        )

    return Stream(warehouse, "bronze", every).for_each_batch(
        deduplicate_messages(feed), route_batch
    )


def start_silver(
    feed: DataFrame,
    dimensions: Dimensions,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the maximum points and message count per race and constructor."""
    max_scores = (
        deduplicate_messages(feed.filter("kind = 'score'"))
        .groupBy(*PAIR_KEY)
        .agg(F.max("points").alias("points"), F.count("*").alias("n_messages"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched = dimensions.describe(nullify_negative_points(batch_df))
        warehouse.table(FEED_SILVER).upsert(enriched.filter("m IS NOT NULL"))

    return Stream(warehouse, "silver", every).for_each_batch(
        max_scores, upsert_batch, "update"
    )


def start_gold(
    feed: DataFrame,
    dimensions: Dimensions,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into silver, keeping the highest score, and recompute gold totals.

    Updates apply on top of any existing silver and gold tables. The merge is idempotent, so the
    stream needs no state of its own.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        recompute_gold_totals(
            warehouse,
            merge_results(batch_df, dimensions, warehouse, f"batch-{batch_id}"),
        )

    return Stream(warehouse, "gold", every).for_each_batch(
        late_results(feed), merge_batch
    )


def start_leaderboards(
    feed: DataFrame,
    dimensions: Dimensions,
    warehouse: Warehouse,
    every: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> StreamingQuery:
    """Apply each batch's corrections to a refreshed warehouse and republish the affected months."""
    for table in (warehouse.silver, warehouse.gold, warehouse.leaderboards):
        table.require()

    def apply_corrections(batch_df: DataFrame, batch_id: int) -> None:
        changes = recompute_gold_totals(
            warehouse, correct_results(batch_df, dimensions, warehouse)
        )
        republish_months(warehouse, changes, k)

    return Stream(warehouse, "leaderboards", every).for_each_batch(
        feed, apply_corrections
    )


@query
def stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return its deduplicated, enriched messages, accepted or quarantined."""
    feed, warehouse = open_feed(spark, data_dir)
    start_bronze(
        feed, History.load(spark, data_dir).dimensions, warehouse
    ).awaitTermination()
    return FEED_BRONZE.read(warehouse).unionByName(FEED_QUARANTINE.read(warehouse))


@query
def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the highest score per race and constructor."""
    feed, warehouse = open_feed(spark, data_dir)
    start_silver(
        feed, History.load(spark, data_dir).dimensions, warehouse
    ).awaitTermination()
    return warehouse.table(FEED_SILVER).read_or_empty()


@query
def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals and growth incrementally from the streamed feed alone."""
    feed, warehouse = open_feed(spark, data_dir)
    start_gold(
        feed, History.load(spark, data_dir).dimensions, warehouse
    ).awaitTermination()
    return warehouse.gold.read_or_empty()


@query
def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed corrections to the stored history and return each month's top ten."""
    tables, history, warehouse = open_for_updates(spark, data_dir)
    history = history.with_stored_dimensions()
    gold = warehouse.gold.replace(
        to_gold(warehouse.silver.replace(history.silver), ranges=False)
    )
    warehouse.leaderboards.replace(leaderboards(gold))
    feed = read_feed(spark, tables.path(FEED_TABLE))
    start_leaderboards(feed, history.dimensions, warehouse).awaitTermination()
    return warehouse.leaderboards.read()
