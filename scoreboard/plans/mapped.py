"""Run the scoring pipeline on any dataset of entities scored at dated events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scoreboard.catalog import query
from scoreboard.errors import UnsupportedColumns
from scoreboard.functions.text import is_string_column
from scoreboard.operators.checks import require_columns
from scoreboard.plans.history import History
from scoreboard.plans.leaderboards import DEFAULT_TOP_K, leaderboards_from_history
from scoreboard.sources.inputs import (
    InputFrames,
    InputTables,
    parse_calendar,
    parse_constructors,
    parse_results,
)


@dataclass(frozen=True)
class ColumnMapping:
    """Mapping of source columns to the input schema. Ids are integers or exact-match strings."""

    # Columns in the scores table.
    event: str
    entity: str
    score: str
    # Columns in the events table.
    event_key: str
    date: str
    # Columns in the optional entities table.
    entity_key: str | None = None
    name: str | None = None
    # Sentinel names to treat as null. Typed tables have none.
    missing_names: tuple[str, ...] = ()
    # Time zone for deriving months from timezone-aware timestamps; defaults to the session's.
    zone: str | None = None
    # Units per second for numeric Unix epoch dates, e.g. 1 (seconds) or 1000 (milliseconds).
    ticks_per_second: int | None = None

    def inputs(
        self, scores: DataFrame, events: DataFrame, entities: DataFrame | None = None
    ) -> InputFrames:
        """Convert the tables to job inputs: events map to races, entities to constructors."""
        results = _select_mapped_columns(
            "scores",
            scores,
            race_id=self.event,
            constructor_id=self.entity,
            points=self.score,
        )
        calendar = _select_mapped_columns(
            "events", events, race_id=self.event_key, race_date=self.date
        )
        if entities is None:
            null_name = F.lit(None).cast("string").alias("constructor_name")
            names = results.select("constructor_id", null_name).limit(0)
        else:
            names = _select_mapped_columns(
                "entities",
                entities,
                constructor_id=self.entity_key,
                constructor_name=self.name,
            )
        joins = ("race_id", self.event, calendar), (
            "constructor_id",
            self.entity,
            names,
        )
        for join_key, source_col, dimension_df in joins:
            if is_string_column(results, join_key) != is_string_column(
                dimension_df, join_key
            ):
                raise UnsupportedColumns(
                    "scores", {source_col: "text on only one side of its join"}
                )
        return InputFrames(
            parse_results(results, text_ids=True),
            parse_calendar(
                self._with_instants(calendar), zone=self.zone, text_ids=True
            ),
            parse_constructors(names, missing_tokens=self.missing_names, text_ids=True),
        )

    def _with_instants(self, calendar: DataFrame) -> DataFrame:
        if not isinstance(calendar.schema["race_date"].dataType, NumericType):
            return calendar
        if not self.ticks_per_second:
            raise UnsupportedColumns(
                "events", {self.date: "numbers, without ticks_per_second"}
            )
        micros = (
            F.col("race_date").cast("decimal(25, 3)") * 10**6 / self.ticks_per_second
        )
        return calendar.withColumn(
            "race_date", F.timestamp_micros(F.floor(micros).cast("bigint"))
        )


SUPPLIER_MAPPING = ColumnMapping(
    event="l_orderkey",
    entity="l_suppkey",
    score="l_quantity",
    event_key="o_orderkey",
    date="o_orderdate",
    entity_key="s_suppkey",
    name="s_name",
)
SPRINT_MAPPING = ColumnMapping(
    event="race_id",
    entity="driver_id",
    score="points",
    event_key="race_id",
    date="race_date",
)


def build_entity_leaderboards(inputs: InputFrames, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` entities per month, with their `total` and `growth`."""
    return leaderboards_from_history(History(inputs), k).selectExpr(
        "ym",
        "pos",
        "constructor_id AS entity_id",
        "constructor_name AS entity_name",
        "points_m AS total",
        "mom_growth AS growth",
    )


@query
def supplier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten suppliers by ordered quantity, with growth."""
    tables = InputTables(spark, data_dir)
    return build_entity_leaderboards(
        SUPPLIER_MAPPING.inputs(
            tables.raw("lineitem"), tables.raw("orders"), tables.raw("supplier")
        )
    )


@query
def driver_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten racing drivers by sprint points, with growth."""
    tables = InputTables(spark, data_dir)
    sprints = tables.raw("sprint_results").filter("driver_id IS NOT NULL")
    leaderboards_df = build_entity_leaderboards(
        SPRINT_MAPPING.inputs(sprints, tables.raw("races"))
    )
    return leaderboards_df.selectExpr(
        "ym",
        "pos",
        "entity_id AS driver_id",
        "total AS points_m",
        "growth AS mom_growth",
    )


def _select_mapped_columns(
    table_name: str, df: DataFrame, **source_cols: str
) -> DataFrame:
    require_columns(table_name, df, source_cols.values())
    return df.select(
        *(F.col(source).alias(target) for target, source in source_cols.items())
    )
