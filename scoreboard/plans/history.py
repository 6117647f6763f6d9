"""Silver and gold views computed directly from the inputs, for analyses that persist nothing.

For each (race, constructor) pair, bronze holds every combination of its result, calendar and
constructor rows. Deduplicating to silver is therefore equivalent to taking the maximum points,
earliest date and minimum name independently. Pre-aggregating each input gives the same rows
without join fan-out, and lets names be joined last, after the large shuffles.
"""

from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.functions.dates import month_literal, month_start
from scoreboard.functions.scores import growth
from scoreboard.operators.balanced import salted_lookup
from scoreboard.operators.joins import broadcast_if_small, lookup, semi_join
from scoreboard.plans.layers import nullify_negative_points, sum_by_month, with_growth
from scoreboard.session import materialize
from scoreboard.sources.inputs import InputFrames, Inputs, InputTables
from scoreboard.sources.warehouse import GOLD, MONTH_KEY, PAIR_KEY, SILVER, Warehouse


def race_dates(calendar: DataFrame) -> DataFrame:
    """Return the earliest `race_date` and its month `m` for each race that has a date."""
    return (
        calendar.groupBy("race_id")
        .agg(F.min("race_date").alias("race_date"))
        .filter("race_date IS NOT NULL")
        .withColumn("m", month_start(F.col("race_date")))
    )


def constructor_names(constructors: DataFrame) -> DataFrame:
    """Return one row per constructor, keeping the name that sorts first."""
    return constructors.groupBy("constructor_id").agg(
        F.min("constructor_name").alias("constructor_name")
    )


def max_points_per_pair(results: DataFrame, *race_cols: str) -> DataFrame:
    """Return the maximum points per race and constructor, or null if the maximum is negative."""
    return nullify_negative_points(
        results.groupBy(*PAIR_KEY, *race_cols).agg(F.max("points").alias("points"))
    )


@dataclass(frozen=True)
class Dimensions:
    """Deduplicated dimension tables: one date per race and one name per constructor."""

    dates: DataFrame
    names: DataFrame

    def describe(self, results: DataFrame) -> DataFrame:
        """Add `race_date`, `m` and `constructor_name`, each null where it is unknown."""
        return lookup(
            lookup(results, self.dates, "race_id"), self.names, "constructor_id"
        )

    def materialized(self) -> "Dimensions":
        """Return a materialized copy, for jobs that reuse the dimensions."""
        return Dimensions(materialize(self.dates), materialize(self.names))


class History:
    """Lazy views over the full history of cleaned results."""

    _balanced = False

    def __init__(self, inputs: Inputs):
        self.inputs = inputs

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "History":
        return cls(InputTables(spark, data_dir))

    def balanced(self) -> "History":
        """Return a copy that salts the name join, so no single task sorts all of a hot key's rows.

        Use it for jobs that join names to every result. It costs an extra pass over the results'
        ids unless the names can be broadcast.
        """
        history = copy(self)
        history._balanced = True
        return history

    def with_stored_dimensions(self) -> "History":
        """Return a copy with dates and names materialized, for jobs that reuse them."""
        history = copy(self)
        dimensions = self.dimensions.materialized()
        history.dates, history.names = dimensions.dates, dimensions.names
        return history

    @cached_property
    def dates(self) -> DataFrame:
        return race_dates(self.inputs.calendar)

    @cached_property
    def names(self) -> DataFrame:
        return constructor_names(self.inputs.constructors)

    @property
    def dimensions(self) -> Dimensions:
        return Dimensions(self.dates, self.names)

    def named(self, df: DataFrame) -> DataFrame:
        """Add `constructor_name` by joining on `constructor_id`."""
        if self._balanced:
            return salted_lookup(df, self.names, "constructor_id", self._raced)
        return lookup(df, self.names, "constructor_id")

    @cached_property
    def scores(self) -> DataFrame:
        """Silver rows without constructor names."""
        return lookup(max_points_per_pair(self._raced), self.dates, "race_id", "inner")

    @property
    def dated_results(self) -> DataFrame:
        """Results whose race has a date, before deduplication."""
        return semi_join(
            self._raced, self.inputs.calendar.filter("race_date IS NOT NULL"), "race_id"
        )

    @property
    def entries(self) -> DataFrame:
        """Scores with a non-null `constructor_id`."""
        return self.scores.filter("constructor_id IS NOT NULL")

    @property
    def scored_entries(self) -> DataFrame:
        """Entries with non-null points."""
        return self.entries.filter("points IS NOT NULL")

    @property
    def silver(self) -> DataFrame:
        return self.named(self.scores).select(*SILVER.columns)

    @cached_property
    def totals(self) -> DataFrame:
        """Gold monthly totals without constructor names or growth."""
        return sum_by_month(self.scores, "constructor_id")

    @property
    def team_totals(self) -> DataFrame:
        """Monthly totals with a non-null `constructor_id`."""
        return self.totals.filter("constructor_id IS NOT NULL")

    @property
    def scored_totals(self) -> DataFrame:
        """Team totals with non-null points."""
        return self.team_totals.filter("points_m IS NOT NULL")

    @property
    def gold(self) -> DataFrame:
        return self.named(with_growth(self.totals)).select(*GOLD.columns)

    def totals_in(self, month: str) -> DataFrame:
        """Return the totals for one `YYYY-MM` month, filtering results before aggregation."""
        return _compute_monthly_totals(
            self._raced, self.dates.filter(F.col("m") == month_literal(month))
        )

    def as_gold(self, totals: DataFrame, month: str) -> DataFrame:
        """Add names and growth to `totals` for `month`, using only those constructors' results."""
        totals = materialize(totals)
        matching_results = semi_join(
            self._raced, broadcast_if_small(totals), "constructor_id"
        )
        prior_totals = _compute_monthly_totals(
            matching_results, self.dates.filter(F.col("m") < month_literal(month))
        )
        latest_prior_totals = prior_totals.groupBy("constructor_id").agg(
            F.max_by("points_m", "m").alias("previous")
        )
        joined_df = lookup(totals, latest_prior_totals, "constructor_id")
        mom_growth = growth(F.col("points_m"), F.col("previous"))
        return self.named(joined_df.withColumn("mom_growth", mom_growth)).select(
            *GOLD.columns
        )

    @property
    def _raced(self) -> DataFrame:
        """Results with a `race_id`. Null-safe joins do not infer this filter for pushdown."""
        return self.inputs.results.filter("race_id IS NOT NULL")


class StoredHistory(History):
    """History views backed by a warehouse's silver and gold tables, to avoid recomputing them.

    They include any late-arriving results and corrections that the warehouse has ingested.
    """

    def __init__(self, warehouse: Warehouse):
        silver = warehouse.silver.read()
        self._gold = warehouse.gold.read()
        super().__init__(
            InputFrames(silver.select(*PAIR_KEY, "points"), silver, self._gold)
        )
        self.scores = silver.select(*PAIR_KEY, "points", "race_date", "m")
        self.totals = self._gold.select(*MONTH_KEY, "points_m")

    @property
    def gold(self) -> DataFrame:
        return self._gold


def _compute_monthly_totals(results: DataFrame, dates: DataFrame) -> DataFrame:
    dated_results = lookup(results, dates, "race_id", "inner")
    return sum_by_month(max_points_per_pair(dated_results, "m"), "constructor_id")
