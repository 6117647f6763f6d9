"""Entity resolution for constructors: fuzzy name matching and linking ids of the same team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.text import normalize_text, null_if_missing
from scoreboard.operators.components import connected_components
from scoreboard.operators.joins import lookup
from scoreboard.operators.spelling import find_fuzzy_matches
from scoreboard.plans.history import History
from scoreboard.plans.layers import with_growth
from scoreboard.sources.inputs import InputTables


def fuzzy_match_constructors(
    unmatched: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Match each distinct name to the closest constructor within an edit distance of two."""
    normalized_name = normalize_text(F.col("constructor_name")).alias("text")
    names = (
        unmatched.select("constructor_name")
        .dropna()
        .distinct()
        .select("*", normalized_name)
    )
    known_names = (
        constructors.select("constructor_id", normalized_name).dropna().distinct()
    )
    candidates = lookup(
        find_fuzzy_matches(names, known_names),
        known_names.withColumnRenamed("text", "known_text"),
        "known_text",
        "inner",
    )
    best_match = F.min(F.struct("edit_distance", "constructor_id"))
    matches = (
        candidates.groupBy("text", "constructor_id")
        .agg(F.min("edit_distance").alias("edit_distance"))
        .groupBy("text")
        .agg(best_match.alias("closest"), F.count("*").alias("n_candidates"))
    )
    return lookup(names, matches, "text").selectExpr(
        "constructor_name",
        "closest.constructor_id",
        "closest.edit_distance",
        "coalesce(n_candidates, 0) AS n_candidates",
    )


def assign_family_ids(constructors: DataFrame) -> DataFrame:
    """Assign each constructor a `family_id`, the lowest id in its connected component.

    Constructors are connected when they share a URL or a normalized name.
    """
    url = null_if_missing(F.col("url"))
    name = null_if_missing(F.col("constructor_name"))
    match_keys = (
        constructors.select(
            "constructor_id", url.alias("page"), normalize_text(name).alias("name")
        )
        .unpivot("constructor_id", ["page", "name"], "kind", "value")
        .filter("trim(value) <> ''")
    )
    # Link each constructor to the lowest id with the same match key to avoid generating all pairs.
    min_ids = match_keys.groupBy("kind", "value").agg(
        F.min("constructor_id").alias("neighbour")
    )
    edges = lookup(match_keys, min_ids, ["kind", "value"]).selectExpr(
        "constructor_id AS node", "neighbour"
    )
    roots = connected_components(edges).withColumnRenamed("node", "constructor_id")
    return lookup(
        constructors.select("constructor_id").distinct(), roots, "constructor_id"
    ).select("constructor_id", F.coalesce("root", "constructor_id").alias("family_id"))


def add_family_totals(families: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the family's size and all-time points to each constructor."""
    points = entries.groupBy("constructor_id").agg(F.sum("points").alias("points"))
    totals = (
        families.join(points, "constructor_id", "left")
        .groupBy("family_id")
        .agg(F.count("*").alias("family_size"), F.sum("points").alias("family_points"))
    )
    return lookup(families, totals, "family_id")


def compute_monthly_family_totals(
    families: DataFrame, team_totals: DataFrame
) -> DataFrame:
    """Compute monthly totals and growth per family, so id changes do not break the time series.

    An id missing from the constructors table is treated as its own family.
    """
    family_id = F.coalesce("family_id", "constructor_id").alias("constructor_id")
    totals = (
        lookup(team_totals, families, "constructor_id")
        .groupBy(family_id, "m")
        .agg(F.count("*").alias("n_constructors"), F.sum("points_m").alias("points_m"))
    )
    return with_growth(totals).withColumnRenamed("constructor_id", "family_id")


@query
def match_archive_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match archive names that have no constructor id to known constructors."""
    tables = InputTables(spark, data_dir)
    return fuzzy_match_constructors(
        tables.archive.filter("constructor_id IS NULL"), tables.constructors
    )


@query
def constructor_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group constructor ids into families by shared URL or name, with each family's points."""
    tables = InputTables(spark, data_dir)
    return add_family_totals(
        assign_family_ids(tables.raw("constructors")), History(tables).entries
    )


@query
def family_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals and growth for each constructor family across id changes."""
    tables = InputTables(spark, data_dir)
    return compute_monthly_family_totals(
        assign_family_ids(tables.raw("constructors")), History(tables).team_totals
    )
