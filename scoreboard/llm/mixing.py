"""Source mixing to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, each document gets one guaranteed copy and the
remaining 0.4 is sampled. Each document has an inclusion probability that increases with its
length, and is ranked by the odds of a uniform random draw divided by its inclusion odds. The
sample size is fixed in words: the sample is the prefix of the ranking whose total is closest to
the remainder, so a source misses its target by at most half a document.

Only sizes and ranks are sorted, and the sort is partitioned, so no single task handles a huge
source or millions of sources. One cutoff per source is joined back to the documents.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard.errors import InvalidArgument
from scoreboard.llm.columns import WORD_PATTERN, unwrap_rows, text_or_empty, wrap_rows
from scoreboard.llm.staging import Stage, write_staging_table, workspace
from scoreboard.operators.joins import broadcast_if_small, lookup
from scoreboard.operators.ordered import row_number, scan, sum_before

# Word count at which a document's size weight reaches half of its maximum.
_HALF_FULL_WORDS = 100


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    volume: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add or replace `size` (words), `source_size`, the source's `target`, and `copies` to emit.

    A budget of `volume` times the total word count is split across sources by `weights`: either a
    mapping, where missing sources get weight 0, or a sequence assigned cyclically to the sources in
    code point order, nulls last. Each target is capped at `max_repeats` times its source's size,
    and the excess is redistributed by weight.

    A null source is treated as a separate source. A null or wordless text has size 0 and gets only
    the guaranteed copies. Random draws depend only on `seed`, `doc_id` and `text`, so results are
    deterministic and duplicate rows get the same number of copies. Texts are never truncated. Other
    columns pass through, and empty input returns an empty DataFrame.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, volume, max_repeats) < 0:
        raise InvalidArgument(
            "a mix needs weights, and no weight, volume or limit may be negative"
        )
    wrapped = wrap_rows(
        docs,
        source=F.col("source").cast("string"),
        size=F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
        draw=F.xxhash64(F.lit(seed), "doc_id", text_or_empty()),
    )
    with workspace(docs.sparkSession) as stage:
        doc_sizes = stage(wrapped.drop("row"))
        sources = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.try_divide(F.sum(_size_weight() * F.col("size")), F.sum("size")).alias(
                "usual_fullness"
            ),
        )
        sources = stage(
            _with_targets(stage(_with_weights(sources, weights)), volume, max_repeats)
        )
        sources = write_staging_table(
            lookup(sources, _compute_rank_cutoffs(doc_sizes, sources, stage), "source")
        )

    is_sampled = F.coalesce(_pareto_rank() <= F.col("cutoff"), F.lit(False)) & (
        F.col("size") > 0
    )
    return unwrap_rows(
        _join_source_stats(wrapped, sources),
        **{name: F.col(name) for name in ("size", "source_size", "target")},
        copies=F.col("certain") + is_sampled.cast("long"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    **options: float,
) -> DataFrame:
    """Emit each row of `docs` as many times as `plan_mix` specifies, preserving the schema."""
    wrapped = wrap_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unwrap_rows(
        plan_mix(wrapped, weights, **options).select("row", exploded_copies)
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return lookup(sources, source_weights, "source").fillna({"weight": 0.0})
    weight_array = F.lit([float(weight) for weight in weights])
    numbered = scan(sources, [], [F.asc_nulls_last("source")], place=row_number())
    return numbered.withColumn(
        "weight", weight_array[(F.col("place") - 1) % len(weights)]
    ).drop("place")


def _with_targets(sources: DataFrame, volume: float, max_repeats: float) -> DataFrame:
    """Allocate source targets by water-filling, using a single sort by cap-to-weight ratio.

    For each source, compute the level (words per unit weight) assuming all earlier sources are
    capped. It rises while that assumption holds and then falls, so its maximum is the true level.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = scan(
        sources.filter("weight > 0"),
        [],
        [F.col("source_size") / F.col("weight"), "source"],
        full_words=sum_before("source_size"),
        full_weight=sum_before("weight"),
    )
    remaining = volume * (total_words or 0) - max_repeats * F.col("full_words")
    level = running_totals.agg(
        F.max(F.try_divide(remaining, (total_weight or 0) - F.col("full_weight")))
    ).first()[0]
    target = F.least(
        F.col("weight") * (level or 0.0), F.col("source_size") * float(max_repeats)
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns(
        {"target": target, "certain": F.floor(rate), "rest": rate % 1}
    )


def _size_weight() -> Column:
    """Return a size weight from 0 to 1000, as an integer so sums do not depend on row order."""
    return F.expr(f"1000 * size DIV (size + {_HALF_FULL_WORDS})")


def _pareto_rank() -> Column:
    """Return the ranking key: the odds of the random draw divided by the inclusion odds.

    The size-weighted mean of the inclusion probabilities equals `rest`.
    """
    fraction = F.col("rest")
    size_bias = (_size_weight() - F.col("usual_fullness")) / 1000
    inclusion_prob = fraction + fraction * (1 - fraction) * size_bias
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    odds_ratio = F.try_divide(
        uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
    )
    return F.struct(odds_ratio.alias("odds_ratio"), "draw")


def _compute_rank_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, stage: Stage
) -> DataFrame:
    """Return the highest sampled rank per source. Duplicate rows are sampled as a unit."""
    ranks = stage(
        _join_source_stats(doc_sizes.filter("size > 0"), sources)
        .filter("rest > 0")
        .withColumns(
            {"rank": _pareto_rank(), "wanted": F.expr("target - certain * source_size")}
        )
        .groupBy("source", "rank", "wanted")
        .agg(F.sum("size").alias("words"))
    )
    return (
        scan(ranks, ["source"], ["rank"], before=sum_before("words"))
        .filter("before + words / 2 <= wanted")
        .groupBy("source")
        .agg(F.max("rank").alias("cutoff"))
    )


def _join_source_stats(df: DataFrame, sources: DataFrame) -> DataFrame:
    n_sources, avg_name_bytes = sources.agg(
        F.count("*"), F.avg(F.octet_length("source"))
    ).first()
    return lookup(
        df,
        broadcast_if_small(sources, n_sources, 128 + (avg_name_bytes or 0)),
        "source",
    )
