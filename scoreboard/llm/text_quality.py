"""A short-circuiting cascade of quality rules, built from native Spark expressions.

Each rule's cost and rejection count are profiled on a sample. Rules are then ordered greedily by
remaining rows rejected per unit of cost, and evaluation stops at a text's first failure. The order
affects the evaluation cost and which rule is reported, but never whether a text is kept.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard.llm.columns import let, unwrap_rows, text_or_empty, wrap_rows
from scoreboard.llm.text_counts import (
    COUNT_COLUMNS,
    Text,
    non_blank_lines,
    with_text_counts,
)
from scoreboard.session import session_settings

# A predicate that is true when a text fails the rule.
Rule = Callable[[Text], Column]

SAMPLE_ROWS = 1_000


def _is_mostly(text: Text, char_class: str) -> Column:
    return 2 * F.length(
        F.regexp_replace(text.whole, f"[{char_class}]+", "")
    ) < F.length(text.whole)


def _has_abnormal_word_length(text: Text) -> Column:
    return let(
        F.try_divide(text.word_chars, text.n_words), lambda mean: ~mean.between(2, 15)
    )


BASE_RULES: dict[str, Rule] = {
    "too_short": lambda text: text.n_words < 10,
    "repeated_words": lambda text: 100 * text.n_repeat_words > 20 * text.n_words,
}
CONTENT_RULES: dict[str, Rule] = {
    "symbols": lambda text: 100 * text.n_symbols > 4 * F.length(text.whole),
    "shouting": lambda text: _is_mostly(text, r"\p{Lu}"),
    "few_letters": lambda text: ~_is_mostly(text, r"\p{L}\p{M}"),
    "odd_word_length": _has_abnormal_word_length,
    "repeated_lines": lambda text: 2 * text.n_dup_lines
    > F.size(non_blank_lines(text.whole)),
}


def apply_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] | None = None
) -> DataFrame:
    """Add or replace `rejected_by`: the name of a rule the full `text` fails, or null if it passes.

    All rules apply by default. A count is computed only if the cascade reaches a rule that needs it.
    Null text is treated as empty. Rows are evaluated independently, so duplicates get the same result.
    """
    text = Text.of(text_or_empty())
    ordered_rules = order_rules(
        _sample_texts(docs), text, rules or BASE_RULES | CONTENT_RULES
    )
    return docs.withColumn("rejected_by", first_failed_rule(text, ordered_rules))


def build_quality_report(
    docs: DataFrame, rules: Mapping[str, Rule] = CONTENT_RULES
) -> DataFrame:
    """Add or replace the `Text` count columns, `base_failed` and `kept`.

    The base rules run first because they are free once the counts are computed; `rules` apply only
    to rows that pass them. Null text is treated as empty and fails. Rows are evaluated
    independently, so duplicates get the same result. Empty input produces empty output.
    """
    text = Text(F.col("text"), *map(F.col, COUNT_COLUMNS))
    ordered_rules = order_rules(with_text_counts(_sample_texts(docs)), text, rules)
    return unwrap_rows(
        with_text_counts(wrap_rows(docs, text=text_or_empty())),
        **{name: F.col(name) for name in COUNT_COLUMNS},
        base_failed=first_failed_rule(text, BASE_RULES).isNotNull(),
        kept=first_failed_rule(text, BASE_RULES | ordered_rules).isNull(),
    )


def first_failed_rule(text: Text, rules: Mapping[str, Rule]) -> Column:
    """Return the name of the first rule that `text` fails, or null. Later rules are not evaluated."""
    failures = [F.when(rule(text), name) for name, rule in rules.items()]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def order_rules(
    sample: DataFrame, text: Text, rules: Mapping[str, Rule]
) -> dict[str, Rule]:
    """Profile `rules` on the sample's `text` and return them in the cheapest evaluation order."""
    trials = sample.select(
        F.array(*(_timed_rule(rule(text)) for rule in rules.values())).alias("trial")
    )
    durations = [
        F.expr(f"sum(trial[{i}].end - trial[{i}].start)") for i in range(len(rules))
    ]
    summary = trials.groupBy("trial.fails").agg(F.count("*"), F.array(*durations))
    # Disable subexpression elimination so that each rule is timed in isolation.
    profiling_conf = {"spark.sql.subexpressionElimination.enabled": False}
    with session_settings(sample.sparkSession, profiling_conf):
        outcomes = summary.collect()
    costs = [sum(nanos[rule] for _, _, nanos in outcomes) for rule in range(len(rules))]
    order = find_cheapest_order(
        {tuple(fails): n_rows for fails, n_rows, _ in outcomes}, costs
    )
    return dict(list(rules.items())[rule] for rule in order)


def find_cheapest_order(
    outcomes: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Order rule indices greedily by rejections per unit of cost, among rows passing earlier rules.

    `outcomes` maps each tuple of per-rule failure flags to its sampled row count. Ties go to the
    cheaper rule.
    """
    order, remaining = [], set(range(len(costs)))
    while remaining:
        rejected = {
            rule: sum(n for fails, n in outcomes.items() if fails[rule])
            for rule in remaining
        }
        *_, best = min(
            (-rejected[rule] / max(costs[rule], 1), costs[rule], rule)
            for rule in remaining
        )
        order.append(best)
        remaining.remove(best)
        outcomes = {fails: n for fails, n in outcomes.items() if not fails[best]}
    return order


def _sample_texts(docs: DataFrame) -> DataFrame:
    fraction = min(1.0, SAMPLE_ROWS / max(docs.count(), 1))
    return docs.select(text_or_empty().alias("text")).sample(fraction=fraction, seed=0)


def _timed_rule(predicate: Column) -> Column:
    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    failed = F.coalesce(predicate, F.lit(False))
    return F.struct(
        nano_time().alias("start"), failed.alias("fails"), nano_time().alias("end")
    )
