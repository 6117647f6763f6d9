"""Tests for quality rules: counts against a Python reference, and cascade ordering."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from scoreboard.llm import queries, text_quality
from scoreboard.llm.text_counts import COUNT_COLUMNS, Text
from scoreboard.llm.text_quality import (
    apply_cascade,
    find_cheapest_order,
    first_failed_rule,
    order_rules,
)
from tests.helpers import plan_of, tuples
from tests.llm.made_up import documents, random_text


def reference_counts(text: str) -> list[int]:
    word_re = re.compile(r"\S+", re.ASCII)
    words = word_re.findall(text)
    lines = [line for line in text.split("\n") if word_re.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        " \x0b",
        "😀",
        "é\xa0",
        "#|",
        " ",
        "\x1c",
    ]
    texts = [
        None,
        "",
        " \n \n ",
        "a " * 5,
        "a " * 6,
        random_text(rng, 60_000) + " x y z x y z" * 9,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(200)
    ]
    # Repeated-word ratios exactly at the 20% threshold and just above it.
    texts += [f"v w x y z {random_text(rng, count)} v w x y z" for count in (40, 39)]
    rows = [*enumerate(texts), (0, None), (None, "no id")]
    report = text_quality.build_quality_report(documents(spark, rows)).collect()
    assert len(report) == len(rows)
    for row in report:
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(row.text or "")
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept in (False, not row.base_failed) and row.row == "extra"


def test_low_quality_text_is_rejected_by_expected_rule(spark):
    rng = random.Random(2)
    texts_by_rule = {
        None: random_text(rng, 50),
        "too_short": "only four words here",
        "repeated_words": f"{random_text(rng, 8)} " * 3,
        "symbols": random_text(rng, 50).replace(" ", " | "),
        "shouting": random_text(rng, 50).upper(),
        "few_letters": " ".join(map(str, range(1000, 1050))),
        "odd_word_length": " ".join(
            random_text(rng, 6).replace(" ", "") for _ in range(20)
        ),
        "repeated_lines": "".join(
            f"{random_text(rng, 9)}\nlike\nreply\nquote\n" for _ in range(9)
        ),
    }
    result_df = apply_cascade(documents(spark, [*enumerate(texts_by_rule.values())]))
    assert tuples(result_df, "doc_id", "rejected_by") == [*enumerate(texts_by_rule)]


def test_redundant_rule_is_ordered_last():
    outcomes = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert find_cheapest_order(outcomes, [2, 3, 5]) == [0, 2, 1]
    assert find_cheapest_order(outcomes, [200, 100, 5]) == [2, 1, 0]


def test_rules_are_ordered_by_measured_cost_and_rejection_rate(spark):
    docs_df = spark.range(1000).selectExpr(
        "repeat('some words ', 200 + int(id % 2)) AS text"
    )

    def has_odd_length(text):
        return F.octet_length(text.whole) % 2 == 1

    rules = {
        "never": lambda text: F.octet_length(text.whole) < 0,
        "slow": lambda text: (text.n_repeat_words > 0) & ~has_odd_length(text),
        "quick": has_odd_length,
    }
    assert list(order_rules(docs_df, Text.of(docs_df.text), rules)) == [
        "quick",
        "slow",
        "never",
    ]


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    rules = {
        "empty": lambda t: t.n_words == 0,
        "trap": lambda t: F.raise_error(t.whole).isNull(),
    }
    docs_df = documents(spark, [(1, "")]).repartition(1)
    assert (
        docs_df.select(first_failed_rule(Text.of(docs_df.text), rules)).first()[0]
        == "empty"
    )


def test_query_matches_quality_labels_without_udfs_or_shuffles(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan_of(verdicts_df))
    labelled_df = verdicts_df.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    accuracy_df = labelled_df.where("NOT base_failed").selectExpr(
        "avg(int(int(kept) = quality))"
    )
    assert accuracy_df.first()[0] >= 0.99
