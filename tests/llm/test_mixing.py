"""Tests for source mixing: targets against iterative redistribution, and sampling guarantees."""

import random
from collections import Counter

import pytest

from scoreboard.errors import InvalidArgument
from scoreboard.llm.mixing import mix_sources, plan_mix
from tests.helpers import make_df, tuples
from tests.llm.made_up import with_conflicting_columns

SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes: dict, weights: dict, total: float, limit: float) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: limit * sizes[s]
            for s in uncapped
            if scale * weights[s] > limit * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    counts = {
        "hot": 900,
        "B": 150,
        "a": 200,
        "src10": 8,
        "src2": 90,
        "\uffff": 120,
        "😀": 70,
    }
    sources = [source for source, n in (counts | {None: 100}).items() for _ in range(n)]
    rows = [
        (n, source, "w\t" * rng.randint(1, 300)) for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, "a", None),
        (-2, "blank", ""),
        (-3, "hot", "w " * 20_000),
        (None, "B", "w w"),
    ]
    return rows + edge_cases + [rows[0]] * 2


@pytest.fixture(scope="module")
def planned(spark, corpus):
    return plan_mix(
        with_conflicting_columns(make_df(spark, SCHEMA, corpus)), (5, 2, 1), 1.5, 2
    ).collect()


def test_targets_are_proportional_to_weights_up_to_repeat_limit(corpus, planned):
    sizes = Counter()
    for _, source, text in corpus:
        sizes[source] += len((text or "").split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert len(planned) == len(corpus)
    for row in planned:
        assert (row.size, row.source_size) == (
            len((row.text or "").split()),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)


def test_each_source_is_within_half_a_document_of_target(planned):
    for source in {row.source for row in planned}:
        rows = [row for row in planned if row.source == source]
        sampled_size = sum(r.size * r.copies for r in rows)
        min_copies = min(r.copies for r in rows)
        assert abs(sampled_size - rows[0].target) <= max(row.size for row in rows) / 2
        assert {row.copies for row in rows} <= {min_copies, min(min_copies + 1, 2)}


def test_mix_replicates_full_rows_regardless_of_input_order(
    spark, corpus, planned, many_partitions
):
    docs_df = with_conflicting_columns(
        make_df(spark, SCHEMA, corpus[::-1]).repartition(5)
    )
    mixed_df = mix_sources(docs_df, (5, 2, 1), volume=1.5, max_repeats=2)
    assert mixed_df.columns == docs_df.columns
    expected = Counter(
        (row.doc_id, "extra") for row in planned for _ in range(row.copies)
    )
    assert Counter(tuples(mixed_df, "doc_id", "copies")) == expected


def test_sampling_favours_longer_documents_and_excludes_unlisted_sources(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id",
        "IF(id < 8000, 'named', 'other') AS source",
        "repeat('w ', IF(id % 2 = 0, 10, 400)) AS text",
    )
    plan_df = plan_mix(docs_df, {"named": 1}, volume=4 / 9)
    sampling_rates = tuples(plan_df.groupBy("source", "size").avg("copies"))
    assert [rate for *_, rate in sampling_rates] == pytest.approx(
        [0.33, 0.5, 0, 0], abs=0.03
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(InvalidArgument):
        plan_mix(make_df(spark, SCHEMA, []), [1, -1])
