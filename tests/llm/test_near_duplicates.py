"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from scoreboard.llm import near_duplicates, prefixes, queries
from scoreboard.llm.batches import map_groups
from scoreboard.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from scoreboard.llm.prefix_join import JaccardThreshold, link_tile
from scoreboard.llm.shingles import build_shingle_set
from tests.compare import assert_same_rows
from tests.helpers import tuples
from tests.llm.made_up import documents, random_text, words


def get_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_classes(rows: list[tuple], width: int, similarity: Fraction) -> Counter:
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, left), (b, right) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        if len(left & right) >= similarity * len(left | right):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in shingle_sets
    )


def apply_random_edits(
    rng: random.Random, source: list[str], n_edits: int
) -> list[str]:
    edited = list(source)
    for word in words(rng, n_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def make_near_duplicate_corpus() -> list[tuple]:
    rng = random.Random(1)
    source = words(rng, 150)
    passage = random_text(rng, 60)
    long_source = words(rng, 30_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        "two words",
        "two\x0bwords",
        "a\xa0b",
        "a b",
    ]
    texts += [" ".join(source)] * 30 + [
        " ".join(long_source),
        " ".join(apply_random_edits(rng, long_source, 50)),
    ]
    texts += [
        " ".join(apply_random_edits(rng, source, rng.randint(1, 5))) for _ in range(90)
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(2, 40))}" for _ in range(50)]
    # A chain of near-duplicates with dissimilar endpoints, and sliding windows over one text.
    chain_words, window_source = words(rng, 120), words(rng, 500)
    texts += [
        " ".join(chain_words := apply_random_edits(rng, chain_words, 2))
        for _ in range(50)
    ]
    texts += [
        " ".join(window_source[i : i + rng.randint(90, 110)])
        for i in rng.sample(range(400), 70)
    ]
    # Pairs exactly at each threshold (17/20 at width 4, 4/5 at width 5), and one shingle below.
    for sizes in ((20, 23), (19, 23), (20, 24), (19, 24)):
        pair_words = words(rng, 30)
        texts += [" ".join(pair_words[:size]) for size in sizes]
    rng.shuffle(texts)
    duplicate_row = (2**40, random_text(rng, 20))
    return [
        *enumerate(texts, -20),
        duplicate_row,
        duplicate_row,
        (None, " ".join(source)),
    ]


@pytest.mark.parametrize(
    ("width", "similarity", "block_shingles"), [(4, "0.85", 3_000), (5, "0.8", 20_000)]
)
def test_clusters_match_brute_force_connected_components(
    spark, width, similarity, block_shingles
):
    corpus = make_near_duplicate_corpus()
    docs_df = documents(spark, corpus)
    actual = cluster_near_duplicates(
        docs_df, width, float(similarity), block_shingles
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_classes(
        corpus, width, Fraction(similarity)
    )


def test_link_counts_match_pairwise_comparison(spark):
    corpus = make_near_duplicate_corpus()
    shingle_sets = {
        row: get_shingles(row[1], 5) for row in corpus if row[0] is not None
    }
    link_counts = Counter()
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 5 * overlap >= 4 * (len(left) + len(right) - overlap):
            link_counts.update([a, b])
    docs_df = documents(spark, corpus)
    actual = cluster_near_duplicates(
        docs_df, block_shingles=10_000, count_links=True
    ).collect()
    expected = Counter((row[0], link_counts[row]) for row in corpus)
    assert Counter((row.doc_id, row.n_links) for row in actual) == expected


def test_group_members_are_compared_across_blocks(spark):
    # Equal-sized documents with the same rare words, split into two clusters by their common words.
    sections = {"rare": 15, "left": 35, "right": 35}
    rare, *bodies = (
        " ".join(f"{name}{n}" for n in range(size)) for name, size in sections.items()
    )
    rows = [(n, f"own{n} {rare} {bodies[n % 2]}") for n in range(40)]
    padding = [" ".join(f"pad{n}x{i}" for i in range(60)) for n in range(30)]
    rows += [(100 + n, f"{pad} {' '.join(bodies)}") for n, pad in enumerate(padding)]
    actual = cluster_near_duplicates(
        documents(spark, rows), 1, 0.8, block_shingles=1_000
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_classes(rows, 1, Fraction(4, 5))


def test_duplicate_rows_and_ids_do_not_cause_skew(spark, monkeypatch):
    max_group_sizes = []

    def map_groups_spy(df, by, *args):
        max_group_sizes.append(
            df.groupBy(*by).count().selectExpr("nvl(max(count), 0)").first()[0]
        )
        return map_groups(df, by, *args)

    for module in (near_duplicates, prefixes):
        monkeypatch.setattr(module, "map_groups", map_groups_spy)
    monkeypatch.setattr(prefixes, "SHARD_BYTES", 5_000)
    rng = random.Random(4)
    texts = [random_text(rng, 30) for _ in range(200)]
    rows = (
        [(1, texts[0])] * 200 + [(None, texts[0])] * 200 + [(2, text) for text in texts]
    )
    rows += [(10 + n, f"{text} x") for n, text in enumerate(texts)]
    actual = cluster_near_duplicates(
        documents(spark, rows), block_shingles=5_000
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_classes(rows, 5, Fraction(4, 5))
    assert max(max_group_sizes) < 100


def test_link_tile_returns_spanning_tree_instead_of_all_pairs():
    rng = random.Random(2)
    threshold = JaccardThreshold(4, 5)
    source = words(rng, 300)
    shingle_sets = [
        build_shingle_set(" ".join(apply_random_edits(rng, source, 1)).encode(), 5)
        for _ in range(400)
    ]
    ids = list(range(len(shingle_sets)))
    columns = {
        "size": [len(s) for s in shingle_sets],
        "prefix": [s[: threshold.prefix_length(len(s))] for s in shingle_sets],
        "shingles": [s.tobytes() for s in shingle_sets],
    }
    tile = pa.table(columns | dict.fromkeys(["doc_id", "side", "component"], ids))
    assert len(link_tile(tile, threshold)["node"]) == len(shingle_sets) - 1


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(3)
    text = random_text(rng, 100)
    other = random_text(rng, 100)
    rows = [
        (5, text),
        (3, f"{text} x"),
        (7, other),
        (7, other),
        (8, None),
        (9, ""),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert tuples(deduplicated_df, "doc_id", "size") == [
        (n, "extra") for n in (3, 7, 8, 9, None)
    ]


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries.JACCARD_CLASSES_SQL).arrow())
    assert_same_rows(queries.jaccard_classes(spark, small_dir).toArrow(), expected)
