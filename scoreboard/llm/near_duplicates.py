"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Prefix filtering relies on similar sets sharing one of their rarest shingles (their prefix).
Documents with the same prefix and size form a group. Indexing and candidate filtering run on
groups only; each candidate pair is then expanded into its members, whose sets are verified.

A cluster can cover much of the corpus, so its pairs are never materialized. The join runs in
bounded-size tiles that emit only the links that merge components. There are two passes:

1. Each group is assigned to a hub, the most representative group it shares a prefix shingle with.
   A large hub is salted across several blocks and replicated into each, which connects the blocks.
2. Two blocks are compared only on shingles that still span different components. Every similar
   pair that the first pass left unconnected shares such a shingle, so no link is missed.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreboard.errors import InvalidArgument
from scoreboard.llm.batches import map_groups
from scoreboard.llm.columns import unwrap_rows, wrap_rows
from scoreboard.llm.prefix_join import JaccardThreshold, count_tile, link_tile
from scoreboard.llm.prefixes import build_keyed_texts, compute_shared_prefixes
from scoreboard.llm.staging import Stage, write_staging_table, workspace
from scoreboard.operators.components import connected_components
from scoreboard.operators.joins import lookup
from scoreboard.operators.ranking import keep_first_per_key

BLOCK_SHINGLES = 2**18
# Per-member overhead in a tile, added to its shingle count; this bounds the members per block.
_MEMBER_WEIGHT = 256
_NUM_SALTS = 128


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the cluster's lowest id) for each row.

    Two documents are linked if the Jaccard similarity of their sets of `width`-word shingles is at
    least `similarity`, and clusters are the connected components. All shingles are used regardless
    of text length, and are compared by 64-bit fingerprints. `block_shingles` controls the tile size
    and does not affect the result.

    `count_links` adds `n_links`, the number of other similar rows, counting duplicate rows once.
    Memory stays bounded and pairs are not materialized, but every pair of distinct similar texts is
    verified, so runtime is quadratic in the size of the largest near-duplicate cluster.

    A null or wordless text has no shingles and forms a singleton cluster. A row with a null
    `doc_id` has no links and a null `component_id`. Rows that share an id are treated as one
    document, linked through any of their texts. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise InvalidArgument(
            "shingles need a word, and the similarity must be in (0, 1]"
        )
    threshold = JaccardThreshold(
        *Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
    )
    with workspace(docs.sparkSession) as stage:
        texts = build_keyed_texts(docs)
        keys = stage(texts.drop("text"))
        prefixes = compute_shared_prefixes(texts, keys, width, threshold, stage).select(
            "*", "doc.doc_id"
        )
        shingle_sets = prefixes.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
        members = stage(_deduplicate_sets(shingle_sets))
        postings = stage(_build_postings(members, threshold))
        assignments = stage(_assign_blocks(members, postings, block_shingles, stage))
        links = _join_tiles(
            _build_intra_block_tiles(assignments), shingle_sets, threshold
        )
        components = connected_components(
            stage(links.unionByName(_link_exact_duplicates(shingle_sets)))
        )

        block_members = stage(_with_component(assignments.drop("hub"), components))
        tiles = _build_cross_block_tiles(block_members, postings, threshold, stage)
        links = stage(_join_tiles(tiles, shingle_sets, threshold))
        if not links.isEmpty():
            components = connected_components(
                links.union(components.select("node", "root"))
            )
        labelled = _with_component(prefixes, components).selectExpr(
            "doc", "doc_id", "size AS n_shingles", "component AS component_id"
        )
        if count_links:
            link_counts = stage(
                _count_links(
                    shingle_sets, members, assignments, postings, threshold, stage
                )
            )
            labelled = labelled.join(link_counts, "doc", "left").fillna({"n_links": 0})
        return write_staging_table(
            lookup(keys.select("doc"), labelled, "doc").drop("doc")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each cluster, preserving all columns.

    Rows with a null id are all kept. Among rows that share an id, the one whose text sorts first
    is kept.
    """
    clusters = cluster_near_duplicates(docs, width, similarity).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = write_staging_table(
        clusters.groupBy("doc_id")
        .agg(
            F.expr("min(component_id) = doc_id AS is_first"), F.count("*").alias("rows")
        )
        .filter("NOT is_first OR rows > 1")
    )
    wrapped = wrap_rows(docs, doc_id=F.col("doc_id"))
    deduplicated = wrapped.join(duplicate_ids, "doc_id", "left_anti")
    repeated_ids = duplicate_ids.filter("is_first")
    if not repeated_ids.isEmpty():
        order_by = [F.col("row.text"), F.to_json("row")]
        deduplicated = deduplicated.union(
            keep_first_per_key(
                wrapped.join(repeated_ids, "doc_id", "left_semi"), ["doc_id"], order_by
            )
        )
    return unwrap_rows(deduplicated)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    doc_id = F.col("doc.doc_id")
    labelled = df.join(components, doc_id == F.col("node"), "left")
    return labelled.withColumn("component", F.coalesce("root", doc_id)).drop(
        "node", "root"
    )


def _link_exact_duplicates(shingle_sets: DataFrame) -> DataFrame:
    """Link each document to the lowest id with the same shingle set, salting to avoid skew."""
    join_keys = ["digest", "salt"]
    salted = shingle_sets.select(
        "doc_id", "digest", F.pmod(F.hash("doc_id"), F.lit(_NUM_SALTS)).alias("salt")
    )
    min_doc_id = F.min(F.min("doc_id")).over(Window.partitionBy("digest"))
    canonical_ids = salted.groupBy(*join_keys).agg(min_doc_id.alias("neighbour"))
    return lookup(salted, canonical_ids, join_keys).selectExpr(
        "doc_id AS node", "neighbour"
    )


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return each distinct set's first `doc`, `copies` and `group` (a hash of size and prefix)."""
    group_key = F.unhex(F.md5(F.to_json(F.struct("size", "prefix"))))
    return (
        shingle_sets.groupBy("digest", "size", "prefix")
        .agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
        .withColumn("group", group_key)
    )


def _build_postings(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Build an inverted index of the groups, pruned to entries that could link two sets.

    `remaining` counts a set's shingles from this one onward. `leader` is the posting list entry
    with the smallest fraction of rarer shingles, which among near duplicates is the one closest to
    the original. A group can span several blocks, so shingles shared only within it are also kept.
    """
    groups = members.groupBy("group", "size", "prefix").agg(
        F.min("doc").alias("doc"), F.count("*").alias("members")
    )
    min_overlap = F.expr(
        f"(size * {threshold.numerator} - 1) DIV {threshold.denominator} + 1"
    )
    entries = groups.select(
        "*", (min_overlap - 1 + F.size("prefix")).alias("most"), F.posexplode("prefix")
    ).selectExpr(
        "group",
        "size",
        "members",
        "col AS shingle",
        "most - pos AS remaining",
        "struct(1 - most / size AS oddness, doc) AS claim",
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.sum("members").alias("holders"),
        F.min("size").alias("smallest"),
        F.min("claim").alias("leader"),
    )
    return (
        lookup(
            entries.drop("claim"),
            shingle_stats.filter("holders > 1"),
            "shingle",
            "inner",
        )
        .filter(threshold.reached(F.col("remaining"), F.col("size"), F.col("smallest")))
        .select("shingle", "group", "size", "remaining", "leader")
    )


def _assign_blocks(
    members: DataFrame, postings: DataFrame, block_shingles: int, stage: Stage
) -> DataFrame:
    """Return the `group`, `hub` and `block` of each member. Small hubs share a block."""
    leaders = postings.groupBy("group").agg(F.min("leader")["doc"].alias("leader"))
    groups = members.groupBy("group").agg(
        F.min("doc").alias("first"),
        F.sum(F.col("size") + _MEMBER_WEIGHT).alias("weight"),
    )
    hubs = stage(
        groups.join(leaders, "group", "left").withColumn(
            "hub", F.coalesce("leader", "first")
        )
    )
    n_blocks = max(
        1, math.ceil((hubs.agg(F.sum("weight")).first()[0] or 0) / block_shingles)
    )
    salt_counts = hubs.groupBy("hub").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("spread")
    )
    salt = F.pmod(F.xxhash64("doc"), "spread")
    return lookup(
        members.select("doc", "group"), lookup(hubs, salt_counts, "hub"), "group"
    ).select(
        "doc",
        "group",
        "hub",
        F.pmod(F.hash("hub") + salt, F.lit(n_blocks)).alias("block"),
    )


def _build_intra_block_tiles(assignments: DataFrame) -> DataFrame:
    """Build one self-join tile per block, containing its members and their hubs."""
    return (
        assignments.select("block", F.explode(F.array("doc", "hub")).alias("doc"))
        .distinct()
        .selectExpr(
            "block low", "block high", "doc", "doc.doc_id side", "doc.doc_id component"
        )
    )


def _build_cross_block_tiles(
    block_members: DataFrame,
    postings: DataFrame,
    threshold: JaccardThreshold,
    stage: Stage,
) -> DataFrame:
    """Pair each member with every other block that may hold a match in another `component`."""
    subgroup_keys = ["group", "block", "component"]
    subgroups = block_members.select(*subgroup_keys).distinct()
    entries = stage(lookup(subgroups, postings.drop("leader"), "group", "inner"))
    shingle_flags = entries.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS open")
    )
    entries = stage(
        lookup(entries, shingle_flags.filter("open"), "shingle", "left_semi")
    )
    block_stats = entries.groupBy("shingle", F.col("block").alias("other")).agg(
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
        F.min("size").alias("smallest"),
        F.max("remaining").alias("most"),
    )
    candidate_blocks = (
        lookup(entries, block_stats, "shingle", "inner")
        .filter("other <> block AND (component <> lowest OR component <> highest)")
        .filter(
            threshold.reached(
                F.least("remaining", "most"), F.col("size"), F.col("smallest")
            )
        )
        .select(*subgroup_keys, "other")
        .distinct()
    )
    return lookup(block_members, candidate_blocks, subgroup_keys, "inner").selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "doc",
        "block AS side",
        "component",
    )


def _join_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    members = tiles.join(shingle_sets.drop("digest"), "doc").drop("doc")
    link_fn = partial(link_tile, threshold=threshold)
    return map_groups(members, ["low", "high"], link_fn, "node long, neighbour long")


def _count_links(
    shingle_sets: DataFrame,
    members: DataFrame,
    assignments: DataFrame,
    postings: DataFrame,
    threshold: JaccardThreshold,
    stage: Stage,
) -> DataFrame:
    """Return `n_links` per `doc`. Two sets are compared only in the tile for their block pair."""
    block_members = assignments.selectExpr(
        "doc", "group", "block", "block AS component"
    )
    intra_block = assignments.selectExpr(
        "block AS low", "block AS high", "doc", "block AS side"
    )
    cross_block = _build_cross_block_tiles(
        block_members, postings, threshold, stage
    ).drop("component")
    tiles = (
        intra_block.unionByName(cross_block)
        .join(members.select("doc", "copies"), "doc")
        .join(shingle_sets, "doc")
        .withColumn("side", F.expr("IF(low = high, digest, binary(string(side)))"))
    )
    count_fn = partial(count_tile, threshold=threshold)
    link_counts = (
        map_groups(
            tiles.drop("doc"), ["low", "high"], count_fn, "digest binary, n_links long"
        )
        .union(members.selectExpr("digest", "copies - 1"))
        .groupBy("digest")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return lookup(shingle_sets.select("doc", "digest"), link_counts, "digest").drop(
        "digest"
    )
