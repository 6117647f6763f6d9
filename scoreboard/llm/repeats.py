"""Remove long repeated substrings using suffix sorting on a prefix-free parse.

1. Parse each document into phrases and count them across the corpus. Every repeat contains a whole
   phrase, so suffixes that lead into a unique phrase need no sorting.
2. Mark parse suffixes with identical contexts as repeats without sorting them. This resolves most
   repetitive text at the cost of one row per phrase instead of one per byte.
3. Range-sort the remaining entries, which lie near the ends of repeats, to build their part of the
   parse's suffix array. Combine each batch with its phrases' suffix array to get the corpus order.
4. Repartition entries whose neighbours may be in another batch, this time in dictionary order.
   Compare the few suffixes that cross a batch boundary in both passes by digest.

No step collects all occurrences of a phrase in one task, however frequent the phrase is.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreboard.errors import InvalidArgument
from scoreboard.llm.batches import map_slices
from scoreboard.llm.columns import document_key, let, text_bytes, unwrap_rows, wrap_rows
from scoreboard.llm.prefix_free import HASHED_BYTES, Parsing
from scoreboard.llm.staging import Stage, write_staging_table, workspace
from scoreboard.operators.joins import broadcast_if_small, lookup, semi_join

MIN_LENGTH = 400
_COMPARISON_SCHEMA = "start int, first int, last int, head binary, tail binary, mirror binary, edge binary"


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may overlap or share a document but never span
    documents, and all are removed. Returns every row of `docs` with these columns added or replaced:

    - `removed_spans`: the maximal removed spans, as byte offsets `start` and `end` (exclusive);
    - `kept_bytes`: exactly the remaining bytes;
    - `kept_text`: the remaining text, without partial UTF-8 characters.

    A null text is treated as empty and stays null in `kept_text`. Each row is a separate document
    regardless of `doc_id`, so duplicate rows count as repeats of each other. Empty input gives empty
    output. Across batches, equality is determined by fingerprints of at least 64 bits.
    """
    if min_length < 2 * HASHED_BYTES:
        raise InvalidArgument(
            f"a repeat has at least {2 * HASHED_BYTES} bytes, not {min_length}"
        )
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("text"))
    with workspace(docs.sparkSession) as stage:
        starts = _find_repeat_starts(texts, Parsing(min_length), stage)
        spans = write_staging_table(_merge_spans(starts, min_length))

    n_docs, mean_spans = spans.agg(
        F.count("*"), F.zeroifnull(F.avg(F.size("spans")))
    ).first()
    spans = broadcast_if_small(spans, n_docs, 128 + 32 * mean_spans)
    docs_with_spans = wrap_rows(docs, doc=document_key()).join(spans, "doc", "left")
    text = F.col("row.text").cast("string")
    removed_spans = F.col("spans")
    data = F.coalesce(text, F.lit("")).cast("binary")
    segments = let(
        data, lambda doc_bytes: _slice_outside_spans(doc_bytes, removed_spans)
    )
    return unwrap_rows(
        docs_with_spans,
        removed_spans=F.coalesce(removed_spans, F.array()),
        kept_bytes=F.nvl2(
            removed_spans, F.array_join(segments, "").cast("binary"), data
        ),
        kept_text=F.nvl2(
            removed_spans,
            F.array_join(F.transform(segments, _trim_partial_utf8), ""),
            text,
        ),
    )


def _find_repeat_starts(texts: DataFrame, parser: Parsing, stage: Stage) -> DataFrame:
    """Return the offset ranges (`first` to `last`) where repeats begin, by `doc` and phrase `start`."""

    def build_schema(columns: str) -> StructType:
        return StructType.fromDDL(
            f"doc {texts.schema['doc'].dataType.simpleString()}, {columns}"
        )

    def sort_and_compare(
        df: DataFrame, compare: Callable, *sort_cols: str
    ) -> DataFrame:
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        batch_limits = {"sized_by": None, "max_rows": parser.rows_per_sort}
        return stage(
            map_slices(
                sorted_df, compare, build_schema(_COMPARISON_SCHEMA), **batch_limits
            )
        )

    entry_schema = build_schema(
        "start int, lead int, reach int, phrase long, context long"
    )
    entries = stage(map_slices(texts, parser.parse, entry_schema))
    candidates = stage(
        lookup(entries, _find_duplicate_keys(entries, "phrase"), "phrase", "left_semi")
    )
    representative = F.min(F.struct("doc", "start", "lead", "reach")).alias("entry")
    contexts = stage(
        candidates.groupBy("phrase", "context").agg(
            F.count("*").alias("count"), representative
        )
    )

    # A unique context may overlap a repeated one, so include a representative of each in the sort.
    unresolved = semi_join(contexts, contexts.filter("count = 1"), "phrase").select(
        "entry.*"
    )
    by_tail = sort_and_compare(
        stage(_with_context_bytes(unresolved, texts)),
        parser.compare_by_tail,
        "tail",
        "head",
    )
    boundary_entries = by_tail.filter("mirror IS NOT NULL")
    by_head = sort_and_compare(
        boundary_entries, parser.compare_by_head, "mirror", "tail"
    )
    boundary_suffixes = by_head.filter("edge IS NOT NULL")
    suffix_matches = (
        by_tail.filter("mirror IS NULL")
        .union(by_head.filter("edge IS NULL"))
        .union(
            lookup(
                boundary_suffixes,
                _find_duplicate_keys(boundary_suffixes, "edge"),
                "edge",
                "left_semi",
            )
        )
    )

    context_matches = lookup(
        candidates, contexts.filter("count > 1"), ["phrase", "context"], "left_semi"
    )
    context_matches = context_matches.selectExpr(
        "doc",
        "start",
        "start - lead AS first",
        f"start + reach - {parser.depth} AS last",
    )
    return context_matches.union(suffix_matches.select(*context_matches.columns))


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter("count > 1").drop("count")


def _with_context_bytes(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each parse entry's context bytes, split into `head` and `tail` at its trigger."""
    positions = F.collect_list(F.struct("start", "lead", "reach"))
    positions_by_doc = entries.groupBy("doc").agg(positions.alias("at"))

    def extract_context(entry: Column) -> Column:
        return F.struct(
            entry["start"].alias("start"),
            F.substring(
                "text", entry["start"] - entry["lead"] + 1, entry["lead"]
            ).alias("head"),
            F.substring("text", entry["start"] + 1, entry["reach"]).alias("tail"),
        )

    return lookup(texts, positions_by_doc, "doc", "inner").select(
        "doc", F.inline(F.transform("at", extract_context))
    )


def _merge_spans(starts: DataFrame, min_length: int) -> DataFrame:
    """Merge each document's overlapping or adjacent repeats into maximal spans.

    All repeats that lead into the same trigger cover it, so they form one contiguous span.
    """

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def merge_overlapping(spans: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(spans, i - 1)["end"] < F.get(spans, i)["start"], F.lit(True)
            )

        opening_spans = F.filter(spans, lambda _, i: has_gap_before(i))
        closing_spans = F.filter(spans, lambda _, i: has_gap_before(i + 1))
        return F.zip_with(opening_spans["start"], closing_spans["end"], make_span)

    return (
        starts.groupBy("doc", "start")
        .agg(make_span(F.min("first"), F.max("last") + min_length).alias("span"))
        .groupBy("doc")
        .agg(
            let(F.sort_array(F.collect_list("span")), merge_overlapping).alias("spans")
        )
    )


def _slice_outside_spans(data: Column, spans: Column) -> Column:
    """Return the segments of `data` outside `spans`, as strings that may not be valid UTF-8."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )


def _trim_partial_utf8(piece: Column) -> Column:
    trimmed = F.btrim(F.make_valid_utf8(piece), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.coalesce(F.try_validate_utf8(piece), trimmed)
