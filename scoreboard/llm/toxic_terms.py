"""Vocabulary selection and term counting for the toxicity classifier.

Toxic text consists mostly of ordinary words, so nearest neighbours over the full vocabulary would
match on topic rather than tone. The vocabulary is therefore limited to words and stems (`idio*`)
that are significantly more frequent in toxic examples, plus a single out-of-vocabulary term.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.llm.batches import Columns, map_slices
from scoreboard.llm.shingles import build_shingle_set, split_into_chunks
from scoreboard.llm.staging import Stage

OTHER_WORDS = "*"
STEM_LENGTHS = range(3, 9)
# The cap on a term's count per example, and the minimum number of toxic examples containing it.
_MAX_COUNT_PER_EXAMPLE = 3
_MIN_EXAMPLES = 2
_WORD = re.compile(r"\w+")


def select_terms(examples: DataFrame, max_terms: int, stage: Stage) -> list[str]:
    """Return `OTHER_WORDS`, then the terms passing a likelihood-ratio test, most significant first.

    `examples` has `doc_id`, `toxic` and binary `text`. The test corrects for multiple comparisons.
    """
    partial_counts = map_slices(
        _drop_near_duplicates(examples, stage),
        _compute_term_stats,
        "term string, examples long, toxic long, clean long",
        max_bytes=2**21,
    )
    counts = stage(partial_counts.groupBy("term").sum().toDF(*partial_counts.columns))
    has_min_support = F.col("examples") >= _MIN_EXAMPLES
    n_toxic, n_clean, n_tested = counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count_if(has_min_support)
    ).first()
    if not (n_tested and n_clean):
        return [OTHER_WORDS]
    toxic_share = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = F.expr(
        f"toxic * ln(toxic / (toxic + clean) / {toxic_share}D)"
        f" + nvl(clean * ln(clean / (toxic + clean) / {1 - toxic_share}D), 0)"
    )
    candidates = (
        counts.filter(
            has_min_support
            & (F.col("toxic") / F.expr("toxic + clean") > (1 + toxic_share) / 2)
        )
        .filter(log_likelihood_ratio >= math.log(n_tested))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", "toxic")
        .take(max_terms * (len(STEM_LENGTHS) + 1))
    )
    # A stem with the same toxic count as a longer term it prefixes would only add false positives.
    redundant_stems = {
        (f"{term[:length]}*", count)
        for term, count in candidates
        for length in range(len(term.rstrip("*")))
    }
    terms = [term for term, count in candidates if (term, count) not in redundant_stems]
    return [OTHER_WORDS, *terms[:max_terms]]


def count_terms(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace the binary `text` column with vocabulary indices (`terms`) and their `counts`."""
    automaton = ahocorasick.Automaton()
    for term_id, term in enumerate(vocabulary[1:], 1):
        is_stem = term.endswith("*")
        automaton.add_word(
            f" {term[:-1]}" if is_stem else f" {term} ", (term_id, is_stem)
        )
    automaton.make_automaton()
    passthrough_schema = texts.drop("text").schema

    def count_matches(text: bytes) -> list[tuple[int, int]]:
        term_counts = Counter()
        for words in _split_words(text):
            line = f" {' '.join(words)} "
            matches = [
                (line.rfind(" ", 0, end), term_id)
                for end, (term_id, is_stem) in (
                    automaton.iter(line) if len(automaton) else ()
                )
                if not (is_stem and line[end + 1] == " ")
            ]
            term_counts.update(term_id for _, term_id in matches)
            term_counts[0] += len(words) - len(
                {word_start for word_start, _ in matches}
            )
        return sorted((+term_counts).items())

    def count_batch(rows: pa.RecordBatch) -> Iterator[Columns]:
        term_counts = [count_matches(text) for text in rows["text"].to_pylist()]
        yield {name: rows[name] for name in passthrough_schema.names} | {
            "terms": [[term for term, _ in pairs] for pairs in term_counts],
            "counts": [[count for _, count in pairs] for pairs in term_counts],
        }

    schema = f"{passthrough_schema.toNullable().toDDL()}, terms array<int>, counts array<int>"
    return map_slices(texts, count_batch, schema)


def _split_words(text: bytes) -> Iterator[list[str]]:
    return (
        _WORD.findall(chunk.decode(errors="replace").lower())
        for chunk in split_into_chunks(text)
    )


def _drop_near_duplicates(examples: DataFrame, stage: Stage) -> DataFrame:
    """Drop examples whose lowest or highest shingles match those of one with a lower `doc_id`.

    Otherwise every rare word in a heavily duplicated toxic text would look like strong evidence.
    """

    def compute_signatures(rows: pa.RecordBatch) -> Iterator[Columns]:
        shingle_sets = [build_shingle_set(text, 5) for text in rows["text"].to_pylist()]
        for band in (slice(2), slice(-2, None)):
            yield {
                "doc_id": rows["doc_id"],
                "signature": [s[band].tobytes() for s in shingle_sets],
            }

    signatures = stage(
        map_slices(examples, compute_signatures, "doc_id long, signature binary")
    )
    first_ids = signatures.groupBy("signature").agg(F.min("doc_id").alias("first"))
    duplicates = signatures.join(F.broadcast(first_ids), "signature").filter(
        "doc_id > first"
    )
    # Both broadcasts are small: at most two short rows per example, and the example count is capped.
    return examples.join(
        F.broadcast(duplicates.select("doc_id")), "doc_id", "left_anti"
    )


def _compute_term_stats(rows: pa.RecordBatch) -> Iterator[Columns]:
    toxic_doc_freq = Counter()
    counts_by_label = [Counter(), Counter()]
    for text, toxic in zip(rows["text"].to_pylist(), rows["toxic"].to_pylist()):
        term_counts = Counter()
        for words in _split_words(text):
            term_counts.update(words)
            for length in STEM_LENGTHS:
                term_counts.update(
                    [f"{word[:length]}*" for word in words if len(word) > length]
                )
        terms = list(term_counts)
        toxic_doc_freq.update(terms if toxic else ())
        for occurrence in range(1, _MAX_COUNT_PER_EXAMPLE + 1):
            counts_by_label[toxic].update(terms)
            terms = [term for term in terms if term_counts[term] > occurrence]
    terms = list(counts_by_label[0].keys() | counts_by_label[1].keys())
    columns = {
        "examples": toxic_doc_freq,
        "toxic": counts_by_label[1],
        "clean": counts_by_label[0],
    }
    yield {"term": terms} | {
        name: [c.get(t, 0) for t in terms] for name, c in columns.items()
    }
