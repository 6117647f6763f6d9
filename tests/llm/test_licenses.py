"""Tests for licence notice detection: seeded search against a reference edit distance."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreboard.errors import InvalidArgument
from scoreboard.llm import queries
from scoreboard.llm.licenses import NOTICES, Notice, NoticeScanner, scan_licenses
from tests.helpers import tuples
from tests.llm.made_up import documents, random_text

PHRASE = "all rights reserved"


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    costs = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(text):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[-1] + 1)
            )
    return min(costs)


@pytest.fixture(scope="module")
def scanner():
    return NoticeScanner([Notice("reserved", PHRASE, 2)])


@given(
    st.lists(
        st.tuples(st.integers(0, 24), st.integers(0, 1), st.text("aer é", max_size=1)),
        max_size=4,
    ),
    st.sampled_from(["", "x "]),
)
@settings(max_examples=1000, deadline=None)
def test_mutated_notice_matches_iff_within_max_edits(scanner, mutations, padding):
    text = f"{padding}{PHRASE} {padding}"
    for pos, n_deleted, inserted in mutations:
        text = text[:pos] + inserted + text[pos + n_deleted :]
    edits = substring_edit_distance(f" {PHRASE} ", f" {' '.join(text.split())} ")
    assert [match.edits for match in scanner.scan(text.encode())[1]] == [edits] * (
        edits <= 2
    )


@given(
    st.lists(
        st.sampled_from([PHRASE, "all", "rights reserved", "all right reserved", "s"])
    )
)
@settings(deadline=None)
def test_reports_each_exact_match_once(scanner, fragments):
    words = " ".join(fragments).split()
    n_words, matches = scanner.scan(",\n".join(fragments).upper().encode())
    offsets = [i for i in range(len(words)) if words[i : i + 3] == PHRASE.split()]
    assert (n_words, [match.word for match in matches if not match.edits]) == (
        len(words),
        offsets,
    )


def test_match_spans_index_into_original_text():
    # Synthetic text with intentional misspellings.
    text = "Café 😀 -- under the GNU  Generel\nPublic Licence; see also (CC-BY-SA)."
    _, matches = NoticeScanner(NOTICES).scan(text.encode())
    assert [(m.label, m.edits, text[m.start : m.end]) for m in matches] == [
        ("gpl", 2, "Generel\nPublic Licence"),
        ("cc-by", 0, "CC-BY"),
        ("cc-by-sa", 0, "CC-BY-SA"),
    ]


def test_report_counts_exact_matches_and_labels_fuzzy_matches(spark, tmp_path):
    long_text = f"cc by {random_text(random.Random(1), 100_000)} All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, "cc by cc_by"),
        (4, "all right reserved"),
        (5, long_text),
    ]
    rows += [(6, "submit license, acc by"), (None, "MIT License"), rows[2]]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert tuples(queries.license_notices(spark, str(tmp_path))) == [
        (1, 0, 0, None, None, "", "", 0),
        (2, 0, 0, None, None, "", "", 0),
        *[(3, 4, 2, 0, 2, "cc-by", "cc-by", 1)] * 2,
        (4, 3, 0, None, None, "", "reserved", 1 - 1 / len(PHRASE)),
        (5, 100_005, 2, 0, 100_002, "cc-by,reserved", "cc-by,reserved", 1),
        (6, 4, 0, None, None, "", "", 0),
        (None, 2, 0, None, None, "", "mit", 1),
    ]


def test_rejects_notice_allowing_too_many_edits(spark):
    with pytest.raises(InvalidArgument):
        scan_licenses(documents(spark, []), [Notice("gpl", "gpl", 2)])
