"""Fuzzy matching of short license notices.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one seed
unchanged. A single Aho-Corasick pass finds the seeds, and the `regex` library's fuzzy matcher
verifies only a small window around each. No shuffle is required.

Texts and notices are normalized to words separated by single spaces, with A-Z lowercased.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.errors import InvalidArgument
from scoreboard.llm.batches import Columns, map_slices
from scoreboard.llm.columns import text_bytes


class Notice(NamedTuple):
    """A labelled phrase to search for, and the maximum edit distance allowed in a match."""

    label: str
    phrase: str
    max_edits: int = 0


class Match(NamedTuple):
    """A matched notice, with its 0-based first word index and the code point span of its words."""

    label: str
    phrase: str
    edits: int
    word: int
    start: int
    end: int


# Names and boilerplate of common licenses. Phrases that are one edit away from ordinary words,
# or from each other, require an exact match.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("gfdl", "free documentation license", 2),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
)

# Words are runs of ASCII letters, ASCII digits and any non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_MULTI_SPACE_PATTERN = re.compile("  +")
_MATCH_SCHEMA = "struct<label: string, phrase: string, edits: int, word: long, start: long, end: long>"


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan each row's full `text` and return `doc_id`, `n_words` and `matches` in text order.

    All exact occurrences are reported. Among overlapping fuzzy matches, only the one with the
    fewest edits is kept (the first on a tie). Null text is treated as empty. Duplicate rows are
    preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    valid = (
        0 <= 2 * n.max_edits < len(_normalize_text(n.phrase.encode()).strip())
        for n in notices
    )
    if not (notices and all(valid)):
        raise InvalidArgument(
            "notices are needed, each over twice as long as its edits"
        )
    scanner = NoticeScanner(notices)

    def scan_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        n_words, matches = zip(*map(scanner.scan, batch["text"].to_pylist()))
        yield {"doc_id": batch["doc_id"], "n_words": n_words, "matches": matches}

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_slices(
        texts, scan_batch, f"doc_id long, n_words long, matches array<{_MATCH_SCHEMA}>"
    )


class NoticeScanner:
    """Finds notices using a shared seed automaton and one matcher per notice and edit distance."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.patterns = [
            _pad_and_collapse_spaces(_normalize_text(notice.phrase.encode()))
            for notice in notices
        ]
        self.matchers = []
        self.seeds = ahocorasick.Automaton()
        for notice_idx, (notice, pattern) in enumerate(zip(notices, self.patterns)):
            n_seeds = notice.max_edits + 1
            fuzzy_patterns = (
                f"(?:{regex.escape(pattern)}){{e<={edits}}}" for edits in range(n_seeds)
            )
            self.matchers.append([*map(regex.compile, fuzzy_patterns)])
            boundaries = [len(pattern) * i // n_seeds for i in range(n_seeds + 1)]
            for start, stop in zip(boundaries, boundaries[1:]):
                seed = pattern[start:stop]
                self.seeds.add_word(
                    seed, [*self.seeds.get(seed, []), (notice_idx, stop)]
                )
        self.seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[Match]]:
        """Return the word count and notice matches of a UTF-8 text."""
        normalized = _normalize_text(text)
        collapsed = _pad_and_collapse_spaces(normalized)
        candidates = defaultdict(set)
        for end_idx, seed_entries in self.seeds.iter(collapsed):
            for notice_idx, stop in seed_entries:
                candidates[notice_idx].add(end_idx + 1 - stop)
        spans = sorted(
            (*span, notice_idx)
            for notice_idx, starts in candidates.items()
            for span in self._verify(collapsed, notice_idx, sorted(starts))
        )
        return collapsed.count(" ") - 1, (
            self._locate(spans, collapsed, normalized) if spans else []
        )

    def _verify(
        self, collapsed: str, notice_idx: int, starts: list[int]
    ) -> list[tuple[int, int, int]]:
        """Return (start, end, edits) for each match of a notice near the candidate `starts`."""
        max_edits = self.notices[notice_idx].max_edits
        length = len(self.patterns[notice_idx])
        spans = []
        for start in starts:
            for edits, matcher in enumerate(self.matchers[notice_idx]):
                window = max(start - edits, 0), max(start + length + edits, 0)
                if match := matcher.search(collapsed, *window):
                    span = (*match.span(), edits)
                    is_separate = not spans or span[0] >= spans[-1][1] - 1 - max_edits
                    if is_separate or edits == spans[-1][2] == 0:
                        spans.append(span)
                    elif edits < spans[-1][2]:
                        spans[-1] = span
                    break
        return spans

    def _locate(
        self, spans: list[tuple[int, ...]], collapsed: str, normalized: str
    ) -> list[Match]:
        """Map spans in the space-collapsed text to whole-word offsets in the original text."""
        (collapsed_starts, collapsed_ends), (starts, ends) = _find_word_boundaries(
            collapsed
        ), _find_word_boundaries(normalized)
        matches = []
        for start, end, edits, notice_idx in spans:
            first = int(np.searchsorted(collapsed_ends, start, "right"))
            last = np.searchsorted(collapsed_starts, end) - 1
            label, phrase, _ = self.notices[notice_idx]
            matches.append(
                Match(label, phrase, edits, first, int(starts[first]), int(ends[last]))
            )
        return matches


def _normalize_text(text: bytes) -> str:
    """Lowercase A-Z and replace word separators with spaces, preserving character offsets."""
    return text.translate(_NORMALIZATION_TABLE).decode(errors="replace")


def _pad_and_collapse_spaces(normalized: str) -> str:
    return _MULTI_SPACE_PATTERN.sub(" ", f" {normalized} ")


def _find_word_boundaries(normalized: str) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(normalized.encode("ascii", "replace"), np.uint8) != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()
