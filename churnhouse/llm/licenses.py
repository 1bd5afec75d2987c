"""Detect short license notices, using fuzzy matching to tolerate misspellings."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from churnhouse.llm.frames import unique_column_name, text_or_empty


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Phrases that identify a license. Short ones must match exactly, as one edit could name a different license.
BASE_NOTICES = (
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("apache-2", "apache license version 2", 2),
    LicenseNotice("cc-by-nc", "cc by nc"),
)
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 4),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words bigint, "
    "notices array<struct<label string, phrase string, edits int, word bigint, start bigint, end bigint>>"
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Find every whole-word match of each notice's phrase within its maximum edit distance.

    Texts and phrases are normalized by lowercasing A-Z and joining their words with single spaces. A phrase that allows
    k edits is split into k + 1 seeds, one of which any match must contain unchanged. One pass finds all seeds, and only
    the windows around them are verified by fuzzy matching. A match must contain its phrase's digits, as they identify a
    version. All exact matches are reported; a fuzzy match is dropped if it overlaps a better match of the same phrase.

    Each row is scanned in full and independently, without a shuffle, so ids and duplicate rows do not matter. A null or
    empty text has no words and no notices, and empty input produces empty output.

    Returns:
        `docs` with two columns added or overwritten: `n_words`, and `notices` in text order, each with its `label`,
        `phrase`, `edits`, 0-based first `word` index, and `start` and exclusive `end` in code points.

    Raises:
        ValueError: If `notices` is empty, or a `max_edits` is negative or not less than its normalized phrase's length.
    """
    notices = [
        notice._replace(phrase=_normalize_text(notice.phrase)) for notice in notices
    ]
    if not notices or not all(
        0 <= notice.max_edits < len(notice.phrase) for notice in notices
    ):
        raise ValueError(
            "Give at least one notice, and phrases that are longer than their number of edits."
        )
    schema = StructType.fromDDL(_SCAN_SCHEMA)

    @arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _NoticeFinder(notices)
        for texts in batches:
            yield pa.array(
                [finder.scan(text.as_py()) for text in texts], to_arrow_type(schema)
            )

    result_col = unique_column_name(docs, "found")
    scanned = docs.withColumn(result_col, scan(text_or_empty()))
    return scanned.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_WORD_BYTES).split()).decode()


class _NoticeFinder:
    """Seed-and-verify notice matcher. Internal offsets refer to the normalized text, space-padded at both ends."""

    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self._seeds = ahocorasick.Automaton()
        self._patterns = {}
        for notice in notices:
            num_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = notice.phrase[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, end)])
            phrase = regex.escape(notice.phrase)
            self._patterns[notice] = [
                regex.compile(f" ((?:{phrase}){{e<={edits}}}) ")
                for edits in range(num_seeds)
            ]
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return a text's word count and matched notices."""
        normalized = f" {_normalize_text(text)} "
        matches = sorted(self._matches(normalized))
        spans = [word.span() for word in _WORD.finditer(text)] if matches else []
        results, first_word, prev_start = [], 0, 1
        for start, end, notice, edits in matches:
            first_word = first_word + normalized.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalized.count(" ", start, end)
            results.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                )
            )
        return (0 if normalized == "  " else normalized.count(" ") - 1), results

    def _matches(
        self, normalized: str
    ) -> Iterator[tuple[int, int, LicenseNotice, int]]:
        candidates = defaultdict(set)
        for end_index, seed_entries in self._seeds.iter(normalized):
            for notice, seed_end in seed_entries:
                candidates[notice].add(end_index + 1 - seed_end)
        for notice, offsets in candidates.items():
            covered = set()
            for edits, start, end in sorted(
                {self._verify(normalized, notice, offset) for offset in offsets}
                - {None}
            ):
                if not edits or covered.isdisjoint(range(start, end)):
                    covered.update(range(start, end))
                    yield start, end, notice, edits

    def _verify(
        self, normalized: str, notice: LicenseNotice, offset: int
    ) -> tuple[int, int, int] | None:
        """Return the edit distance, start and end of the best match near a candidate start offset, or None."""
        margin = notice.max_edits + 1
        window = max(offset - margin, 0), offset + len(notice.phrase) + margin
        for edits, pattern in enumerate(self._patterns[notice]):
            match = pattern.search(normalized, *window)
            if match and all(
                digit in match[1] for digit in filter(str.isdigit, notice.phrase)
            ):
                return edits, *match.span(1)
        return None
