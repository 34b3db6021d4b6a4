"""Fuzzy search for short license notices.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match exactly.
A single Aho-Corasick pass finds all seeds, and only the text around each hit is verified with the regex
library's fuzzy matching. Differences in case, punctuation and line breaks do not count as edits.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from aislewise.llm.arrays import RaggedArray
from aislewise.llm.tables import select_id_and_text
from aislewise.llm.texts import (
    PUNCTUATION_TO_SPACE,
    WordTokenizedTexts,
    is_char_start,
    iter_text_batches,
)

_MATCHES_SCHEMA = "array<struct<label: string, phrase: string, edits: int, word: long, start: long, end: long>>"


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license. ``exact`` lists its distinguishing words, which must match exactly."""

    label: str
    phrase: str
    exact: str = ""


# Standard short notices for common licenses.
BASE_NOTICES = (
    LicenseNotice("mit", "under the mit license", "mit"),
    LicenseNotice("apache-2", "apache license version 2", "2"),
    LicenseNotice("cc-by-nc", "cc by nc"),
)
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("mit", "permission is hereby granted free of charge"),
    LicenseNotice("gpl", "gnu general public license"),
    LicenseNotice("lgpl", "gnu lesser general public license", "lesser"),
    LicenseNotice("agpl", "gnu affero general public license", "affero"),
    LicenseNotice("mpl", "mozilla public license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("public-domain", "released into the public domain"),
    LicenseNotice("all-rights-reserved", "all rights reserved"),
)


def find_license_notices(
    documents_df: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    edit_rate: float = 0.1,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``matches`` for each row, in a single pass without a shuffle.

    A match is word-aligned and within ``edit_rate`` edits per character of a phrase. It contains the
    notice's label and phrase, the edit distance, the zero-based index of its first word, and its span in
    code points of the original text. When matches of the same notice overlap, all exact matches are kept;
    otherwise the match with the fewest edits is kept, with ties going to the leftmost.

    Null or empty texts have no words and no matches. Long texts are searched in full. Duplicate rows and
    null ids are passed through, empty input returns no rows, and extra columns are ignored.
    """
    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher(notices, edit_rate)
        for batch, texts in iter_text_batches(batches):
            words = WordTokenizedTexts(texts, PUNCTUATION_TO_SPACE)
            matches = pa.array(
                [
                    _find_matches(row, texts, words, matcher)
                    for row in range(len(texts))
                ],
                matches_type,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.split()[1]),
                    "matches": matches,
                }
            )

    return select_id_and_text(documents_df).mapInArrow(
        scan_partition, f"doc_id long, n_words long, matches {_MATCHES_SCHEMA}"
    )


class NoticeMatcher:
    """Finds license notices in normalized text, where each word is followed by a single space."""

    def __init__(self, notices: Sequence[LicenseNotice], edit_rate: float):
        self._notices = notices
        self._phrases = [_normalize_phrase(notice.phrase) for notice in notices]
        if not (notices and all(self._phrases) and 0 <= edit_rate < 1):
            raise ValueError(
                "Expected notices with at least one word each, and an edit rate below 1"
            )
        self._edits = [int(len(phrase) * edit_rate) for phrase in self._phrases]
        seed_index = defaultdict(list)
        for notice_idx, (phrase, max_edits) in enumerate(
            zip(self._phrases, self._edits, strict=True)
        ):
            for start, end in pairwise(
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                seed_index[phrase[start:end]].append((notice_idx, end))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()
        self._distance = lru_cache(1 << 16)(self._count_edits)

    def __call__(self, text: str) -> list[tuple[int, int, int, LicenseNotice]]:
        """Return ``(start, end, edits, notice)`` for each match, sorted by position."""
        candidates = {
            (notice_idx, last_idx + 1 - end)
            for last_idx, postings in self._seeds.iter(text)
            for notice_idx, end in postings
        }
        verified = {
            match
            for notice_idx, approx_start in candidates
            for match in self._verify(text, notice_idx, approx_start)
        }
        covered, matches = defaultdict(set), []
        for edits, start, end, notice_idx in sorted(verified):
            if edits == 0 or covered[notice_idx].isdisjoint(range(start, end)):
                covered[notice_idx].update(range(start, end))
                matches.append((start, end, edits, notice_idx))
        return [
            (start, end, edits, self._notices[notice_idx])
            for start, end, edits, notice_idx in sorted(matches)
        ]

    def _verify(
        self, text: str, notice_idx: int, approx_start: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the word-aligned spans near ``approx_start`` that match the notice within its edit budget."""
        phrase_len = len(self._phrases[notice_idx])
        max_edits = self._edits[notice_idx]
        for start in range(
            max(approx_start - max_edits, 0),
            min(approx_start + max_edits + 1, len(text)),
        ):
            if start == 0 or text[start - 1] == " ":
                for end in range(
                    start + phrase_len - max_edits,
                    min(start + phrase_len + max_edits + 1, len(text)),
                ):
                    if (
                        text[end] == " "
                        and (edits := self._distance(notice_idx, text[start:end]))
                        is not None
                    ):
                        yield edits, start, end, notice_idx

    def _count_edits(self, notice_idx: int, candidate: str) -> int | None:
        if not set(_normalize_phrase(self._notices[notice_idx].exact).split()) <= set(
            candidate.split()
        ):
            return None
        pattern = regex.escape(self._phrases[notice_idx])
        edit_limits = range(self._edits[notice_idx] + 1)
        return next(
            (
                edits
                for edits in edit_limits
                if regex.fullmatch(f"(?:{pattern}){{e<={edits}}}", candidate)
            ),
            None,
        )


def _normalize_phrase(phrase: str) -> str:
    return b" ".join(phrase.encode().translate(PUNCTUATION_TO_SPACE).split()).decode()


def _find_matches(
    row: int, texts: RaggedArray, words: WordTokenizedTexts, matcher: NoticeMatcher
) -> list[tuple]:
    """Search one text and map its matches to word indices and code point offsets in the original text."""
    normalized = words.texts[row]
    matches = matcher(normalized.tobytes().decode())
    if not matches:
        return []
    char_to_byte = np.flatnonzero(is_char_start(normalized))
    space_positions = np.flatnonzero(normalized[char_to_byte] == ord(" "))
    original_starts = np.flatnonzero(is_char_start(texts[row]))

    def to_original_offset(char_idx: int) -> int:
        byte_offset = words.source_byte(
            row, words.texts.offsets[row] + char_to_byte[char_idx]
        )
        return int(np.searchsorted(original_starts, byte_offset))

    return [
        (
            notice.label,
            notice.phrase,
            edits,
            int(np.searchsorted(space_positions, start)),
            to_original_offset(start),
            to_original_offset(end - 1) + 1,
        )
        for start, end, edits, notice in matches
    ]
