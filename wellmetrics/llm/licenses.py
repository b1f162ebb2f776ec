"""Licence notices in texts: exact seeds locate candidates, bounded-error matching verifies them.

A notice that occurs with at most ``k`` edits keeps at least one of ``k + 1`` consecutive pieces unchanged.
Each text is therefore searched for the pieces alone, which is fast, and only the surroundings of a piece
are matched with edits allowed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Bytes of a word: digits, letters and everything outside ASCII; the rest separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


@dataclass(frozen=True)
class Notice:
    """A short notice in lower-case words with one blank between them.

    ``edits`` bounds the letters inserted, deleted or replaced; digits never differ, so versions are kept
    apart. ``required`` words must stand in the match as they are.
    """

    label: str
    phrase: str
    edits: int = 0
    required: tuple[str, ...] = ()


NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("apache-2", "apache license version 2", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("gpl-3", "gnu general public license version 3", 3, ("gnu",)),
    Notice("gpl-2", "gnu general public license version 2", 3, ("gnu",)),
    Notice("mpl-2", "mozilla public license version 2", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
)

_MATCH = pa.struct(
    [("label", pa.string()), ("phrase", pa.string()), ("first_word", pa.int64()), ("text", pa.string()),
     ("edits", pa.int32()), ("similarity", pa.float64())]
)


class NoticeFinder:
    """Finds notices in one text at a time; built once per task."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = []
        for notice in notices:
            phrase = notice.phrase.encode()
            cuts = [len(phrase) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
            seeds = [(start, phrase[start:end]) for start, end in zip(cuts, cuts[1:], strict=False)]
            pattern = rb"(?<= )(?:%s){e<=%d:[a-z ]}(?= )" % (regex.escape(phrase, literal_spaces=True), notice.edits)
            near = regex.compile(pattern, regex.BESTMATCH) if notice.edits else None
            self.notices.append((notice, phrase, seeds, near))

    def find(self, text: str | None) -> tuple[int, list[dict]]:
        """The number of words, and every match in order of its first word."""
        words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
        line = b" " + b" ".join(words) + b" "
        found = []
        for notice, phrase, seeds, near in self.notices:
            size, slack = len(phrase), notice.edits
            exact, around = set(), []
            for offset, seed in seeds:
                at = line.find(seed)
                while at >= 0:
                    start = at - offset
                    if start > 0 and line.startswith(phrase, start) and line[start - 1] == line[start + size] == 32:
                        exact.add(start)
                    elif near:
                        around.append((max(start - slack - 1, 0), start + size + slack + 1))
                    at = line.find(seed, at + 1)
            spans = [(start, start + size, 0) for start in sorted(exact)]
            for low, high in sorted(around):
                hit = near.search(line, low, min(high, len(line)))
                # Spans are in order and none is longer than this, so only the last ones before the hit's end can overlap it.
                at = bisect_left(spans, (hit.end(),)) if hit else 0
                if hit and not any(hit.start() < end for _, end, _ in spans[max(at - size - slack, 0) : at]):
                    inside = hit.group().split()
                    if all(word.encode() in inside for word in notice.required):
                        spans.insert(at, (*hit.span(), sum(hit.fuzzy_counts)))
            counted = passed = 0
            words_before = []
            for start, _, _ in spans:
                passed += line.count(b" ", counted, start)
                counted = start
                words_before.append(passed)
            found += [
                {
                    "label": notice.label,
                    "phrase": notice.phrase,
                    "first_word": before - 1,
                    "text": line[start:end].decode("utf-8", "replace"),
                    "edits": edits,
                    "similarity": 1 - edits / size,
                }
                for (start, end, edits), before in zip(spans, words_before, strict=True)
            ]
        return len(words), sorted(found, key=lambda m: (m["first_word"], m["label"]))


def find_notices(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """``(<id>, n_words, matches)`` for every row of ``docs``.

    ``matches`` lists label, phrase, first word (from 0), matched text, edits and similarity. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lower-cased. A null or empty text has no words and no matches; rows with a
    repeated or null id each give their own row; other columns are ignored.
    """
    kind = dict(docs.dtypes)[id_column]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            results = [finder.find(text.as_py()) for text in batch.column(1)]
            counts = pa.array([n for n, _ in results], pa.int64())
            matches = pa.array([found for _, found in results], pa.list_(_MATCH))
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, matches], [id_column, "n_words", "matches"])

    match = "label string, phrase string, first_word long, text string, edits int, similarity double"
    return docs.select(id_column, text_column).mapInArrow(
        search, f"`{id_column}` {kind}, n_words long, matches array<struct<{match}>>"
    )
