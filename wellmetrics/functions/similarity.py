"""Name similarity for header matching: ``200 * LCS / (len a + len b)``, where LCS is the length
of the longest common subsequence of characters (case and blanks matter).

The LCS length uses the bit-parallel recurrence of Crochemore et al. (2001): with ``M[c]`` the
bit mask of positions of character ``c`` in the candidate and ``V`` starting as all ones,
each character of the other text updates ``V = (V + (V & M[c])) | (V & ~M[c])``; the LCS is the
number of zero bits left in the candidate's width. Candidates are prepared once, so scoring a
name against every candidate costs a few integer operations per character.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle

# Code of this module runs inside Python workers; ship it with each task by value so the
# workers need not have the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Candidate:
    """A text to match against, prepared for the bit-parallel LCS."""

    text: str
    masks: dict
    width: int

    @classmethod
    def of(cls, text: str) -> "Candidate":
        masks: dict[str, int] = {}
        for i, ch in enumerate(text):
            masks[ch] = masks.get(ch, 0) | (1 << i)
        return cls(text, masks, len(text))


def lcs_length(candidate: Candidate, text: str) -> int:
    full = (1 << candidate.width) - 1
    v = full
    masks = candidate.masks
    for ch in text:
        m = masks.get(ch, 0)
        u = v & m
        v = ((v + u) | (v & ~m)) & full
    return candidate.width - bin(v).count("1")


def similarity(candidate: Candidate, text: str) -> float:
    """``200 * LCS / (len a + len b)``, 0 when both texts are empty."""
    total = candidate.width + len(text)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(candidate, text) / total


def best_match(text: str, candidates: Sequence[Candidate]) -> tuple[int, float]:
    """Index of the first candidate reaching the highest score, and that score."""
    best_i, best_s = -1, -1.0
    for i, c in enumerate(candidates):
        s = similarity(c, text)
        if s > best_s:
            best_i, best_s = i, s
    return best_i, best_s
