"""Fixtures of the corpus tests: the shared session comes from the parent folder."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def words():
    """Made-up words, the same in every run."""
    source = random.Random(5)
    syllables = ["ka", "lo", "mi", "ter", "ven", "su", "ra", "ño", "pi", "dan"]
    return lambda n: ["".join(source.choices(syllables, k=source.randint(2, 5))) for _ in range(n)]
