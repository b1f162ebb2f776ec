"""Texts at the edges of what the text operators read: very long words, signs that are no letters, and deeply nested pages."""

from __future__ import annotations

import numpy as np
import pytest

from wellmetrics.llm.hashing import mixed
from wellmetrics.llm.languages import LanguageModel, Vote, has_letter
from wellmetrics.llm.rendering import visible_text
from wellmetrics.llm.similar_sets import (
    HASHED_TOGETHER,
    LONG_SET,
    ORDERS,
    agreement_keys,
    first_in_bins,
    first_shingles,
    random_orders,
    shingle_set,
    shingle_sets,
)


def test_long_words_are_one_word():
    # Two made-up words of millions of letters that differ in the last one.
    one, other = "ab" * 2_000_000 + "c", "ab" * 2_000_000 + "d"
    assert len(shingle_set(one, 3)) == len(shingle_set(other, 3)) == 1
    assert shingle_set(one, 3)[0] != shingle_set(other, 3)[0]
    assert set(shingle_set(f"x y {one} z", 1)) == {h for w in ("x", "y", one, "z") for h in shingle_set(w, 1)}
    plain = "word " * 60_000
    assert len(shingle_set(plain + one, 3)) == 2 and len(shingle_set(plain + "end", 3)) == 2


@pytest.mark.parametrize("text, found", [("½ ² ³ 12 _", False), ("Ⅷ ①", False), ("12 é", True), ("你", True)])
def test_letters(text, found):
    assert has_letter(text) == found
    model = LanguageModel(Vote([0], None), [Vote(["en"], None)])
    assert model.predict(text) == (("en", 1.0) if found else ("und", 0.0))


@pytest.mark.parametrize("depth", [0, 1000])
def test_nesting(depth):
    def text(inner):
        return visible_text("<div><b>" * depth + inner + "</b></div>" * depth)

    assert text("<div hidden>a<div>b</div>c</div>d") == "d"
    assert text("<div hidden>a</div>" + "<i>" * 3 + "b") == "b"
    table = "<table><tr><td>1</td><td><table><tr><td>x</td></tr></table></td><td>3</td></tr><tr><td>long</td><td>5</td><td>6</td></tr></table>"
    assert text(table) == "1     x  3\nlong  5  6"
    assert text("<ol><li>a<ul><li>b</li></ul></li><li>c</li></ol>") == "1. a\n   - b\n2. c"


def test_deep_lists_and_hidden_parts():
    deep = visible_text("<ul><li>" * 1000 + "end" + "</li></ul>" * 1000 + "after")
    assert deep.splitlines()[-1] == "after" and deep.count("- ") == 1000 and "end" in deep
    assert visible_text("<div>" * 1000 + "<section hidden>" + "<div>" * 1000 + "no" + "</div>" * 1000 + "</section>yes") == "yes"
    assert visible_text("<div hidden>" + "<span>" * 5000 + "no" + "</span>" * 5000 + "no</div>yes") == "yes"


def test_first_shingles_of_every_order():
    shingles = np.random.default_rng(3).integers(0, 1 << 63, 300, dtype=np.uint64)
    flips, factors = random_orders(2)
    first = [min(((int(s) >> 32) ^ int(flip)) * int(factor) % (1 << 32) for s in shingles) for flip, factor in zip(flips, factors, strict=True)]
    want = []
    for key in (0, 1):
        for rank in first[key * ORDERS : (key + 1) * ORDERS]:
            key = (key * 0xD6E8FEB86659FD93 + rank) % (1 << 64)
        want.append(key)
    assert (first_shingles(shingles, flips, factors) == mixed(np.array(want, np.uint64))).all()


def test_sets_hashed_together_equal_those_of_single_texts():
    texts = [None, "", "  ", "one", "Two words\x0b", " a b c d ", "a b c d\n", "é\x00 \x1c x y z", "w " * HASHED_TOGETHER, "last of all here"]
    texts += [" ".join(f"w{i * j % 97}" for j in range(i)) for i in range(400)]
    together = list(shingle_sets(texts, 3))
    assert [list(s) for s in together] == [list(shingle_set(t, 3)) for t in texts]


@pytest.mark.parametrize("common", [4, 60, 400, 8000])
def test_bins_agree_as_often_as_random_orders(common):
    random = np.random.default_rng(common)
    agreeing = []
    for _ in range(200):
        shingles = random.integers(0, 1 << 63, common + common // 4, dtype=np.uint64)
        one, other = shingles[: common + common // 8], np.delete(shingles, slice(common, common + common // 8))
        agreeing.append((first_in_bins(one, 69) == first_in_bins(other, 69)).sum())
    assert abs(np.mean(agreeing) - 69 * 0.8**ORDERS) < 1
    assert min(agreeing) > 0


def test_sets_on_both_sides_of_the_long_size_share_keys():
    shingles = np.random.default_rng(4).integers(0, 1 << 63, LONG_SET, dtype=np.uint64)
    orders = random_orders(69)
    for shorter in (LONG_SET - 1, LONG_SET - 12):
        assert np.intersect1d(agreement_keys(shingles, orders, 0.8), agreement_keys(shingles[:shorter], orders, 0.8)).size
