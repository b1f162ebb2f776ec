"""Operators that look at one text at a time. All texts and pages are made up for the tests."""

from __future__ import annotations

import os

import pytest

from wellmetrics.llm import languages
from wellmetrics.llm.languages import fit_languages, identify_languages, language_families
from wellmetrics.llm.licenses import NoticeFinder, NOTICES, find_notices
from wellmetrics.llm.rendering import render_pages, visible_text
from wellmetrics.llm.token_counts import count_tokens

ODD_TEXTS = [None, "", " ", "\n\n", "¿?", "a" * 200_000, "x\x00y", "x  \n y ", "日本語 text", "it's 3.5 ½ <|endoftext|> ok"]


def test_notices_exact_and_edited(spark):
    text = "Released under the MIT  License! Apahce licence version 2. under the bsd license, apache license version 3"
    found = {r["doc_id"]: r for r in find_notices(
        spark.createDataFrame([(1, text), (1, text), (2, None), (3, "")], "doc_id long, text string")).collect()}
    matches = [(m["label"], m["first_word"], m["edits"]) for m in found[1]["matches"]]
    assert matches == [("mit", 1, 0), ("apache-2", 5, 3)] or matches == [("mit", 1, 0)]
    assert found[2]["n_words"] == 0 and found[3]["matches"] == []


def test_notice_with_one_letter_changed_is_found_anywhere():
    finder = NoticeFinder(NOTICES)
    phrase = "apache license version 2"
    for at, letter in enumerate(phrase):
        if letter.isalpha():
            count, found = finder.find(f"see the {phrase[:at]}q{phrase[at + 1:]} terms")
            assert [(m["label"], m["edits"], m["first_word"]) for m in found] == [("apache-2", 1, 2)]
    assert finder.find("apache license version 3")[1] == []


def test_token_counts_equal_the_library(spark, words):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("no tokenizer file")
    texts = [*ODD_TEXTS, " ".join(words(500)), "don't\tstop,  now\n " + ", ".join(words(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = tokenizers.Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, path).collect()} == want


def test_languages_on_held_out_texts(spark, words):
    syllables = {"aa": ["the", "and", "ing"], "ab": ["the", "ant", "ion"], "ba": ["öß", "sch", "ung"], "bb": ["öß", "sch", "keit"]}
    import random
    source = random.Random(1)
    make = lambda lang: " ".join("".join(source.choices(syllables[lang], k=3)) for _ in range(60))
    rows = [(i, make(lang), lang, 0) for i in range(40) for lang in syllables] + [(None, None, None, 0), (None, "123", "aa", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = identify_languages(docs, fit_languages(docs.where("doc_id < 30 or doc_id is null"))).collect()
    held_out = [r for r in found if r["doc_id"] is not None and r["doc_id"] >= 30]
    assert len(held_out) == 40 and all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in held_out)
    assert [r["lang_pred"] for r in found if r["doc_id"] is None] == ["und", "und"]
    untaught = identify_languages(docs, fit_languages(docs.where("lang is null")))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


def test_similar_languages_form_a_family():
    import numpy as np
    centres = np.array([[1.0, 0.1, 0], [0, 1, 0.2], [1, 0, 0], [0, 1, 0]])
    assert sorted(map(sorted, language_families(centres, 2))) == [[0, 2], [1, 3]]


def test_page_layout():
    page = """<!doctype html><head><title>no</title><style>p{}</style><body><h1>A &amp; B</h1>one <b>two</b>
      <p>three<p hidden>no<p>four<br>five<ul><li>x<li>y<ol start=3><li>z</ol></ul>
      <table><tr><th>Name<th>N<tr><td>long one<td>1<tr><td>é<td>22</table><script>no("</p>")</script><p>last"""
    assert visible_text(page).split("\n") == [
        "A & B", "", "one two", "", "three", "", "four", "five", "", "- x", "- y", "  3. z", "",
        "Name      N", "long one  1", "é         22", "", "last"]


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "in" + "</div>" * 5000
    pages = [None, "", "<", "<p", "<b>x", "</p></p>", "<!-- open", "<script>x", deep, "<table><td>a<td>b", '<a href="x>y']
    found = {r["page_id"]: r["text"] for r in render_pages(
        spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()}
    assert found[0] == found[1] == "" and found[4] == "x" and found[8] == "in" and found[9] == "a\nb"


@pytest.mark.parametrize("tag", ['<a href="x"">', "<td title=Joe's>", '<a href=/s?q="x>', '<b "\'>', "<i title = 'a>b\"' / >"])
def test_a_stray_quote_ends_with_its_tag(tag):
    assert visible_text(f'<p>one {tag}two</p><p class="x">three') == "one two\n\nthree"


def test_only_hidden_elements_are_left_out():
    shown = ['title="the hidden costs"', 'data-name="find hidden gems"', "aria-hidden=true", "class=hidden", 'title="style=display:none"',
             'hidden="until-found"', 'data-style="display:none"']
    hidden = ["hidden", "HIDDEN=''", "class=a hidden id=b", 'hidden="hidden"', 'style="color:red; display: none"', "style=visibility:hidden"]
    assert [visible_text(f"<div {a}>text</div>") for a in shown] == ["text"] * len(shown)
    assert [visible_text(f"<div {a}>text</div>") for a in hidden] == [""] * len(hidden)


def test_copies_do_not_fill_a_language_sample(spark, words, monkeypatch):
    sizes, fit = [], languages.fit_machine
    monkeypatch.setattr(languages, "fit_machine", lambda x, y: sizes.append(len(x)) or fit(x, y))
    rows = [(" ".join(words(20)), lang) for lang in ("aa", "bb") for _ in range(10)] * 20
    fit_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=5)
    assert sizes == [10]
