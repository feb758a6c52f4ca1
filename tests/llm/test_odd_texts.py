"""Texts and pages that once stopped a job or came back empty; all are made up for the test."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerscope.llm import html_text, packing, private_data, simhash

LONG = 2_000_000
ENDLESS = [" " * LONG, "\n" * LONG, "0" * LONG, "a" * LONG, "0" * 5000 + "1.1.1.1", "x" + " \n" * (LONG // 2) + "y", "\n" * 5000 + " z", "-1 " * 9]


def test_tokens_of_endless_runs():
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(packing.vocabulary_path(), "rb") as file:
        words = packing.WordTokens(file.read())
    for text in ENDLESS + [packing.TEXT_MARK + "\t" * 3000 + packing.TEXT_MARK + "b" + "　" * 2000 + "c"]:
        assert words.of_text(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text[:9]


def _text(page):
    return html_text.container_text(html_text.page_blocks(page), None)


def test_article_inside_a_form_or_an_open_menu():
    story = "<h1>Title</h1><p>A long story goes on here, sentence after sentence</p>"
    found = "Title\nA long story goes on here, sentence after sentence"
    menu, search = '<nav><a href="/">Home</a> <a href="/b">More</a></nav>', "<form>Search this site <input></form>"
    assert _text(f'<body><form method="post" id="aspnet">{menu}<div class="post">{story}</div><footer>foot</footer></form></body>') == found
    assert _text(f'<body><nav><a href="/">Home</a><div class="post">{story}</div>{menu}<footer>foot</footer></body>') == found
    assert _text(f'<body>{menu}<div class="post">{story}{search}</div></body>') == found


def test_open_table_cells_do_not_nest():
    start = time.perf_counter()
    text = _text("<table><tr>" + "<td>Some words in a cell" * 10_000 + "</table>")
    assert time.perf_counter() - start < 1 and text.startswith("Some words in a cell")
    inner = "<table><tr><td>One story<table><tr><td>with a table<td>inside</table>that goes on here<td>Two</table>"
    assert [words for _, words, _ in html_text.page_blocks(inner)] == ["One story", "with a table", "inside", "that goes on here", "Two"]
    paths = [len(path) for path, _, _ in html_text.page_blocks(inner)]
    assert paths == [2, 3, 3, 2, 2]


def test_a_rare_kind_of_personal_data_uses_shared_trees(spark):
    rows = [(i, f"write to user{i}@mail{i}.example.com about order {10_000_000 + i * 7919}") for i in range(400)] + [(400, "host 10.0.0.1")]
    model = private_data.fit_candidates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert set(model.trees) == set(private_data.KINDS)


def test_documents_stay_unless_targets_ask_otherwise(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "some words here", "en" if i % 4 else "de", "s") for i in range(400)],
                                 "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.select("doc_id").distinct().count() == 400
    # 300 to 100 documents, flattened by a power of 0.7: the 100 come 1.39 times on average.
    counts = dict(mixed.groupBy("lang").count().collect())
    assert counts["en"] == 300 and 120 < counts["de"] < 160
    monkeypatch.setattr(corpus_pipeline, "MIXTURE_TARGETS", {"lang": {"en": 0.5, "de": 0.5}})
    kept = dict(corpus_pipeline.mix_sources(spark, docs, "").groupBy("lang").count().collect())
    assert kept["de"] > 90 and 60 < kept["en"] < 140
