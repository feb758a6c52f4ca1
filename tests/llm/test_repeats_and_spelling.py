"""Shared lines, periodic runs and spelling forms against brute-force versions, on small made-up
rows that include nulls, empty and very long texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import lines, repetition, spelling

CLASHING = ["doc", "line", "lines", "keep", "kept", "digest", "position", "runs", "word", "n", "start", "period", "own_id"]


def _docs(spark, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return frame.withColumns({c: F.lit(1) for c in CLASHING})


def _line_texts():
    draw = random.Random(3)
    pool = ["  License: FREE ", "license: free", "", " ", "\tsee also", "É", "é", *(f"line {i}" for i in range(30))]
    texts = ["\n".join(draw.choices(pool, k=draw.randint(1, 90))) for _ in range(40)]
    return texts + [None, "", "\n", "License: free\n" * 5, " \n" * 3000 + "see also", texts[0]]


def _brute_lines(texts, min_docs, keep_first=False):
    key = lambda line: "".join(c.lower() if c < "\x80" else c for c in line.strip(" \t\n\x0b\f\r"))
    split = [(t or "").split("\n") for t in texts]
    docs = defaultdict(set)
    for i, own in enumerate(split):
        for line in own:
            docs[key(line)].add(i)
    seen, out = set(), []
    for own in split:
        kept = []
        for line in own:
            k = key(line)
            if not k or len(docs[k]) < min_docs or (keep_first and k not in seen):
                kept.append(line)
            seen.add(k)
        out.append(kept)
    return split, out


@pytest.mark.parametrize("min_docs, keep_first", [(10, False), (1, True), (12, True)])
def test_shared_lines_match_brute_force(spark, min_docs, keep_first):
    texts = _line_texts()
    docs = _docs(spark, texts)
    _, expected = _brute_lines(texts, min_docs, keep_first)
    found = lines.without_shared_lines(docs, min_docs=min_docs, keep_first=keep_first)
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {i: "\n".join(kept) for i, kept in enumerate(expected)}


def test_frequent_lines_are_dealt_out_with_the_same_result(spark, monkeypatch):
    texts = ["Same line\n" + f"own {i}" for i in range(300)] + [f"a\nb {i % 9}" for i in range(200)]
    docs = _docs(spark, texts)
    monkeypatch.setattr(lines, "FREQUENT_LINES", 1)
    assert lines._frequent_lines(lines._hashed_lines(docs, 1)).count() == 1
    _, expected = _brute_lines(texts, 10)
    found = {r["doc_id"]: r["text"] for r in lines.without_shared_lines(docs).collect()}
    assert found == {i: "\n".join(kept) for i, kept in enumerate(expected)}


def test_shared_lines_of_odd_tables(spark):
    docs = _docs(spark, ["x\ny", "x"])
    assert lines.without_shared_lines(docs.limit(0)).count() == 0
    # Rows equal in doc_id and text are one document; rows without doc_id are told apart by their text.
    again = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    kept = lines.without_shared_lines(again, min_docs=4)
    assert sorted((r["doc_id"] is None, r["text"]) for r in kept.collect()) == [
        (False, ""), (False, ""), (False, "y"), (False, "y"), (True, ""), (True, "y")]
    assert lines.keep_bitmaps(again, min_docs=5).count() == 0


def _brute_runs(words):
    """(start, period, length) of all runs, by comparing every period with every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start) + 1
    # Multiples of a run's smallest period give the same stretch.
    return sorted((start, period, end - start) for (start, end), period in found.items())


def _periodic_words(seed):
    draw, words = random.Random(seed), []
    while len(words) < draw.choice([5, 60, 400]):
        part = draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.randint(1, 40))
        words += (part * draw.randint(1, 8))[:draw.randint(1, 200)]
    return words


def test_runs_match_brute_force_whatever_the_tiles():
    for seed in range(250):
        words = _periodic_words(seed)
        hashes = np.array([hash((w, 1)) & (1 << 64) - 1 for w in words], np.uint64)
        whole = sorted((s, p, e - s) for p, s, e in repetition.run_fragments(hashes))
        assert whole == _brute_runs(words), seed


def test_fragments_of_tiles_are_stitched(spark):
    texts = [" ".join(_periodic_words(seed)) for seed in range(60)] + [None, "", " \n", "a " * 5, "a " * 6, "x y " * 5000]
    docs = _docs(spark, texts)
    expected = {i: _brute_runs(t.split()) for i, t in enumerate(texts[:-1]) if t} | {len(texts) - 1: [(0, 2, 10000)]}
    for tile_words in (8, 64, 1 << 16):
        found = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in repetition.periodic_runs(docs, tile_words).collect()}
        assert found == {i: runs for i, runs in expected.items() if runs}


def test_repetition_report(spark):
    texts = ["a b  a b a b\na b end", None, "one  two\tthree", "é x " * 7, "z " * 2_000_000]
    docs = _docs(spark, texts)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = {r["doc_id"]: tuple(r)[1:] for r in repetition.repetition_report(docs.union(docs.where("doc_id = 0"))).collect()}
    assert rows == {0: (1, 0, 8, 2, 4000, sha("0,8,2\n"), sha("a b end")),
                    1: (0, None, None, None, None, sha(""), sha("")),
                    2: (0, None, None, None, None, sha(""), sha("one two three")),
                    3: (1, 0, 7, 1, 7000, sha("0,7,1\n"), sha("é x")),
                    4: (1, 0, 2_000_000, 1, 2_000_000_000, sha("0,2000000,1\n"), sha("z"))}
    assert repetition.repetition_report(docs.limit(0)).count() == 0


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_forms_match_brute_force(spark):
    draw = random.Random(8)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 7))) for _ in range(400)} | {"aaaaaa", "aaaaa", "aaaaaaa"}
    counts = {w: 5 * 5 ** draw.randint(0, 5) + draw.randint(0, 2) for w in words}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {tuple(r) for r in spelling.spelling_forms(frame).collect()}
    assert found == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_words_are_counted_over_whole_texts(spark):
    long_word = "q" * 100_000
    texts = [None, "", "Étage etage ETAGES, straße-Straße x", f"{long_word} {long_word}z", "straße " * 9] * 5
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = _docs(spark, texts)
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms = {r["word"]: r["n_near"] for r in spelling.spelling_report(docs).collect()}
    assert forms[long_word] == forms[long_word + "z"] == 1
    assert spelling.spelling_report(docs.limit(0)).count() == 0


def test_node_pairs_of_many_words_are_made_together():
    words = ["letter", "bookkeeper", "rattle", "eel", "lee", "é", "a b"]
    expected = []
    for rank, word in enumerate(words):
        before, after = spelling.trie_nodes(word), spelling.trie_nodes(word[::-1])[::-1]
        expected += [(before[i], after[i], 0, rank) for i in range(len(word) + 1)]
        expected += [(before[i], after[i + 1], 2 if i and word[i] == word[i - 1] else 1, rank) for i in range(len(word))]
    [batch] = spelling.pairs_of(words, list(range(len(words))))
    assert sorted(tuple(row.values()) for row in batch.to_pylist()) == sorted(expected)
    # A long word is handed on in parts.
    assert [b.num_rows for b in spelling.pairs_of(["q" * 40_000, "eel"], [0, 1])] == [65_536, 80_001 + 7 - 65_536]


def test_only_long_enough_runs_become_rows(spark, monkeypatch):
    texts = ["Ünder under UNDER ÀÉÎÕÜ àéîõü ÀÉÎÕÜx ab a1b2c3 abcde fghijk"] * 2
    docs, found = _docs(spark, texts), []
    explode = spelling.F.explode
    monkeypatch.setattr(spelling.F, "explode", lambda column: found.append(column) or explode(column))
    counted = {size: dict(map(tuple, spelling.word_counts(docs, size, 1).collect())) for size in (0, 5, 6)}
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t)]
    assert counted == {size: dict(Counter(w for w in words if len(w) >= size)) for size in (0, 5, 6)}
    assert docs.select(found[2].alias("words")).first()["words"] == ["ÀÉÎÕÜx", "fghijk"]
