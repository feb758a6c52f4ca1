"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on small
made-up rows that include nulls, empty texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerscope.llm import (boosting, fingerprints, html_text, language, neighbours, packing, private_data,
                             quality, simhash, urls)
from ledgerscope.llm.components import component_roots
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud paper green quiet seven north table light under music".split()


def _text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def _docs(spark, texts, columns=None):
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({c: F.lit(1) for c in columns or []})


ODD = [None, "", " \n\t ", "one", "one two", _text(1, 60), _text(1, 60), _text(2, 3000), "é ß 漢字 \U0001F600 word", "a  b \n c "]
# Names that the operators use inside.
CLASHING = ["point", "score", "row", "run", "piece", "topic", "tokens", "doc", "component_id", "digest", "sampled", "found"]


def test_fingerprints_estimate_shared_weight():
    sampler = fingerprints.WeightedSampler(samples=4096)
    shingles = lambda t: Counter(zip(*(t.split()[i:] for i in range(5))))
    one, other = _text(1, 400), _text(1, 400)[:1200] + _text(3, 200) + " " + _text(1, 400)[:300]
    a, b = shingles(one), shingles(other)
    real = sum((a & b).values()) / sum((a | b).values())
    assert abs(fingerprints.likeness(sampler.of_text(one), sampler.of_text(other)) - real) < 0.04


def test_each_document_is_compared_with_the_next(spark):
    texts = [t or "" for t in ODD]
    docs = _docs(spark, ODD, CLASHING)
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs, runs=3).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        following, half = texts[i - 1], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["n_chars"] == len(text) and 0 <= rows[i]["near_edited"] <= 1
        assert (rows[i]["near_next"] == 1) == (rows[i]["fingerprint"] == rows[i - 1 if i else len(texts) - 1]["fingerprint"])
    assert rows[5]["fingerprint"] == rows[6]["fingerprint"] != rows[7]["fingerprint"]
    assert fingerprints.compare_with_next(docs.limit(0)).count() == 0
    assert fingerprints.compare_with_next(docs.where("doc_id = 5")).first()["near_next"] == 1
    repeated = docs.where("doc_id = 5").union(docs.where("doc_id = 5")).withColumn("doc_id", F.lit(None).cast("long"))
    assert fingerprints.compare_with_next(repeated).count() == 2


def test_simhash_bits_are_majorities():
    import xxhash
    words = "A b  C d e".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(3)]
    assert simhash.simhash("A b  C\td e") == sum((sum(h >> b & 1 for h in hashes) > 1.5) << b for b in range(64))
    assert simhash.simhash("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def _brute_groups(points, linked):
    root = list(range(len(points)))
    for i in range(len(points)):
        for j in range(i):
            if linked(points[i], points[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicate_groups_match_brute_force(spark):
    draw = random.Random(5)
    points = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        points.append(points[draw.randrange(len(points))] ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(points)]
    frame = spark.createDataFrame(signed, "id long, point long")
    found = {r["id"]: r["component_id"] for r in simhash.near_duplicate_groups(frame, "id").collect()}
    assert [found[i] for i in range(len(points))] == _brute_groups(points, lambda a, b: (a ^ b).bit_count() <= 2)


def test_one_document_of_each_group_stays(spark):
    docs = _docs(spark, ODD, CLASHING)
    unnamed = docs.where("doc_id in (3, 5)").withColumn("doc_id", F.lit(None).cast("long"))
    kept = simhash.first_of_each_group(docs.union(docs.where("doc_id = 5")).union(unnamed))
    assert kept.columns == docs.columns
    # Texts without words are alike; so are the repeated ones.
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 7, 8, 9]
    assert simhash.first_of_each_group(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r["node"]: r["root"] for r in component_roots(links).collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


PAGE = ('<html><head><title>No</title></head><body><nav>menu</nav><div class="ad">buy</div><div class="post-1">'
        '<h1>Head &amp; tail</h1><p>First  line<br>goes on<p>Second</p><div class="comments">me too</div>'
        '<script>var a = "</p>"</script></div><footer>foot</footer></body></html>')


def test_page_text_by_the_vote_of_its_host(spark):
    short = '<body><div class="teaser">A rather long teaser that is no article</div><div class="post-2"><p>Brief</p></div></body>'
    pages = [(0, "http://a.org/1", PAGE), (1, "http://a.org/2", PAGE), (2, "http://a.org/3", short), (3, None, None),
             (4, "http://b.org", ""), (5, "http://b.org/x", "plain <b>text"), (6, "http://b.org/y", "<p>cut &lt; <a href='")]
    texts = [r["text"] for r in html_text.extract_texts(spark.createDataFrame(pages, "page_id long, url string, html string"))
             .orderBy("page_id").collect()]
    assert texts[:6] == ["Head & tail\nFirst line goes on\nSecond"] * 2 + ["Brief", "", "", "plain text"]
    assert texts[6].startswith("cut <")


def test_article_inside_suspicious_layout_names():
    body = "<h1>Title</h1><p>A long story goes on here</p>"
    for name in ("content has-sidebar", "post has-comments", "elementor-widget-container", "sidebar-right"):
        page = f'<body><div class="{name}">{body}<div class="comments"><p>{"me too " * 20}</p></div></div><div class="widget">more</div></body>'
        assert html_text.container_text(html_text.page_blocks(page), None) == "Title\nA long story goes on here"


def test_article_text_around_its_longest_part_is_kept():
    frame = "<body><nav>menu</nav><div class='teaser'>Other news of the day</div>{}<footer>foot</footer></body>"
    long = "A long story goes on here " * 9
    for page in (f"<article><h1>Title</h1><p>Lead</p><section>{long}</section></article>",
                 f"<div class='post'><div>Title</div><div>Lead</div><div class='text'>{long}</div></div>",
                 f"<div class='post'><h1>Title</h1><p>Lead</p><div>{long}</div><div class='comments'>me too</div></div>"):
        blocks = html_text.page_blocks(frame.format(page))
        assert html_text.container_text(blocks, None) == f"Title\nLead\n{long.strip()}"
        deepest = ">".join(next(path for path, words, _ in blocks if words == long.strip()))
        assert html_text.container_text(blocks, deepest) == f"Title\nLead\n{long.strip()}"


def test_tokens_of_words_equal_those_of_the_text():
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(packing.vocabulary_path(), "rb") as file:
        words = packing.WordTokens(file.read())
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choice(["a", " ", " ", "\n", "'s", "é", "1", "!", " the", "\u3000", "\xa0", packing.TEXT_MARK])
                       for _ in range(draw.randint(0, 12)))
        assert words.of_text(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_token_once(spark):
    docs = _docs(spark, ODD + [_text(i, 40 * i) for i in range(60)], CLASHING)
    rows = packing.pack_documents(docs, capacity=256).collect()
    with open(packing.vocabulary_path(), "rb") as file:
        words = packing.WordTokens(file.read())
    for doc in docs.collect():
        ids = np.append(words.of_text(doc["text"] or ""), np.array([2], "<u4"))
        pieces = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["piece"])
        assert [r["start"] + r["length"] for r in pieces] == [*[r["start"] for r in pieces[1:]], len(ids)]
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in pieces)
        assert all(r["length"] == 256 for r in pieces[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= sum(ends.values()) / 256 * 1.05 + 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_plans_use_every_piece():
    draw = random.Random(4)
    for _ in range(200):
        counts = Counter(draw.randint(1, 30) for _ in range(draw.randint(0, 200)))
        used = Counter()
        for lengths, times in packing.plan_sequences(counts, 30):
            assert sum(lengths) <= 30 and times > 0 and sum(3 * x > 30 for x in lengths) <= 2
            used.update({length: n * times for length, n in Counter(lengths).items()})
        assert used == counts


def test_linked_embeddings_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    vectors = np.concatenate([centres, centres[draw.integers(0, 6, 300)] + draw.normal(size=(300, 16)) * 0.25]).tolist()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3, vectors[0]]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, id int")
    rows = {r["vec_id"]: r for r in neighbours.linked_vectors(frame).collect()}
    units = np.array(vectors + [vectors[0]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    real = (units @ units.T >= 0.9).sum(1) - 1
    keys = [*range(len(vectors)), len(vectors) + 5]
    assert sum(rows[k]["n_links"] for k in keys) >= 0.97 * real.sum()
    assert all(rows[k]["n_links"] <= n for k, n in zip(keys, real))
    for k in range(len(vectors), len(vectors) + 5):
        assert tuple(rows[k]) == (k, 0, k, True)
    assert neighbours.linked_vectors(frame.limit(0)).count() == 0


def _units(spark, vectors):
    units = np.array(vectors, np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    return spark.createDataFrame([(i, bytearray(u.tobytes()), 1) for i, u in enumerate(units)], "id long, unit binary, copies long")


def test_recall_audit_sees_lost_pairs_beside_a_large_group(spark):
    draw = np.random.default_rng(4)
    large, ones = draw.normal(size=32) + draw.normal(size=(300, 32)) * 0.01, draw.normal(size=(100, 32))
    units = _units(spark, np.concatenate([large, ones, ones + draw.normal(size=(100, 32)) * 0.01]))
    found = spark.createDataFrame([(i, 299) for i in range(300)], "id long, n_others long")
    assert neighbours.audited_recall(units, 500, found, 0.9) < 0.1


def test_lists_full_of_links_still_lead_on(spark):
    pairs = [(0, i, 0.95 + i / 1000, 1) for i in range(1, 31)] + [(0, 50, 0.7, 1), (0, 51, 0.2, 1)]
    lists = neighbours.neighbour_lists(spark.createDataFrame(pairs, "a long, b long, cosine double, round int"), 0.9)
    assert {r["other"] for r in lists.where("id = 0").collect()} == {*range(21, 31), 50, 51}


def test_crowded_buckets_are_compared_whole(spark):
    # One dense topic in which every vector has a single near copy.
    draw = np.random.default_rng(5)
    ones = draw.normal(size=64) * 1.2 + draw.normal(size=(1500, 64))
    units = _units(spark, np.concatenate([ones, ones + draw.normal(size=(1500, 64)) * 1e-4]))
    pairs = neighbours.projected_pairs(units, 3000, 0, 1, 0.99).where("b = a + 1500").count()
    assert pairs > 1450


def test_classifiers_on_held_out_documents(spark):
    base = data_dir("sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    scored = quality.quality_scores_job(spark, base).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.9
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    named = language.document_languages_job(spark, base).where("held_out").join(docs, "doc_id").toPandas()
    assert (named["lang_pred"] == named["lang"]).mean() > 0.97


def test_classifiers_on_odd_rows(spark):
    docs = _docs(spark, ODD, CLASHING)
    none = docs.limit(0)
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)] + [(3, None)], "doc_id long, quality int")
    assert quality.fit_quality(none, labels) is None and language.fit_language(none) is None
    scores = docs.select(quality.quality_score(quality.fit_quality(docs, labels)).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scores)
    model = language.fit_language(docs)
    found = [r["l"]["lang"] for r in docs.select(language.language_of(model).alias("l")).collect()]
    assert found[:3] == ["und"] * 3 and set(found[3:]) <= {"en", "de"}
    assert {r["l"]["lang"] for r in docs.select(language.language_of(model, reject_below=1.1).alias("l")).collect()} == {"und"}


def test_pairwise_terms_equal_the_double_sum():
    x, v = np.random.default_rng(1).normal(size=(3, 6)), np.random.default_rng(2).normal(size=(6, 4))
    slow = [sum(r[i] * r[j] * (v[i] @ v[j]) for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(quality._interactions(x, v)[0], slow)


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((2000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = boosting.fit_trees(x[:1500], y[:1500])
    assert ((model.chances(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


def test_strict_spans_match_the_plain_patterns():
    def plain(text):
        digits = lambda s: re.sub("[^0-9]", "", s)
        return ([("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
                + [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) < 256]
                + [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
                   if 16 <= len(digits(m[0])) <= 19 and private_data.luhn(digits(m[0]))]
                + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15])
    draw = random.Random(6)
    for _ in range(20000):
        text = "".join(draw.choice("a@.1+ -2%é(") for _ in range(draw.randint(0, 40)))
        assert private_data.strict_spans(text) == plain(text)
    assert private_data.luhn("4111111111111111") and not private_data.luhn("4111111111111112")


def test_personal_data_is_found_and_redacted(spark):
    # Made-up addresses and numbers.
    draw = random.Random(8)
    number = lambda n: "".join(draw.choices("123456789", k=n))
    texts = []
    for i in range(240):
        texts += [f"{_text(i, 5)} write user{i}@mail.example.com now", f"call +1 ({number(3)}) 555-{number(4)} today",
                  f"host 10.{i}.7.9 is up", f"order {number(5)}-{number(6)} shipped", f"on 2024-0{1 + i % 9}-1{i % 9} at 10/20"]
    odd = [None, "", "mail bob [at] mail [dot] example [dot] com please", "card 4111 1111 1111 1111, ip 1.2.3.4"]
    model = private_data.fit_candidates(_docs(spark, texts))
    out = [r["t"] for r in _docs(spark, odd, CLASHING).select(private_data.redacted(model).alias("t")).collect()]
    assert out == [None, "", "mail <email> please", "card <card>, ip <ip>"]
    clean = _docs(spark, [f"order {number(5)}-{number(6)} shipped" for _ in range(50)])
    assert clean.select(private_data.spans_of(model)["spans"].alias("s")).where("s != ''").count() == 0
    assert private_data.fit_candidates(_docs(spark, odd).limit(0)).trees == {}


def test_spelled_out_addresses_are_found_in_any_case(spark):
    # Made-up addresses.
    texts = [f"{_text(i, 5)} write user{i}@mail{i % 7}.example.com now" for i in range(200)]
    texts += [f"{_text(i, 4)} look at this. The {_text(i, 3)} {i}" for i in range(200)]
    model = private_data.fit_candidates(_docs(spark, texts))
    loose = ["write JANE [AT] EXAMPLE [DOT] COM now", "write jane at example.com now", "write jane(At)example.com now", "look at this. The river"]
    out = [r["t"] for r in _docs(spark, loose).select(private_data.redacted(model).alias("t")).collect()]
    assert out == ["write <email> now"] * 3 + ["look at this. The river"]


def test_rare_kinds_are_learned_from_the_documents_that_hold_them(spark):
    # Made-up numbers: a card stands in one text of a hundred, and nearly all texts hold digits.
    card = lambda i: next(c for n in range(10) if private_data.luhn((c := f"4{i:014d}{n}")))
    grouped = lambda c, sign: sign.join(c[i:i + 4] for i in range(0, 16, 4))
    texts = [f"pay by card {grouped(card(7919 * i), ' ')} today" if i % 100 == 0 else f"order {i}-{i * 7 % 1000} shipped" for i in range(4000)]
    model = private_data.fit_candidates(_docs(spark, texts), rows=400)
    loose = _docs(spark, [f"pay by card {grouped(card(104729), '.')} today"])
    assert loose.select(private_data.redacted(model).alias("t")).first()["t"] == "pay by card <card> today"


def test_url_rules_and_verdicts(spark):
    cases = [("http://WWW.Example.com/en/1?a", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
             ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
             ("http://example.com/de", "example.com", "/de", "com/", "allow"), ("x://a.net/fr/#y", "a.net", "/fr/", "net/fr/", "block"),
             ("http://telecom/x", "telecom", "/x", None, None), ("http://a.com?x=/", "a.com", "", None, None),
             ("no scheme", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None)]
    frame = spark.createDataFrame([(i, c[0], 1) for i, c in enumerate(cases)], "page_id long, url string, host int")
    for row, (_, host, path, rule, verdict) in zip(urls.judge_urls(frame).orderBy("page_id").collect(), cases):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in ([verdict] if verdict else ["allow", "block"])
    assert urls.judge_urls(frame.limit(0)).count() == 0


def test_stages_keep_the_columns_and_end_in_sequences(spark):
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.settled(stage(spark, docs, base))
        assert docs.columns == columns and docs.count() > 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert pieces.where("piece = 0").count() == docs.count()
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
