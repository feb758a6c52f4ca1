"""Groups of embeddings of several lengths against brute force, and URL models on URLs they have not seen."""

from __future__ import annotations

import numpy as np

from ledgerscope.llm import neighbours, urls


def test_groups_of_every_length_match_brute_force(spark):
    draw, vectors = np.random.default_rng(4), []
    for size in (16, 16, 16, 8, 5):
        centres = draw.normal(size=(12, size))
        vectors += list(centres[draw.integers(0, 12, 60)] + draw.normal(size=(60, size)) * 0.1)
    vectors = [vectors[i].tolist() for i in draw.permutation(len(vectors))] + [[1.0, 2.0]]
    root = list(range(len(vectors)))
    links = [0] * len(vectors)
    for i, a in enumerate(vectors):
        for j in range(i):
            b = vectors[j]
            if len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9:
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: tuple(r)[1:] for r in neighbours.linked_vectors(frame).collect()}
    assert found == {i: (links[i], root[i], root[i] == i) for i in range(len(vectors))}


def test_urls_are_judged_by_a_model_that_has_not_seen_them(spark):
    # Made-up addresses: those of one site are blocked by a rule, and pages without a rule are written like either kind.
    bad = [f"http://shop{i}.cheap.net/es/{i * 7919 % 99991}/{i}?a={i}&b=2&c=3" for i in range(600)]
    good = [f"https://www.paper{i % 50}.com/news/story-{i}" for i in range(600)]
    unlike = [f"http://shop{i}.cheap.org/es/{i * 7907 % 99991}/{i}?a={i}&b=2&c=3" for i in range(10)]
    frame = spark.createDataFrame(list(enumerate(bad + good + unlike)), "page_id long, url string")
    rows = urls.judge_urls(frame).orderBy("page_id").collect()
    chances = np.array([r["block_chance"] for r in rows])
    # The rules decide these verdicts; the chances come from the other half's model.
    assert (chances[:600] >= 0.5).mean() > 0.97 and (chances[600:1200] < 0.5).mean() > 0.97
    assert all(r["rule"] is None for r in rows[1200:]) and all(r["verdict"] == ("block" if r["block_chance"] >= 0.5 else "allow") for r in rows[1200:])
    model = urls.train_url_model(["http://a.x.net/1", "http://b.y.com/1"] * 30, np.array([True, False] * 30))
    assert model.blocked_share["x.net"] > 0.9 and model.blocked_share["y.com"] < 0.1
