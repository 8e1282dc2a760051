"""Classifiers, URL rules and vector groups on small made-up tables."""

from __future__ import annotations

import os
import random

import numpy as np

from platewise.llm import quality, queries, toxicity
from platewise.llm.url_rules import UrlFilter, judge_urls
from platewise.llm.vector_groups import VectorSettings, group_vectors


def prose(pick, n):
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n))


def test_quality_tells_repetition_from_prose(spark):
    pick = random.Random(1)
    good = [(prose(pick, 120), 1) for _ in range(60)]
    bad = [(prose(pick, 60) + " spam!!" * 60, 0) for _ in range(60)]
    model = quality.train_attention(good[:40] + bad[:40])
    docs = spark.createDataFrame([(t, v) for t, v in good[40:] + bad[40:]] + [(None, None), ("", None)], "text string, quality int")
    for row in quality.score_quality(docs, model).collect():
        assert 0 <= row.quality <= 1
        assert row._doc.quality is None or (row.quality >= 0.7) == (row._doc.quality == 1)


def test_unseen_misspellings_are_toxic(spark):
    pick = random.Random(2)
    def insult(endings):  # made up for the test
        return "zorkwump" + pick.choice(endings)

    examples = [(prose(pick, 80), 0) for _ in range(80)]
    examples += [(f"{prose(pick, 40)} {insult(['a', 'be', 'ch'])} {prose(pick, 40)}", 1) for _ in range(80)]
    model = toxicity.train_subwords(examples)
    docs = spark.createDataFrame([(f"{prose(pick, 60)} {insult(['igd', 'eef'])}!",), (prose(pick, 60),), (None,), ("",)], "text string")
    scores = [row.toxicity for row in toxicity.score_toxicity(docs, model).collect()]
    assert scores[0] > 0.3 > max(scores[1:])


def test_training_without_examples():
    assert toxicity.toxicity_score("any words", toxicity.train_subwords([])) == 0.5
    assert 0 <= quality.train_attention([]).score(quality.encode_passages(None), np.zeros(1, int))[0] <= 1


def test_url_rules(spark):
    urls = ["https://WWW.Example.com/en/1", "http://a.example.com/en/1?x", "http://example.com/en", "http://x.net/es/1#y", "http://x.net"]
    urls += [None, "", "no scheme", "http://", "://a.com/"] + [f"http://bad.org/es/{k}" for k in range(5)] + [f"http://s{k}.net/es/{k}" for k in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {row.page_id: row for row in judge_urls(pages, queries.URL_FILTER).collect()}
    assert len(found) == len(urls)
    assert [found[k].rule for k in range(10)] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, None, None, "com/"]
    assert found[0].host == "www.example.com" and found[1].path == "/en/1" and found[7].host == ""
    # The rules of one ending say nothing about other hosts.
    assert found[10].rule is None and found[10].verdict == "allow" and found[10].confidence is None
    assert judge_urls(pages.limit(0), UrlFilter(rules=())).count() == 0


def test_rules_use_the_end_of_long_urls(spark):
    """The folder that tells wanted pages from others comes after forty common ones."""
    path = "/".join(f"part{n}" for n in range(40))
    sites = {"a.com": "ads", "b.org": "ads", "c.net": "ads", "d.com": "news", "e.org": "news", "f.net": "news"}
    rules = [(f"{site}/", "block" if folder == "ads" else "allow") for site, folder in sites.items()]
    urls = [f"http://new.info/{path}/ads/1", f"http://new.info/{path}/news/1", "http://new.info/other/1"]
    urls += [f"http://{site}/{path}/{folder}/{k}" for site, folder in sites.items() for k in range(5)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {row.page_id: row for row in judge_urls(pages, UrlFilter(rules=tuple(rules))).collect()}
    assert [found[k].verdict for k in range(3)] == ["block", "allow", "allow"]


def test_blocked_folders_do_not_block_the_rest_of_a_host(spark):
    urls = [f"http://s{k % 3}.net/{folder}/{k}" for folder in ("es", "fr", "en", "de") for k in range(10)]
    urls += [f"http://s{k % 3}.com/{folder}/{k}" for folder in ("en", "fr") for k in range(10)] + ["http://s1.org/es/1", "http://s1.org/fr/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = [row.verdict for row in judge_urls(pages, queries.URL_FILTER).orderBy("page_id").collect()]
    assert found == ["block"] * 20 + ["allow"] * 40 + ["block", "allow"]


def test_deeper_folders_and_query_keys_form_rules(spark):
    sites = ("a.com", "c.org", "d.net")
    rules = [rule for site in sites for rule in ((f"{site}/x/ads/", "block"), (f"{site}/", "allow"))]
    asked = ["http://b.io/x/ads/1", "http://b.io/x/news/1", "http://b.io/x/1?print=1", "http://b.io/" + "/".join(f"long{k}" for k in range(40))]
    urls = asked + [f"http://{site}/x/{folder}/{k}.html" for site in sites for folder in ("ads", "news") for k in range(10)]
    urls += [f"http://{site}/y/{k}?q=1&print={k}" for site in sites for k in range(10)]
    # A long path must not multiply the combinations of its tokens.
    urls += [f"http://a.com/{'/'.join(f'long{n}' for n in range(40))}/{k}" for k in range(10)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {row.page_id: row for row in judge_urls(pages, UrlFilter(rules=tuple(rules))).collect()}
    assert [found[k].verdict for k in range(4)] == ["block", "allow", "allow", "allow"]
    assert found[2].confidence == 1.0
    # Without the other two sites, the first one decides over its own pages only.
    alone = {row.page_id: row for row in judge_urls(pages, UrlFilter(rules=tuple(rules[:2]))).collect()}
    assert alone[0].verdict == "allow" and alone[4].verdict == "block"


def test_vector_groups_match_all_pairs(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(40, 16))
    vectors = np.concatenate([centres + random_.normal(0, 0.12, centres.shape) for _ in range(5)])
    rows = [(k, one.tolist()) for k, one in enumerate(vectors)] + [(500, vectors[0].tolist()), (501, vectors[0].tolist())]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0]), (906, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = np.array([one for _, one in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    for block in (1000, 3):
        found = {row.vec_id: row for row in group_vectors(table, VectorSettings(block=block)).collect()}
        links = np.array([found[i].n_links for i, _ in rows])
        assert (links == near.sum(axis=1)).all()
        assert [found[k].n_links for k in range(900, 907)] == [0] * 5 + [1, 1]
        assert found[906].component_id == 905 and found[900].kept
    assert group_vectors(table.limit(0)).count() == 0


def test_no_link_across_cell_borders_is_missed(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 6))
    table = spark.createDataFrame([(k, one.tolist()) for k, one in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    component = np.arange(len(unit))
    while (lower := np.minimum(component, np.where(near, component, len(unit)).min(axis=1))).tolist() != component.tolist():
        component = lower
    found = group_vectors(table, VectorSettings(block=20)).orderBy("vec_id").collect()
    assert [row.n_links for row in found] == near.sum(axis=1).tolist()
    assert [row.component_id for row in found] == component.tolist()


def test_each_link_counts_once_wherever_its_vectors_meet(spark):
    # Many pairs share several cells here, and some only cells where neither lives.
    vectors = np.random.default_rng(5).normal(size=(3000, 6))
    table = spark.createDataFrame([(k, one.tolist()) for k, one in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    for block in (55, 700):
        found = group_vectors(table, VectorSettings(block=block)).orderBy("vec_id").collect()
        assert [row.n_links for row in found] == near.tolist()


def test_scores_of_held_out_documents(spark, medium_dir):
    labels = {row.doc_id: row.quality for row in spark.read.parquet(os.path.join(medium_dir, "labels.parquet")).collect()}
    rows = [row for row in queries.document_quality(spark, medium_dir).collect() if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in rows]) > 0.95
