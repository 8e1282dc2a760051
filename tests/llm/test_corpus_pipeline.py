"""All stages of the corpus pipeline on made-up documents, and on none."""

from __future__ import annotations

import random

import corpus_pipeline
from platewise.llm import chosen_path
from platewise.llm.storage import Workspace

SYLLABLES = {"aa": ["tho", "ring", "ness", "wa", "ly"], "bb": ["keit", "sch", "ung", "zu", "ber"]}


def sentence(pick, lang, length):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(length))


def test_pipeline_returns_whole_texts_and_no_copies(spark):
    pick = random.Random(21)
    rows = [(k, sentence(pick, lang, pick.randint(40, 90)), lang, f"s{k % 3}", 0) for k, lang in enumerate(["aa", "bb"] * 60)]
    texts = {text for _, text, *_ in rows}
    rows += [(200 + k, rows[k][1].upper(), "aa", "s0", 0) for k in range(5)]
    rows += [(300 + k, rows[k][1] + " zu", "aa", "s0", 0) for k in range(5)]
    rows += [(400, None, None, None, None), (401, "", "aa", "s0", 0), (402, "12 ½", "aa", None, 0), (403, sentence(pick, "aa", 20_000), "aa", "s1", 0)]
    folder = Workspace(spark, "test").path("tables")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "n_tokens", "token_ids"]
    given = {doc_id: text for doc_id, text, *_ in rows}
    kept = found.collect()
    assert kept and all(row.text == given[row.doc_id] for row in kept)
    assert len({row.text.lower().removesuffix(" zu") for row in kept}) == len({row.doc_id for row in kept})
    assert len({row.doc_id for row in kept}) > 0.7 * len(texts)


def test_texts_with_a_common_passage_are_told_apart_within_tasks(spark, monkeypatch):
    pick = random.Random(22)
    passage = sentence(pick, "aa", 70)
    rows = [(k, f"{passage} {sentence(pick, 'aa', 30)}") for k in range(400)]
    rows += [(500 + k, f"{rows[k][1]} zu") for k in range(20)]
    branched, descend = [], chosen_path._descend
    monkeypatch.setattr(chosen_path, "_descend", lambda members: branched.append(members.count()) or descend(members))
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(row.doc_id for row in kept) == list(range(400))
    assert not branched


def test_no_documents(spark):
    folder = Workspace(spark, "test").path("tables")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
