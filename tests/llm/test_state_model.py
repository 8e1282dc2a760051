"""The hidden Markov language model against plain recursions and counts."""

from __future__ import annotations

import collections
import itertools
import math
import os
import re
import zlib

import numpy as np
import pytest

from platewise.llm import queries
from platewise.llm.state_model import Sequences, States, StateSettings, expected_counts, learn_states, log_likelihoods, score_texts

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def states():
    pick = np.random.default_rng(2)
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(pick.random(shape))
    return States(share(3), share(3, 3), share(3, 4).T.copy())


def test_recursions_equal_sums_over_all_paths(states):
    sequences = [[0, 1, 3], [2], [1, 1, 0, 2], [3, 3]]
    codes, lengths = np.concatenate(sequences), np.array([len(one) for one in sequences])
    laid_out = Sequences(codes, np.cumsum(lengths) - lengths, lengths)
    first, moves, classes, logs = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3)), []
    for one in sequences:
        paths = {}
        for path in itertools.product(range(3), repeat=len(one)):
            chance = states.first[path[0]] * math.prod(states.moves[a, b] for a, b in itertools.pairwise(path))
            paths[path] = chance * math.prod(states.emits[code, state] for code, state in zip(one, path, strict=True))
        total = sum(paths.values())
        logs.append(math.log(total))
        for path, chance in paths.items():
            first[path[0]] += chance / total
            for a, b in itertools.pairwise(path):
                moves[a, b] += chance / total
            for code, state in zip(one, path, strict=True):
                classes[code, state] += chance / total
    assert np.allclose(log_likelihoods(laid_out, states), logs)
    for found, expected in zip(expected_counts(laid_out, states), (first, moves, classes), strict=True):
        assert np.allclose(found, expected)


def lowered(text):
    return WORD.findall(re.sub("[A-Z]", lambda one: one[0].lower(), text or ""))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_of_stored_documents(spark, data_root, folder):
    """Counts and the plain model are exact, and the states help with held-out texts."""
    base = os.path.join(data_root, folder)
    texts = [(row.doc_id, row.text) for row in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in texts}
    counts = collections.Counter(word for doc_id, text in texts if not held_out[doc_id] for word in [*lowered(text), None])
    tokens, distinct = sum(counts.values()), len(counts)
    rows = {row.doc_id: row for row in queries.text_likelihoods(spark, base).collect()}
    assert len(rows) == len(texts)
    better = 0
    for doc_id, text in texts:
        row, words = rows[doc_id], [*lowered(text), None]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[doc_id], len(words), tokens)
        assert row.n_known == sum(counts[word] > 0 for word in words)
        expected = sum(math.log10((counts[word] + 0.5) / (tokens + 0.5 * (distinct + 1))) for word in words)
        assert row.base_score == pytest.approx(expected, abs=1e-6, rel=1e-9)
        better += row.held_out and (row.score - row.base_score) / row.n_tokens
    assert better / sum(held_out.values()) > 0.3


def test_probabilities_add_up_and_rare_words_are_joined(spark):
    """Over all single words, known or not, and the empty text, the probability of
    texts is below one and most of it is accounted for."""
    settings = StateSettings(states=2, class_bits=2, rounds=3, prior=1.0, shared_bits=2)
    docs = spark.createDataFrame([("a",), ("a",), ("A",), ("b",), (None,), ("",), ("a a b c",)], "text string")
    model = learn_states(docs, settings)
    assert (model.tokens, model.distinct) == (15, 4)
    tests = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), (None, 1), ("zz", 1), ("zz", 1)], "text string, _row int")
    rows = score_texts(tests, model).collect()
    assert sorted((row._doc.text or "", row.n_known) for row in rows) == [("", 1), ("a", 2), ("b", 2), ("c", 2), ("zz", 1), ("zz", 1)]
    known = sum(10**row.score for row in rows if row._doc.text != "zz")
    assert 0.5 < known < 1


def test_no_texts_and_very_long_texts(spark):
    none = spark.createDataFrame([], "text string")
    model = learn_states(none)
    assert score_texts(none, model).count() == 0
    plain = score_texts(spark.createDataFrame([("one two",)], "text string"), model).first()
    assert (plain.n_known, plain.base_score) == (0, 0) and plain.score < 0
    long = spark.createDataFrame([("word " * 300_000,)], "text string")
    row = score_texts(long, learn_states(long, StateSettings(states=2, rounds=1))).first()
    assert row.n_tokens == row.n_known == 300_001 and math.isfinite(row.score)
