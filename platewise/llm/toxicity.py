"""Toxicity scores from subword embeddings.

A word is the average of the vectors of its character n-grams, a passage the
average of its words, and a linear softmax over the passage gives its score.
Vectors and softmax are trained together.  A misspelt or inflected insult that
was never seen shares most of its n-grams with those that were.  A document is
as toxic as its worst passage, so a long text does not hide one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.llm.storage import packed
from platewise.llm.wordhash import U64, mix


@dataclass(frozen=True)
class SubwordSettings:
    """Training uses up to ``per_class`` documents of each label, of at most
    ``max_bytes`` bytes each."""

    per_class: int = 1_500
    max_bytes: int = 20_000
    buckets: int = 1 << 17
    width: int = 8
    passage: int = 3
    rounds: int = 120
    warm_up: int = 40
    rate: float = 0.02


#: Bytes that belong to words: letters, and all parts of non-ASCII characters.
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(97, 123), *range(128, 256)]] = True
_GRAMS = (3, 4, 5, 6)


def subwords(text: str, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a text's words, and the word of each.

    Words are runs of letters in lower case, numbered in order; n-grams are runs
    of 3 to 6 bytes of a word with one mark at either end.
    """
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    letter = _IS_LETTER[data]
    values = np.where(letter, data, 0).astype(U64)
    word = np.cumsum(letter[1:] & ~letter[:-1]) - 1
    # inner: the bytes between the ends of an n-gram are letters of one word.
    inner, code = letter[1:-1], values[:-2] + (values[1:-1] << U64(8)) + (values[2:] << U64(16))
    found, owners = [], []
    for n in _GRAMS:
        if n > 3:
            if len(data) < n:
                break
            inner = inner[:-1] & letter[n - 2 : -1]
            code = code[:-1] + (values[n - 1 :] << U64(8 * (n - 1)))
        at = np.flatnonzero(inner)
        found.append((mix(code[at] + (U64(n) << U64(56))) % U64(buckets)).astype(np.int32))
        owners.append(word[at])
    return np.concatenate(found), np.concatenate(owners)


@dataclass(frozen=True)
class SubwordModel:
    """A passage's log-odds are ``bias`` plus the mean of its words' weights; a
    word's weight is the mean of its subwords' ``weights``.

    Averages and the linear layer commute, so each n-gram vector is stored as its
    product with the softmax's difference of classes.
    """

    weights: np.ndarray
    bias: float
    passage: int


def _words(text: str) -> list[str]:
    """The words that ``subwords`` numbers."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    return np.where(_IS_LETTER[data], data, 32).astype(np.uint8).tobytes().decode().split()


def _passages(words: int, length: int) -> np.ndarray:
    """First words of the passages; a short rest belongs to the one before."""
    return np.arange(0, max(1, words - length // 2), length)


class _Adam:
    def __init__(self, *parameters: np.ndarray, rate: float):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]

    def update(self, *gradients: np.ndarray) -> None:
        self.step += 1
        for parameter, gradient, (mean, square) in zip(self.parameters, gradients, self.moments, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            scale = self.rate * np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step)
            parameter -= (scale * mean / (np.sqrt(square) + 1e-8)).astype(parameter.dtype)


def train_subwords(examples: list[tuple[str, int]], settings: SubwordSettings = SubwordSettings()) -> SubwordModel:
    """Fit the model to texts with 0/1 labels.

    At first every passage of a document bears its label; then, of each document,
    the passage that scores highest, as a toxic text is mostly clean.  With one
    class only, or no words, every document gets the share of label 1.
    """
    labels = np.array([label for _, label in examples], np.int64)
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    number: dict[str, int] = {}
    docs = [np.array([number.setdefault(word, len(number)) for word in _words(text)], np.int64) for text, _ in examples]
    filled = [k for k, words in enumerate(docs) if len(words)]
    docs, labels = [docs[k] for k in filled], labels[filled]
    if len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros(settings.buckets, np.float32), float(np.log(prior / (1 - prior))), settings.passage)

    flat, owners = subwords(" ".join(number), settings.buckets)
    flat = flat[np.argsort(owners, kind="stable")]
    gram_counts = np.bincount(owners, minlength=len(number))
    gram_starts = np.concatenate([[0], np.cumsum(gram_counts)[:-1]])

    tokens = np.concatenate(docs)
    doc_starts = np.concatenate([[0], np.cumsum([len(words) for words in docs])[:-1]])
    inner = [_passages(len(words), settings.passage) for words in docs]
    starts = np.concatenate([first + one for first, one in zip(doc_starts, inner, strict=True)])
    lengths = np.diff(np.append(starts, len(tokens)))
    owner = np.repeat(np.arange(len(docs)), [len(one) for one in inner])
    owner_starts = np.concatenate([[0], np.cumsum([len(one) for one in inner])[:-1]])

    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.1, (settings.buckets, settings.width)).astype(np.float32)
    softmax = random.normal(0, 0.5, (settings.width, 2)).astype(np.float32)
    offset = np.zeros(2, np.float32)
    adam = _Adam(vectors, softmax, offset, rate=settings.rate)
    balance = np.array([len(labels) / (2 * (labels == k).sum()) for k in (0, 1)])

    def log_odds() -> np.ndarray:
        """Of every passage, from one weight per n-gram."""
        weights = vectors @ (softmax[:, 1] - softmax[:, 0])
        words = np.add.reduceat(weights[flat], gram_starts) / gram_counts
        return np.add.reduceat(words[tokens], starts) / lengths + offset[1] - offset[0]

    for turn in range(settings.rounds):
        if turn < settings.warm_up:
            # A few passages of each document, others every time.
            chosen = np.unique(owner_starts + random.integers(0, 1 << 30, len(docs)) % np.bincount(owner))
            if turn % 2:
                chosen = np.flatnonzero(random.random(len(starts)) < 4 * len(docs) / len(starts))
        else:
            odds = log_odds()
            order = np.lexsort((-odds, owner))
            chosen = order[owner_starts]
        answers, weight = labels[owner[chosen]], balance[labels[owner[chosen]]]
        sizes = lengths[chosen]
        inside = np.repeat(starts[chosen] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        words, place = np.unique(tokens[inside], return_inverse=True)
        counts = gram_counts[words]
        at = np.repeat(gram_starts[words] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        used = flat[at]
        word_vectors = np.add.reduceat(vectors[used], np.concatenate([[0], np.cumsum(counts)[:-1]])) / counts[:, None]
        cuts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        passages = np.add.reduceat(word_vectors[place], cuts) / sizes[:, None]
        logits = passages @ softmax + offset
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = chance
        error[np.arange(len(chosen)), answers] -= 1
        error *= weight[:, None] / len(chosen)
        to_words = np.repeat(error @ softmax.T / sizes[:, None], sizes, axis=0)
        gradient = np.zeros_like(vectors)
        for k in range(settings.width):
            per_word = np.bincount(place, to_words[:, k], len(words)) / counts
            gradient[:, k] = np.bincount(used, np.repeat(per_word, counts), settings.buckets)
        adam.update(gradient, passages.T @ error, error.sum(axis=0))
    weights = vectors @ (softmax[:, 1] - softmax[:, 0])
    # N-grams that were never trained on say nothing.
    seen = np.bincount(flat, minlength=settings.buckets) > 0
    return SubwordModel(np.where(seen, weights, 0).astype(np.float32), float(offset[1] - offset[0]), settings.passage)


def toxicity_score(text: str | None, model: SubwordModel) -> float:
    """Chance from 0 to 1 that the text's worst passage is toxic."""
    grams, owners = subwords(text or "", len(model.weights))
    odds = model.bias
    if len(grams):
        words = np.bincount(owners, model.weights[grams]) / np.bincount(owners)
        starts = _passages(len(words), model.passage)
        odds += (np.add.reduceat(words, starts) / np.diff(np.append(starts, len(words)))).max()
    return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def score_toxicity(docs: DataFrame, model: SubwordModel, carry: list[str] | None = None) -> DataFrame:
    """``toxicity`` of each row, beside the columns ``carry`` of ``docs`` (all by
    default) packed in ``_doc``.  A text that is null, empty or without letters
    has the score of a passage of neutral words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([toxicity_score(text.as_py(), model) for text in batch["_text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["_doc"], scores], ["_doc", "toxicity"])

    rows = packed(docs, carry)
    return rows.mapInArrow(run, rows.select("_doc").schema.add("toxicity", "double"))
