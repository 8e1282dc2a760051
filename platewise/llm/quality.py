"""Document quality by attention over passages.

Every passage is encoded by how it is written: kinds of characters, length and
variety of words, and repetition.  Gated attention weighs the passages, and the
weighted sum is scored, so labels of whole documents teach which passages
matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.llm.storage import packed
from platewise.llm.wordhash import U64, word_hashes, word_spans


@dataclass(frozen=True)
class AttentionSettings:
    """Training uses up to ``per_class`` documents of each label, of at most
    ``max_bytes`` bytes each."""

    per_class: int = 1_000
    max_bytes: int = 20_000
    hidden: int = 16
    rounds: int = 150
    rate: float = 0.01
    decay: float = 1e-4


PASSAGE_WORDS = 50

#: Kinds of bytes that are counted per passage: each sign on its own, as signs
#: that stand for words (#, *, |, ...) mark different sorts of clutter.
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n"
_KIND = np.zeros(256, np.int64)
_KIND[[*range(97, 123)]] = 1
_KIND[[*range(65, 91)]] = 2
_KIND[[*range(48, 58)]] = 3
_KIND[[*range(128, 256)]] = 4
_KIND[[*_SIGNS]] = 5 + np.arange(len(_SIGNS))
_KINDS = 5 + len(_SIGNS)
FEATURES = _KINDS + 5


def _share_of_repeats(items: np.ndarray) -> np.ndarray:
    """True where a value occurred before in the array."""
    order = np.argsort(items, kind="stable")
    again = np.zeros(len(items), bool)
    again[order[1:]] = items[order[1:]] == items[order[:-1]]
    return again


def encode_passages(text: str | None) -> np.ndarray:
    """One row of ``FEATURES`` numbers per passage of ``PASSAGE_WORDS`` words.

    A short rest belongs to the passage before it.  A text without words is one
    passage of zeros.
    """
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros((1, FEATURES), np.float32)
    first = np.arange(0, max(1, len(starts) - PASSAGE_WORDS // 2), PASSAGE_WORDS)
    n = len(first)
    of_word = np.minimum(np.arange(len(starts)) // PASSAGE_WORDS, n - 1)
    cuts = starts[first]
    cuts[0] = 0
    of_byte = np.repeat(np.arange(n), np.diff(np.append(cuts, len(data))))
    kinds = np.bincount(of_byte * _KINDS + _KIND[data], minlength=n * _KINDS).reshape(n, _KINDS)
    words = np.bincount(of_word, minlength=n)
    hashes = word_hashes(data, starts, ends)
    twice = np.append(False, hashes[1:] == hashes[:-1])
    runs = hashes.copy()
    runs[:-2] = hashes[:-2] * U64(3) + hashes[1:-1] * U64(5) + hashes[2:] * U64(7)
    again = _share_of_repeats(runs)
    in_passage = _share_of_repeats(hashes * U64(2 * n + 1) + of_word.astype(U64))
    lengths = (ends - starts).astype(np.float64)
    more = [np.bincount(of_word, one, n) / words for one in (twice, again, in_passage, lengths / 10)]
    signs = np.sqrt(kinds / np.maximum(1, kinds.sum(axis=1, keepdims=True)))
    return np.column_stack([signs, *more, np.log1p(words) / 5]).astype(np.float32)


@dataclass(frozen=True)
class AttentionModel:
    """Parameters of the encoder (``enter``), the gated attention (``tanh``,
    ``gate``, ``attend``) and the score (``leave``), with the features' mean and
    spread."""

    mean: np.ndarray
    spread: np.ndarray
    parameters: tuple[np.ndarray, ...]

    def score(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores of documents whose passages begin at ``starts``."""
        return _forward((passages - self.mean) / self.spread, starts, self.parameters)[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _forward(x: np.ndarray, starts: np.ndarray, parameters: tuple[np.ndarray, ...]) -> tuple:
    enter, enter_0, tanh, gate, attend, leave, leave_0 = parameters
    hidden = np.tanh(x @ enter + enter_0)
    view, opened = np.tanh(hidden @ tanh), _sigmoid(hidden @ gate)
    energy = (view * opened) @ attend
    counts = np.diff(np.append(starts, len(x)))
    energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), counts))
    attention = energy / np.repeat(np.add.reduceat(energy, starts), counts)
    document = np.add.reduceat(hidden * attention[:, None], starts)
    return _sigmoid(document @ leave + leave_0), hidden, view, opened, attention, document, counts


def train_attention(examples: list[tuple[str, int]], settings: AttentionSettings = AttentionSettings()) -> AttentionModel:
    """Fit the model to texts with 0/1 labels.  Both labels weigh the same; with
    one of them only, every score tends to that label."""
    bags = [encode_passages(text) for text, _ in examples] or [np.zeros((1, FEATURES), np.float32)]
    labels = np.array([label for _, label in examples] or [1], np.float64)
    x = np.concatenate(bags)
    starts = np.concatenate([[0], np.cumsum([len(bag) for bag in bags])[:-1]]).astype(np.int64)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 0.01
    x = (x - mean) / spread
    random, h = np.random.default_rng(0), settings.hidden
    shapes = [(FEATURES, h), (h,), (h, h), (h, h), (h,), (h,), (1,)]
    parameters = tuple(random.normal(0, shape[0] ** -0.5, shape) * (len(shape) > 1 or shape == (h,)) for shape in shapes)
    moments = [(np.zeros(shape), np.zeros(shape)) for shape in shapes]
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    for turn in range(1, settings.rounds + 1):
        enter, enter_0, tanh, gate, attend, leave, leave_0 = parameters
        score, hidden, view, opened, attention, document, counts = _forward(x, starts, parameters)
        error = (score - labels) * balance
        to_document = np.repeat(error[:, None] * leave, counts, axis=0)
        pull = (to_document * hidden).sum(axis=1)
        to_energy = attention * (pull - np.repeat(np.add.reduceat(attention * pull, starts), counts))
        to_gated = to_energy[:, None] * attend
        to_view, to_opened = to_gated * opened * (1 - view**2), to_gated * view * opened * (1 - opened)
        to_hidden = to_document * attention[:, None] + to_view @ tanh.T + to_opened @ gate.T
        to_input = to_hidden * (1 - hidden**2)
        gradients = (
            x.T @ to_input,
            to_input.sum(axis=0),
            hidden.T @ to_view,
            hidden.T @ to_opened,
            (view * opened).T @ to_energy,
            document.T @ error,
            np.array([error.sum()]),
        )
        updated = []
        for parameter, gradient, (first, second) in zip(parameters, gradients, moments, strict=True):
            gradient = gradient + settings.decay * parameter
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            step = first / (1 - 0.9**turn) / (np.sqrt(second / (1 - 0.999**turn)) + 1e-8)
            updated.append(parameter - settings.rate * step)
        parameters = tuple(updated)
    return AttentionModel(mean, spread, parameters)


def score_quality(docs: DataFrame, model: AttentionModel, carry: list[str] | None = None) -> DataFrame:
    """``quality`` from 0 to 1 of each row, beside the columns ``carry`` of
    ``docs`` (all by default) packed in ``_doc``.  A null, empty or blank text
    is scored as one passage without any words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(model.score(encode_passages(text.as_py()), np.zeros(1, np.int64))[0]) for text in batch["_text"]]
            yield pa.RecordBatch.from_arrays([batch["_doc"], pa.array(scores, pa.float64())], ["_doc", "quality"])

    rows = packed(docs, carry)
    return rows.mapInArrow(run, rows.select("_doc").schema.add("quality", "double"))
