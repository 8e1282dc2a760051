"""A hidden Markov language model of whole texts.

Latent states emit classes of words, and within its class a word is drawn by its
smoothed count in the corpus.  A word's class is given by its ending, so states
also say something about words that were never seen.  With a single state this
is the plain smoothed word-frequency model.

Word counts are a table on the cluster and grow with the corpus.  The states'
parameters have a fixed size: each round of Baum-Welch adds up expected counts
over all partitions of the training texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from platewise.llm.storage import Workspace, packed
from platewise.llm.wordhash import U64, word_hashes, word_spans


@dataclass(frozen=True)
class StateSettings:
    """``states`` latent states emit ``2 ** class_bits`` word classes, by the last
    ``ending`` bytes of a word, and the end of a text.  Estimates lean towards
    the whole corpus with the weight of ``prior`` words.  For training, texts are
    cut into pieces of ``piece`` words; scores are always of whole texts.

    Words that make up at least one in ``2 ** shared_bits`` of the corpus are sent
    to all tasks, and there are no more than that; all others are joined."""

    states: int = 16
    class_bits: int = 14
    ending: int = 4
    rounds: int = 5
    prior: float = 500.0
    piece: int = 256
    shared_bits: int = 20

    @property
    def end(self) -> int:
        """Class of the end of a text, after all classes of words."""
        return 2**self.class_bits


@dataclass(frozen=True)
class States:
    """Probabilities of the first state, of moving from state to state, and of
    each class in each state (classes by states)."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


@dataclass(frozen=True)
class StateModel:
    """What was learned from a corpus of ``texts`` texts with ``tokens`` words and
    text ends, ``distinct`` of them different; ``words`` has the count of each
    word, and ``sizes`` the smoothed size of each class."""

    settings: StateSettings
    words: DataFrame
    texts: int
    tokens: int
    distinct: int
    sizes: np.ndarray
    states: States


def read_words(text: str | None, settings: StateSettings) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and classes of the words of a text, with A-Z lower-cased."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts, ends = word_spans(data)
    endings = word_hashes(data, np.maximum(starts, ends - settings.ending), ends)
    return word_hashes(data, starts, ends), (endings >> U64(64 - settings.class_bits)).astype(np.uint16)


class Sequences:
    """Sequences of classes laid out step by step: the first classes of all, then
    all second ones, and so on, with longer sequences first."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[self.order], lengths[self.order]
        steps = np.arange(lengths[0])
        # How many sequences are still running at each step, and where it begins.
        self.running = np.searchsorted(-lengths, -steps, side="left")
        self.offsets = np.cumsum(self.running) - self.running
        self.step = np.repeat(steps, self.running)
        self.row = np.arange(len(self.step)) - self.offsets[self.step]
        self.codes = codes[starts[self.row] + self.step]

    def __iter__(self) -> Iterator[tuple[int, int]]:
        return zip(self.offsets.tolist(), self.running.tolist(), strict=True)


def log_likelihoods(sequences: Sequences, states: States) -> np.ndarray:
    """Natural logarithm of each sequence's exact probability, by the forward
    recursion, scaled at every step so that it can't vanish."""
    count = len(sequences.order)
    before, logs = np.broadcast_to(states.first, (count, len(states.first))), np.zeros(count)
    for at, running in sequences:
        here = (before[:running] @ states.moves if at else before) * states.emits[sequences.codes[at : at + running]]
        scale = here.sum(axis=1)
        logs[:running] += np.log(scale)
        before = here / scale[:, None]
    found = np.empty(count)
    found[sequences.order] = logs
    return found


def expected_counts(sequences: Sequences, states: States) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of first states, of moves, and of classes in states."""
    ahead = states.emits[sequences.codes]
    alphas, betas = np.empty_like(ahead), np.ones_like(ahead)
    before = np.broadcast_to(states.first, (len(sequences.order), len(states.first)))
    for at, running in sequences:
        here = (before[:running] @ states.moves if at else before) * ahead[at : at + running]
        scale = here.sum(axis=1, keepdims=True)
        before = alphas[at : at + running] = here / scale
        ahead[at : at + running] /= scale
    back, after = states.moves.T.copy(), None
    for at, running in reversed(list(sequences)):
        if after is not None:
            betas[at : at + after[1]] = ahead[after[0] : after[0] + after[1]] @ back
        ahead[at : at + running] *= betas[at : at + running]
        after = at, running
    occupied, later = alphas * betas, sequences.step > 0
    previous = sequences.offsets[sequences.step[later] - 1] + sequences.row[later]
    moves = states.moves * (alphas[previous].T @ ahead[later])
    classes = [np.bincount(sequences.codes, state, len(states.emits)) for state in occupied.T]
    return occupied[~later].sum(axis=0), moves, np.stack(classes, axis=1)


def _bundles(sizes: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """Row numbers in bundles of up to ``limit`` in size, similar sizes together."""
    order = np.argsort(-sizes, kind="stable")
    if len(order):
        number = np.cumsum(sizes[order]) // limit
        yield from np.split(order, np.flatnonzero(number[1:] != number[:-1]) + 1)


def count_words(texts: DataFrame, settings: StateSettings = StateSettings()) -> DataFrame:
    """``(word, class, count)`` of every word in the column ``text``; words are
    named by a 64-bit hash."""

    def count(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, classes = (np.concatenate(one) for one in zip(*held, strict=True))
        words, first, counts = np.unique(words, return_index=True, return_counts=True)
        arrays = [pa.array(words.view(np.int64)), pa.array(classes[first].astype(np.int32)), pa.array(counts)]
        return pa.RecordBatch.from_arrays(arrays, ["word", "class", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for text in (text for batch in batches for text in batch["text"]):
            held.append(read_words(text.as_py(), settings))
            size += len(held[-1][0])
            if size > 2_000_000:
                yield count(held)
                held, size = [], 0
        if held:
            yield count(held)

    found = texts.select("text").mapInArrow(run, "word long, class int, count long")
    return found.groupBy("word", "class").agg(F.sum("count").alias("count"))


def _encode(texts: DataFrame, settings: StateSettings) -> DataFrame:
    """Classes of each text's words and its end, as 16-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.append(read_words(text.as_py(), settings)[1], np.uint16(settings.end)).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary())], ["codes"])

    return texts.select("text").mapInArrow(run, "codes binary")


def _pieces(codes: Iterable[bytes], piece: int) -> Iterator[Sequences]:
    """Sequences of up to ``piece`` classes, some hundred thousand classes at a time."""
    held, size = [], 0

    def sequences() -> Sequences:
        lengths = np.concatenate([np.minimum(piece, len(one) - np.arange(0, len(one), piece)) for one in held])
        return Sequences(np.concatenate(held), np.cumsum(lengths) - lengths, lengths)

    for one in codes:
        # A very long text is taken apart here, so it is never expanded at once.
        whole = np.frombuffer(one, np.uint16)
        for start in range(0, len(whole), 1024 * piece):
            held.append(whole[start : start + 1024 * piece])
            size += len(held[-1])
            if size > 1024 * piece:
                yield sequences()
                held, size = [], 0
    if held:
        yield sequences()


def _first_guess(share: np.ndarray, settings: StateSettings) -> States:
    """States that stay as they are nine times in ten and differ by chance."""
    count = settings.states
    noise = np.random.default_rng(0).gamma(0.3, 1, (len(share), count)) * share[:, None]
    emits = 0.5 * noise / noise.sum(axis=0) + 0.5 * share[:, None]
    return States(np.full(count, 1 / count), 0.9 * np.eye(count) + 0.1 / count, emits)


def _improve(encoded: DataFrame, states: States, share: np.ndarray, settings: StateSettings) -> States:
    """One round of Baum-Welch over all encoded texts.

    Each task adds up its own counts; the cluster adds up those of all tasks, in
    as many rows as there are parameters."""
    names = [f"state_{k}" for k in range(settings.states)]
    # Single precision is enough for expected counts and takes half the time.
    single = States(*[part.astype(np.float32) for part in (states.first, states.moves, states.emits)])
    shared = encoded.sparkSession.sparkContext.broadcast(single)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for sequences in _pieces((one.as_py() for batch in batches for one in batch["codes"]), settings.piece):
            first, moves, classes = expected_counts(sequences, shared.value)
            counts = np.concatenate([first[None], moves, classes]).astype(np.float64)
            total = counts if total is None else total + counts
        if total is not None:
            cells = np.flatnonzero(total.any(axis=1))
            columns = [pa.array(column[cells]) for column in total.T]
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), *columns], ["cell", *names])

    schema = "cell int, " + ", ".join(f"{name} double" for name in names)
    summed = encoded.mapInArrow(run, schema).groupBy("cell").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    total = np.zeros((1 + settings.states + len(share), settings.states))
    total[summed["cell"].to_numpy()] = np.stack([summed[name].to_numpy() for name in names], axis=1)
    first, moves, classes = total[0] + 1, total[1 : 1 + settings.states] + 1, total[1 + settings.states :]
    emits = (classes + settings.prior * share[:, None]) / (classes.sum(axis=0) + settings.prior)
    return States(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), emits)


def learn_states(texts: DataFrame, settings: StateSettings = StateSettings()) -> StateModel:
    """Learn from all rows of ``texts``, which needs a column ``text``.  A null text
    counts as empty.  With no rows, every token gets the same probability."""
    work = Workspace(texts.sparkSession, "state-model")
    words = work.save(count_words(texts, settings), "words")
    encoded = work.save(_encode(texts, settings), "encoded")
    found = words.groupBy("class").agg(F.sum("count").alias("count"), F.count("*").alias("words")).toArrow()
    counts, distinct = found["count"].to_numpy(), found["words"].to_numpy()
    # A word that was never seen counts half, like in the plain model, in each class.
    sizes = np.full(settings.end + 1, 0.5)
    sizes[found["class"].to_numpy()] += counts + 0.5 * distinct
    ends = encoded.count()
    sizes[settings.end] += ends
    share = sizes / sizes.sum()
    states = _first_guess(share, settings)
    for _ in range(settings.rounds if ends else 0):
        states = _improve(encoded, states, share, settings)
    return StateModel(settings, words, ends, int(counts.sum()) + ends, int(distinct.sum()) + min(ends, 1), sizes, states)


def score_texts(docs: DataFrame, model: StateModel, carry: list[str] | None = None) -> DataFrame:
    """Log10 probability of every whole text, beside the columns ``carry`` of
    ``docs`` (all by default) packed in ``_doc``.

    ``n_tokens`` counts the words and the end of the text, ``n_known`` those seen
    in training, ``base_score`` is the log10 probability by smoothed word
    frequencies alone, and ``score`` that by the model.  A null or empty text is
    its end only; repeated rows are scored alike."""
    settings, spark = model.settings, docs.sparkSession
    work = Workspace(spark, "text-scores")
    frequent = F.col("count") * F.lit(2**settings.shared_bits) >= model.tokens
    known = model.words.where(frequent).select("word", "count").toArrow()
    hashes, counts = known["word"].to_numpy().view(U64), known["count"].to_numpy()
    order = np.argsort(hashes)
    emits = model.states.emits / model.sizes[:, None]
    states = States(model.states.first, model.states.moves, emits)
    shared = spark.sparkContext.broadcast((states, hashes[order], np.log10(counts[order] + 0.5)))
    ends, known_end = np.log10(model.texts + 0.5), int(model.texts > 0)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        states, hashes, weights = shared.value
        codes, n_tokens, n_known, weight, rare_words, rare_times = [], [], [], [], [], []
        for text in batch["_text"]:
            words, classes = read_words(text.as_py(), settings)
            codes.append(np.append(classes, np.uint16(settings.end)))
            words, times = np.unique(words, return_counts=True)
            place = np.searchsorted(hashes, words)
            place[place == len(hashes)] = 0
            found = hashes[place] == words if len(hashes) else np.zeros(len(words), bool)
            n_tokens.append(len(classes) + 1)
            n_known.append(int(times[found].sum()) + known_end)
            weight.append(float(weights[place[found]] @ times[found]) + ends)
            rare_words.append(words[~found].view(np.int64))
            rare_times.append(times[~found])
        sizes, logs = np.array(n_tokens), np.empty(len(codes))
        for rows in _bundles(sizes, 500_000):
            lengths = sizes[rows]
            logs[rows] = log_likelihoods(Sequences(np.concatenate([codes[k] for k in rows]), np.cumsum(lengths) - lengths, lengths), states)
        ends_at = np.cumsum([0, *map(len, rare_words)]).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(rare_words)), pa.array(np.concatenate(rare_times))], ["word", "times"])
        rare = pa.ListArray.from_arrays(ends_at, pairs)
        arrays = [pa.array(sizes), pa.array(n_known, pa.int64()), pa.array(weight, pa.float64()), pa.array(logs / np.log(10)), rare]
        return pa.RecordBatch.from_arrays([batch["_doc"], batch["_row"], *arrays], ["_doc", "_row", "n_tokens", "n_known", "weight", "state_score", "rare"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4_000):
                yield score(batch.slice(start, 4_000))

    rows = packed(docs, carry).withColumn("_row", F.monotonically_increasing_id())
    schema = rows.select("_doc", "_row").schema.add("n_tokens", "long").add("n_known", "long").add("weight", "double")
    schema = schema.add("state_score", "double").add("rare", ArrayType(StructType().add("word", "long").add("times", "long")))
    scored = work.save(rows.mapInArrow(run, schema), "scored")

    # Words that too many tasks would need to know are looked up in the table.
    times, count = F.col("one.times"), F.coalesce("count", F.lit(0))
    rare = (
        scored.select("_row", F.explode("rare").alias("one"))
        .withColumn("word", F.col("one.word"))
        .join(model.words.where(~frequent).select("word", "count"), "word", "left")
        .groupBy("_row")
        .agg(F.sum(times * F.log10(count + 0.5)).alias("rare_weight"), F.sum(F.when(count > 0, times).otherwise(0)).alias("rare_known"))
    )
    weight = F.col("weight") + F.coalesce("rare_weight", F.lit(0.0))
    each = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return scored.drop("rare").join(rare, "_row", "left").select(
        "_doc",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (weight - F.col("n_tokens") * each).alias("base_score"),
        (weight + F.col("state_score")).alias("score"),
    )
