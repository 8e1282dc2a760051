"""Language identification by compression.

A text compresses best with a dictionary in its own language.  Every language
has a raw-content zstandard dictionary cut from labelled documents; a text is
compressed with each, piece by piece, and gets the language of the smallest
result.  Where the runner-up comes close, the answer is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.storage import is_held_out, packed

UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageSettings:
    """``samples`` documents per language give ``sample_chars`` characters each
    to its dictionary.  Texts are compressed in pieces of ``piece_chars``, which
    keeps long texts from serving as their own dictionary.  An answer is
    rejected if the runner-up is larger by less than ``margin`` of the size."""

    samples: int = 200
    sample_chars: int = 500
    piece_chars: int = 1500
    level: int = 6
    margin: float = 0.003


def letters_only(text: str | None) -> str:
    """Lower-case words of a text, with single spaces for all else; empty if it
    has no letter, only digits or signs such as a superscript two."""
    letters = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return letters if any(map(str.isalpha, letters)) else ""


def learn_dictionaries(docs: DataFrame, settings: LanguageSettings = LanguageSettings()) -> dict[str, bytes]:
    """Dictionary content per language, from ``text`` and non-null ``lang``.

    Uses a bounded sample: ``samples`` documents of each language, picked by a
    hash, never held-out ones.  Only documents whose hash is low for the size of
    their language are looked at, so the sample costs the same for any number of
    partitions.
    """
    usable = docs.where(F.col("lang").isNotNull() & ~is_held_out() & (F.length("text") >= 20))
    # One row per language, each of which gets a dictionary here anyway.
    sizes = F.broadcast(usable.groupBy("lang").count())
    draw = F.xxhash64("doc_id", "text")
    pick = Window.partitionBy("lang").orderBy("draw", "text")
    sample = (
        usable.select("lang", draw.alias("draw"), F.substring("text", 1, 4 * settings.sample_chars).alias("text"))
        .join(sizes, "lang")
        .where((F.col("draw") / 2.0**64 + 0.5) * F.col("count") <= 4 * settings.samples)
        .withColumn("place", F.row_number().over(pick))
        .where(F.col("place") <= settings.samples)
        .orderBy("lang", F.desc("place"))
        .toArrow()
    )
    content: dict[str, list[str]] = {}
    for lang, text in zip(sample["lang"].to_pylist(), sample["text"].to_pylist(), strict=True):
        content.setdefault(lang, []).append(letters_only(text)[: settings.sample_chars])
    return {lang: " ".join(texts).encode() for lang, texts in sorted(content.items())}


class LanguageModel:
    """Compares how well each language's dictionary compresses a text."""

    def __init__(self, dictionaries: dict[str, bytes], settings: LanguageSettings):
        self.settings = settings
        self.names = sorted(dictionaries)
        self._compressors = []
        for name in self.names:
            known = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=settings.level)
            self._compressors.append(
                zstandard.ZstdCompressor(dict_data=known, level=settings.level, write_content_size=False)
            )

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1 and whether the margin is too narrow."""
        letters = letters_only(text)
        if not letters or not self.names:
            return UNKNOWN, 0.0, True
        step = self.settings.piece_chars
        pieces = [letters[k : k + step].encode() for k in range(0, len(letters), step)]
        sizes = [sum(len(one.compress(piece)) for piece in pieces) for one in self._compressors]
        order = sorted(range(len(sizes)), key=lambda k: (sizes[k], self.names[k]))
        best = sizes[order[0]]
        gap = (sizes[order[1]] - best) / sizes[order[1]] if len(order) > 1 else 1.0
        return self.names[order[0]], min(1.0, 0.5 + 5 * gap), gap < self.settings.margin


def identify_languages(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    settings: LanguageSettings = LanguageSettings(),
    carry: list[str] | None = None,
) -> DataFrame:
    """``lang_pred``, ``score`` and ``rejected`` for each row, beside the
    columns ``carry`` of ``docs`` (all by default) packed in ``_doc``.

    A text that is null or has no letter is ``und`` with score 0 and rejected;
    equal sizes go to the first language by name and are rejected as well.  With
    no dictionaries (nothing to learn from) every row is ``und``.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(dictionaries, settings)
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch["_text"]]
            columns = list(zip(*found, strict=True)) if found else [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["_doc"],
                    pa.array(columns[0], pa.string()),
                    pa.array(columns[1], pa.float64()),
                    pa.array(columns[2], pa.bool_()),
                ],
                ["_doc", "lang_pred", "score", "rejected"],
            )

    rows = packed(docs, carry)
    schema = rows.select("_doc").schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return rows.mapInArrow(predict, schema)
