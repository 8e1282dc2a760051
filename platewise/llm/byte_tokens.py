"""Byte-level BPE encoding and decoding by tree reduction.

A long text is encoded in halves, recursively.  Where two encoded neighbours
meet, only a window around the seam is encoded again; it grows until each of its
ends lies between a visible character and white space, or between a letter and a
punctuation mark.  No token crosses such a place, and no pattern of the tokenizer
looks across it, so all tokens outside the window are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from platewise.llm.storage import packed

#: The pattern that splits text before byte pairs are merged, as published with
#: the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longest text that is encoded in one piece, and most ids decoded in one.
LEAF_CHARS = 4096
LEAF_IDS = 4096

#: White space after a visible character, and a full stop, comma or the like after
#: a letter: tokens never cross the place between.
_BREAK = re.compile(r"(?<=\S)[ \n]|(?<=[a-zA-Zぁ-ゖァ-ヺ一-龥가-힣])[.,:;!?()、。，：；！？（）]")

#: Runs of white space that are too long for the pattern, which would look ahead
#: from each of their characters.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class TreeTokenizer:
    """Encodes and decodes with the ranks of one ``.tiktoken`` file's content."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS, leaf_ids: int = LEAF_IDS):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens={},
        )
        self.leaf_chars = leaf_chars
        self.leaf_ids = leaf_ids

    def _leaf(self, text: str) -> np.ndarray:
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The pattern leaves the last character of a run to what follows it.
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[start : run.start()])
            ids += self.encoding._encode_single_piece(text[run.start() : end])
            start = end
        return np.array(ids + self.encoding.encode_ordinary(text[start:]), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        return self._join(text, start, middle, end, left, right)

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = 32
        while True:
            low, high = max(start, middle - reach), min(end, middle + reach)
            before = [found.start() for found in _BREAK.finditer(text, low, middle)]
            after = _BREAK.search(text, middle, high)
            if (before or low == start) and (after or high == end):
                break
            reach *= 2
        first = before[-1] if before else start
        last = after.start() if after else end
        keep = len(left) - len(self._leaf(text[first:middle]))
        skip = len(self._leaf(text[middle:last]))
        return np.concatenate([left[:keep], self._leaf(text[first:last]), right[skip:]])

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the ids: each half is decoded, and halves are joined."""
        if len(ids) <= self.leaf_ids:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(folder: str, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """Content of a rank file, read where the job is started."""
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def verified_ids(tokenizer: TreeTokenizer, text: str) -> np.ndarray:
    """Token ids of ``text``; an error if they do not decode to it."""
    ids = tokenizer.encode(text)
    if tokenizer.decode(ids) != text.encode():
        raise ValueError(f"token ids do not give back the text that starts with {text[:40]!r}")
    return ids


def encode_texts(docs: DataFrame, ranks: bytes, carry: list[str] | None = None, verify: bool = False) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all by default) packed in ``_doc``,
    ``n_tokens``, and ``token_ids`` as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens.  With ``verify``, the ids are decoded by
    the same worker, and the job fails if that gives another text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TreeTokenizer(shared.value)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch["_text"])
            ids = [verified_ids(tokenizer, text) if verify else tokenizer.encode(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["_doc"],
                    pa.array([len(one) for one in ids], pa.int64()),
                    pa.array([one.astype("<u4").tobytes() for one in ids], pa.binary()),
                ],
                ["_doc", "n_tokens", "token_ids"],
            )

    rows = packed(docs, carry)
    return rows.mapInArrow(encode, rows.select("_doc").schema.add("n_tokens", "long").add("token_ids", "binary"))


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with the UTF-8 bytes of its ``token_ids`` as ``decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TreeTokenizer(shared.value)
        for batch in batches:
            texts = [tokenizer.decode(np.frombuffer(one.as_py() or b"", "<u4")) for one in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"]
            )

    return encoded.mapInArrow(decode, encoded.select("*").schema.add("decoded", "binary"))
