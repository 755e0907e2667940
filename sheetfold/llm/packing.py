"""Packs tokenised documents into training sequences of a fixed length.

A document is its token ids and an end token. Longer ones are cut into full sequences, the first
piece taking what is left over. Shorter pieces share sequences by the sum-of-squares rule: a piece
goes to the open sequence for which the squared counts of open sequences per residual gap add up
to the least, which keeps a stock of all gaps so that later pieces close sequences exactly. Long
pieces come first, and a new sequence is opened only when a piece fits into none.

Pieces are dealt at random to groups of a few thousand, packed side by side. A group leaves a
handful of sequences with a gap, so all groups together need about 0.2 % more than the least possible.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetfold.llm.token_ids import SPLIT

GROUP = 4_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _letters() -> dict[str, int]:
    """The byte that each printable letter of a byte-level vocabulary stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """Encodes by the ids of a byte-level BPE vocabulary, in which an earlier merge has a smaller id."""
    letters = _letters()
    tokens = Tokenizer.from_str(vocabulary).get_vocab(with_added_tokens=False)
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in tokens.items() if letters.keys() >= set(token)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length and CRC-32 of the packed ids."""
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(content.value).encode_ordinary
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packed = array("I", encode(text.as_py()))
                packed.append(end_id)
                n = len(packed)
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(packed[a:b])))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length, placed in the given order."""
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)  # open bins by level; empty and full bins are not counted
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i, length in enumerate(lengths.tolist()):
        fits = counts[: capacity + 1 - length]
        # Half the change of the sum of squares when a bin of each level takes this length.
        change = np.where(fits > 0, counts[length:] - fits + 1.0, np.inf)
        change[-1] -= 0.5  # a bin that becomes full leaves the count
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # of equals, the fullest
        if fits[level]:
            at = open_bins[level].pop()
            counts[level] -= 1
        else:
            at, level, made = made, 0, made + 1
        bins[i], offsets[i] = at, level
        if level + length < capacity:
            open_bins[level + length].append(at)
            counts[level + length] += 1
    return bins, offsets


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece, with its ``sequence_id`` and ``offset`` there.

    Null texts count as empty and are packed as a lone end token. Copies are packed like any other
    row. An empty table gives no rows; columns other than doc_id and text are not read.
    """
    groups = max(1, docs.count() // GROUP)

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = sum_of_squares(pieces["length"].to_numpy(), capacity)
        pieces["sequence_id"], pieces["offset"] = pieces.pop("group") * (1 << 32) + bins, offsets
        return pieces

    pieces = token_pieces(docs, vocabulary, capacity, end_id)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")
