"""Byte-level BPE token ids of whole texts, and back.

``merge_replay`` encodes all new words of a block of documents together: an index from mergeable
token pair to its places in the words is worked off in rank order, and a merge touches only the two
neighbours of its place. Words seen before come from a bounded cache.

The vocabulary is read once where the job starts and sent to the tasks; it has a fixed size.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The published split pattern of byte-level BPE vocabularies, with white space as Unicode defines it.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_TWO_SPACES = re.compile(r"\s\s")
_BYTES = [bytes([b]) for b in range(256)]
_BLOCK_CHARS = 1 << 20
_CACHED_WORDS, _CACHED_PARTS = 1_500_000, 600_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def _byte_pairs(ranks: dict[bytes, int]) -> np.ndarray:
    """Rank of every pair of bytes, by 256 times the first plus the second; -1 where none merges them."""
    return np.array([ranks.get(a + b, -1) for a in _BYTES for b in _BYTES])


def _first_places(data: bytes, ends: np.ndarray, pairs: np.ndarray) -> dict[int, list[int]]:
    """Places of the mergeable byte pairs, by rank; no pair reaches over the end of a word."""
    codes = np.frombuffer(data, np.uint8).astype(np.int64)
    found = np.append(pairs[codes[:-1] * 256 + codes[1:]], -1)
    found[ends - 1] = -1
    places = np.flatnonzero(found >= 0)
    places = places[np.argsort(found[places], kind="stable")]
    kinds, starts = np.unique(found[places], return_index=True)
    return dict(zip(kinds.tolist(), (x.tolist() for x in np.split(places, starts[1:])), strict=False))


def merge_replay(words: list[bytes], ranks: dict[bytes, int], tokens: list[bytes], pairs: np.ndarray) -> list[list[int]]:
    """Token ids of every word, by replaying the merges over all words at once in rank order.

    ``tokens`` lists the bytes of each rank and ``pairs`` the ranks of byte pairs. Words are not empty.
    """
    if not words:
        return []
    data = b"".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    symbols: list[bytes | None] = list(map(_BYTES.__getitem__, data))
    following, previous = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
    following[ends - 1], previous[0], previous[ends[:-1]] = -1, -1, -1
    following, previous = following.tolist(), previous.tolist()
    index = _first_places(data, ends, pairs)
    queue = sorted(index)
    rank_of, push = ranks.get, heapq.heappush
    while queue:
        rank = heapq.heappop(queue)
        places, merged = index.pop(rank), tokens[rank]
        places.sort()
        for done, left in enumerate(places, 1):
            right = following[left]
            first = symbols[left]
            if right < 0 or first is None or first + symbols[right] != merged:
                continue  # an earlier merge has taken one of the two
            symbols[left], symbols[right] = merged, None
            after = following[left] = following[right]
            before = previous[left]
            lowest = rank
            if after >= 0:
                previous[after] = left
                if (new := rank_of(merged + symbols[after])) is not None:
                    if new in index:
                        index[new].append(left)
                    else:
                        index[new] = [left]
                        push(queue, new)
                    lowest = min(lowest, new)
            if before >= 0 and (new := rank_of(symbols[before] + merged)) is not None:
                if new in index:
                    index[new].append(before)
                else:
                    index[new] = [before]
                    push(queue, new)
                lowest = min(lowest, new)
            if lowest < rank and done < len(places):  # a better merge comes first
                if rank not in index:
                    push(queue, rank)
                index.setdefault(rank, []).extend(places[done:])
                break
    ids = [ranks[x] for x in symbols if x is not None]
    counts = np.add.reduceat(np.fromiter((x is not None for x in symbols), np.int64, len(symbols)), ends - [len(w) for w in words])
    stops = np.cumsum(counts).tolist()
    return [ids[a:b] for a, b in zip([0, *stops], stops, strict=False)]


class TextEncoder:
    """Encodes texts as packed little-endian 32-bit ids, asking ``encode`` only for words not seen lately.

    A word is a match of the split pattern. Where no two white-space characters meet, each space
    begins a new word, so the parts between spaces are remembered too, whole and without splitting.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}  # by the part without its leading space

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        rest = iter(texts)
        while block := list(_block(rest)):
            if len(self.words) > _CACHED_WORDS:
                self.words.clear()
            if len(self.parts) > _CACHED_PARTS:
                self.parts.clear()
            tails = [[t] if _TWO_SPACES.search(t) else t.split(" ") for t in block]
            heads = [SPLIT.findall(tail.pop(0)) for tail in tails]
            parts = list(set().union(*tails).difference(self.parts))
            matches = [SPLIT.findall(" " + part) for part in parts]
            new = list(set(chain.from_iterable(chain(heads, matches))).difference(self.words))
            self.words.update(zip(new, (array("I", ids).tobytes() for ids in self.encode(new)), strict=True))
            word, part = self.words.__getitem__, self.parts.__getitem__
            self.parts.update(zip(parts, (b"".join(map(word, m)) for m in matches), strict=True))
            for head, tail in zip(heads, tails, strict=True):
                yield b"".join(chain(map(word, head), map(part, tail)))


def _block(texts: Iterator[str]) -> Iterator[str]:
    """The next texts, of about a million characters together."""
    n = 0
    for text in texts:
        yield text
        n += len(text)
        if n >= _BLOCK_CHARS:
            return


@lru_cache(maxsize=2)
def _replay_encoder(lines: bytes) -> tuple[TextEncoder, list[bytes]]:
    ranks = read_ranks(lines)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    pairs = _byte_pairs(ranks)
    return TextEncoder(lambda words: merge_replay([w.encode() for w in words], ranks, tokens, pairs)), tokens


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encodes every text with the rank file ``vocabulary`` and decodes the ids again.

    Returns doc_id, n_tokens, ``ids_sha256`` of the packed ids and ``decoded_sha256`` of the bytes
    that the ids stand for. A null text counts as empty.
    """
    with open(vocabulary, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = _replay_encoder(lines.value)
        for batch in batches:
            counts, ids_hash, text_hash = [], [], []
            for packed in encoder(batch.column(1).to_pylist()):
                ids = np.frombuffer(packed, "<u4").tolist()
                counts.append(len(ids))
                ids_hash.append(hashlib.sha256(packed).hexdigest())
                text_hash.append(hashlib.sha256(b"".join(map(tokens.__getitem__, ids))).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
