"""Passages that documents share, found by chaining matches of short word runs.

Seeds are runs of six words, picked by the smallest hash among any 16 neighbouring runs, so equal
passages pick equal seeds. Every seed is joined with its first occurrence (smallest document and
place). Where the words around that one differ, the seed is also joined with the first occurrences of
the longer runs around it, so a document that holds a fragment does not hide one that holds the whole
passage. The number of matches stays in proportion to the seeds however often a passage is repeated.
The matches of two documents are chained in order, at a cost per word that either side
skips; a Fenwick tree finds the best earlier match. A chain is aligned by extending its seeds word
by word, forwards and backwards, across the words that lie between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sheetfold.llm.components import runs, saved
from sheetfold.llm.word_hashes import mix, runs_of_words, text_slices

K = 6
SPREAD = 16  # of so many neighbouring runs one at least is a seed
SKIP_COST = 0.15
MIN_WORDS = 50
MIN_MATCHED = 0.7
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _seed_places(hashes: np.ndarray) -> np.ndarray:
    if len(hashes) <= SPREAD:
        return np.array([hashes.argmin()])
    windows = np.lib.stride_tricks.sliding_window_view(hashes, SPREAD)
    return np.unique(windows.argmin(1) + np.arange(len(windows)))


def _keys(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys by which the seeds of one text are matched, and the seed that each key belongs to.

    Every seed is a key. The second and later occurrences of a seed also have a key with their number,
    so texts that repeat themselves match place by place, not only with the first repetition.
    """
    order = np.argsort(seeds, kind="stable")
    ordered = seeds[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    at = np.arange(len(seeds))
    if new.all():
        return seeds, at
    numbers = np.empty(len(seeds), np.uint64)
    numbers[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    again = np.flatnonzero(numbers)
    return np.concatenate([seeds, mix(seeds[again] + numbers[again])]), np.concatenate([at, again])


def _contexts(hashes: np.ndarray) -> np.ndarray:
    """Four bits of each of the 16 words from every place on, with noise after the last word."""
    noise = mix(np.arange(2 * SPREAD, dtype=np.uint64) + (hashes[-1] if len(hashes) else np.uint64(0)))
    words = np.concatenate([noise[:SPREAD], hashes, noise[SPREAD:]]) >> np.uint64(60)
    for step in (1, 2, 4, 8):
        words[:-step] |= words[step:] << np.uint64(4 * step)
    return words


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, hashes, starts in text_slices(batch.column(1)):
            all_runs, contexts = runs_of_words(hashes, K), _contexts(hashes)
            rows, places, keys = [], [], []
            for row, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True), first):
                if b - a >= K:
                    found = _seed_places(all_runs[a : b - K + 1]) + a
                    key, seed = _keys(all_runs[found])
                    places.append(found[seed])
                    keys.append(key)
                    rows.append(np.full(len(key), row))
            if not rows:
                continue
            row, place = np.concatenate(rows), np.concatenate(places)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(keys).view(np.int64)),
                    batch.column(0).take(pa.array(row)),
                    pa.array((place - starts[row - first]).astype(np.int32)),
                    pa.array(contexts[place].view(np.int64)),  # the noise in front shifts by 16 words
                    pa.array(contexts[place + SPREAD + K].view(np.int64)),
                ],
                ["seed", "doc", "at", "before", "after"],
            )


def _equal_words(a: np.ndarray, b: np.ndarray, last: bool) -> np.ndarray:
    """How many of 16 words agree without a break, from the first or from the last one."""
    differ = np.stack([((a ^ b) >> np.uint64(4 * i)) & np.uint64(15) for i in range(SPREAD)], 1) != 0
    if last:
        differ = differ[:, ::-1]
    return np.where(differ.any(1), differ.argmax(1), SPREAD)


def best_chains(x: np.ndarray, y: np.ndarray) -> list[list[int]]:
    """Disjoint chains of matches, best first; places grow on both sides within a chain.

    ``x`` is sorted, and equal places are sorted by falling ``y``.
    """
    n = len(x)
    rank = np.unique(y, return_inverse=True)[1].tolist()
    tree: list[tuple[float, int]] = [(-1.0, -1)] * (max(rank) + 2)  # best value and match up to a rank of y
    score, before = [0.0] * n, [-1] * n
    for i, (a, b, r) in enumerate(zip(x.tolist(), y.tolist(), rank, strict=True)):
        best, k = (-1.0, -1), r
        while k > 0:
            best = max(best, tree[k])
            k &= k - 1
        reach = SKIP_COST * (a + b)
        gained = best[0] - reach
        score[i] = K + max(0.0, gained)
        before[i] = best[1] if gained > 0 else -1
        k, value = r + 1, (score[i] + reach, i)
        while k < len(tree):
            if value > tree[k]:
                tree[k] = value
            k += k & -k
    used = [False] * n
    chains = []
    for i in sorted(range(n), key=score.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _align(x, y, back, ahead, chain: list[int]) -> tuple[int, int, int, int, int]:
    """Start and end on both sides, and the words that agree, of one chain."""
    first, last = chain[0], chain[-1]
    reach = min(back[first], x[first], y[first])
    matched = reach + K + ahead[last]
    for a, b in zip(chain, chain[1:], strict=False):
        step = min(x[b] - x[a], y[b] - y[a])
        matched += min(step, K) + min(max(step - K, 0), ahead[a] + back[b])
    return x[first] - reach, x[last] + K + ahead[last], y[first] - reach, y[last] + K + ahead[last], matched


def _not_within_others(passages: list[tuple]) -> list[tuple]:
    """The passages (doc, start, end, source, ...) of one document that no other one covers."""
    kept, reach = [], 0
    for passage in sorted(passages, key=lambda p: (p[1], -p[2], p[3:])):
        if passage[2] > reach:
            kept.append(passage)
            reach = passage[2]
    return kept


def _passages(min_words: int):
    names = ["doc_id", "start", "end", "source_doc_id", "source_start", "source_end", "matched_words"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for table in runs(batches):
            doc = table.column("doc")[0].as_py()
            x, y, source = (table.column(c).to_numpy() for c in ("at", "source_at", "source"))
            sides = [table.column(c).to_numpy().view(np.uint64) for c in ("before", "source_before", "after", "source_after")]
            back, ahead = _equal_words(*sides[:2], last=True), _equal_words(*sides[2:], last=False)
            order = np.lexsort((-y, x, source))
            same = (np.diff(x[order]) == 0) & (np.diff(y[order]) == 0) & (np.diff(source[order]) == 0)
            order = order[np.append(True, ~same)]  # several keys can lead to one match
            x, y, source, back, ahead = x[order], y[order], source[order], back[order], ahead[order]
            bounds = [0, *(np.flatnonzero(source[1:] != source[:-1]) + 1).tolist(), len(x)]
            passages = []
            for a, b in zip(bounds, bounds[1:], strict=False):
                if x[b - 1] - x[a] + K + 2 * SPREAD < min_words:
                    continue
                part = [v[a:b].tolist() for v in (x, y, back, ahead)]
                for found in best_chains(x[a:b], y[a:b]):
                    start, end, source_start, source_end, matched = _align(*part, found)
                    if end - start >= min_words and matched >= MIN_MATCHED * (end - start):
                        passages.append((doc, start, end, int(source[a]), source_start, source_end, matched))
            rows += _not_within_others(passages)
            if len(rows) > 10_000:
                yield _batch(rows, names, types)
                rows = []
        yield _batch(rows, names, types)

    return chain


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _with_first(keys: DataFrame) -> DataFrame:
    """Every place of a key but the first, with the ``first`` and the number ``n`` of places."""
    firsts = keys.groupBy("seed").agg(F.min(F.struct("doc", "at", "before", "after")).alias("first"), F.count("*").alias("n"))
    return keys.join(firsts.filter("n > 1"), "seed").filter("doc != first.doc or at != first.at")


def _longer_runs(found: DataFrame) -> DataFrame:
    """Keys of the runs of 22 and 38 words around seeds, where the seed's first occurrence does not hold them."""
    before, after = F.col("before") != F.col("first.before"), F.col("after") != F.col("first.after")
    keys = F.array(
        F.when(before, F.xxhash64(F.lit(0), "seed", "before")),
        F.when(after, F.xxhash64(F.lit(1), "seed", "after")),
        F.when(before | after, F.xxhash64(F.lit(2), "seed", "before", "after")),
    )
    return found.filter("n > 2").select(F.explode(F.array_compact(keys)).alias("seed"), "doc", "at", "before", "after")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage of a document that an earlier one (by doc_id) holds too, exactly or nearly.

    ``start`` and ``end`` count the words of the text from 0, the end excluded. Null, empty and short
    texts have no passages; rows that repeat a doc_id are one document. Only doc_id and text are read.
    """
    seeds = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _seeds, "seed long, doc long, at int, before long, after long"
    )
    found = saved(_with_first(seeds))
    matches = found.drop("n").unionByName(_with_first(_longer_runs(found)).drop("n")).filter("doc != first.doc").select(
        "doc", "at", "before", "after",
        *(F.col(f"first.{c}").alias(f"source{s}") for c, s in (("doc", ""), ("at", "_at"), ("before", "_before"), ("after", "_after"))),
    )
    return matches.repartition("doc").sortWithinPartitions("doc").mapInArrow(
        _passages(min_words),
        "doc_id long, start int, end int, source_doc_id long, source_start int, source_end int, matched_words int",
    )


@F.pandas_udf(StringType())
def _without(texts: pd.Series, passages: pd.Series) -> pd.Series:
    """Texts without the words of their passages."""
    return pd.Series([t if p is None else _cut(t, [(x["start"], x["end"]) for x in p]) for t, p in zip(texts, passages, strict=True)])


def _cut(text: str, passages: list[tuple[int, int]]) -> str:
    begins = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(passages):
        start, end = max(start, at), min(end, len(begins) - 1)
        if end > start:
            kept.append(text[(begins[at] if at else 0) : begins[start]])
            at = end
    return "".join(kept) + text[(begins[at] if at else 0) :]


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with each shared passage left only where it stands first; ``n_chars`` is counted anew."""
    found = repeated_passages(docs, min_words).groupBy(F.col("doc_id").alias("_id"))
    passages = found.agg(F.collect_list(F.struct("start", "end")).alias("_passages"))
    joined = docs.join(passages, docs["doc_id"] == passages["_id"], "left")
    text = _without("text", "_passages")
    return joined.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
