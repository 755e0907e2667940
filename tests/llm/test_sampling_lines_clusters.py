"""Target sampling, common lines and clusters against plain Python on small rows. All texts are made up."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetfold.llm.centroid_clusters import Centroids, cluster
from sheetfold.llm.common_lines import kept_text, with_kept_lines
from sheetfold.llm.span_checksums import checksums
from sheetfold.llm.target_sampling import draw_like

DOCS = "doc_id long, text string, lang string, n_lines string, line string, weight string, part string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [
    None, "", "\n", "\n\n a", "Ä b\nä b", "\tMenu \r\nmenu\x0b\nMENU", "x" * 700 + " y", "menu", "日本語 の長い文 " * 40,
    "one\n" * 3000, " \x1c menu", "0:9 a`z{A[Z@", "\x7fword\x7f", "🙂🙂\n🙂", "a b c a b", "I\nİ\ni", "menu\nx\nmenu\ny\nmenu",
]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, *"abcde") for i, t in enumerate(texts)], DOCS)


def test_checksums_of_overlapping_spans():
    random = np.random.default_rng(5)
    data = random.integers(0, 256, 60_000).astype(np.uint8)
    lengths = np.concatenate([np.arange(1, 300), random.integers(1, 30_000, 40), [64, 128, 4096, 8192]])
    starts = random.integers(0, 30_000, len(lengths))
    found = checksums(data, starts, starts + lengths)
    assert found.tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths, strict=True)]
    assert len(checksums(data, starts[:0], starts[:0])) == 0


def drawn_plainly(texts, target, percent, longest, buckets, min_words, seed):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    def features(text):
        w = words(text)
        runs = [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
        return [zlib.crc32(run.encode()) % buckets for run in runs]

    s, t = (Counter(b for x in all_texts for b in features(x)) for all_texts in (texts, target))
    n_s, n_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in range(buckets)]
    rows = []
    for i, text in enumerate(texts):
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features(text))
        rows.append([i, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = sorted((r for r in rows if len(words(texts[r[0]])) >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_plain_python(spark, longest):
    texts = ODD + [f"Report {i} on loans to farms, {'grain' if i % 3 else 'ships'} and {i % 7}" for i in range(60)]
    target = ["loans to GRAIN farms", None, "grain and farms", ""]
    given = {"percent": 35, "longest": longest, "buckets": 50, "min_words": 2, "seed": 9}
    found = draw_like(documents(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), **given)
    assert sorted(tuple(r) for r in found.collect()) == drawn_plainly(texts, target, **given)


def test_draw_from_odd_tables(spark):
    nothing = documents(spark, [])
    assert draw_like(nothing, nothing).count() == 0
    rows = [(None, "a b c"), (None, None), (4, "a b c"), (4, "a b c")]
    found = draw_like(spark.createDataFrame(rows, "doc_id long, text string"), nothing, percent=100, min_words=3).collect()
    assert sorted(r["rank"] for r in found if r["n_features"]) == [1, 2, 3]


def lines_plainly(texts, min_docs, min_chars):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < max(min_chars, 1) or len(holders[key(x)]) < min_docs]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize(("min_docs", "min_chars"), [(1, 1), (2, 1), (3, 2), (4, 5)])
def test_common_lines_match_plain_python(spark, min_docs, min_chars):
    found = with_kept_lines(documents(spark, ODD), min_docs, min_chars)
    found = found.select("doc_id", "n_lines", "n_dropped", kept_text(F.col("text"), F.col("keep")))
    assert sorted(tuple(r) for r in found.collect()) == lines_plainly(ODD, min_docs, min_chars)


def test_a_line_over_many_partitions_is_counted_once_per_document(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small partitions apart
    try:
        texts = [f"Footer\nbody {i}\nfooter" for i in range(400)] + ["seldom\n" * 50, "seldom"]
        found = with_kept_lines(documents(spark, texts), min_docs=400).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert all(r["keep"] == [(1, 1)] and r["n_dropped"] == 2 for r in found if r["doc_id"] < 400)
    assert all(r["n_dropped"] == 0 for r in found if r["doc_id"] >= 400)


def test_common_lines_of_repeated_and_missing_ids(spark):
    rows = [(1, "x\na"), (1, "x\na"), (1, "b\nx"), (None, "x"), (None, None)]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    kept = with_kept_lines(given, min_docs=3).select("doc_id", kept_text(F.col("text"), F.col("keep")).alias("t"))
    assert sorted(map(tuple, kept.collect()), key=repr) == [(1, "a"), (1, "a"), (1, "b"), (None, ""), (None, "")]
    assert with_kept_lines(given, min_docs=4).agg(F.sum("n_dropped")).first()[0] == 0
    assert with_kept_lines(given.limit(0)).count() == 0


def clustered_plainly(rows, k, rounds, seed):
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    places = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p, strict=True)), c) for c, p in enumerate(places))

    for _ in range(rounds):
        groups = defaultdict(list)
        for v in kept.values():
            groups[nearest(v)[1]].append(v)
        places = [[sum(x) // len(groups[c]) for x in zip(*groups[c], strict=True)] if groups[c] else p for c, p in enumerate(places)]
    final = {i: nearest(v) for i, v in kept.items()}
    inertia = Counter()
    for distance, c in final.values():
        inertia[c] += distance
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in places]
    return [(i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, (d, c) in sorted(final.items())]


@pytest.mark.parametrize(("k", "rounds"), [(1, 2), (2, 0), (9, 6), (500, 2)])
def test_clusters_match_plain_python(spark, k, rounds):
    random = np.random.default_rng(k)
    rows = [(i, (random.integers(-3, 4, 4) / 64).tolist()) for i in range(150)]  # coarse, for ties and copies
    rows += [(i + 150, (random.normal(size=4) * 5).tolist()) for i in range(150)]
    rows += [(400, None), (401, []), (402, [1.0, None, 0.0, 0.0]), (403, [math.nan, 0.0, 0.0, 0.0]), (404, [0.0] * 3), (405, [-math.inf] * 4)]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("near", F.lit("x"))
    found = cluster(given, k=k, rounds=rounds, dims=4, seed=3)
    assert sorted(map(tuple, found.collect())) == clustered_plainly(rows, k, rounds, seed=3)
    assert cluster(given.filter("vec_id = 400"), dims=4).count() == 0


def test_settled_vectors_are_not_searched_again():
    random = np.random.default_rng(0)
    places = random.integers(-1000, 1000, (40, 8))
    x = places[random.integers(0, 40, 500)] + random.integers(-5, 6, (500, 8))
    near, second = np.zeros(500, np.int32), np.ones(500, np.int32)
    upper, lower = np.full(500, np.inf), np.zeros(500)
    Centroids(places).assign(x, near, second, upper, lower)
    moved = Centroids(places + 1, places)
    moved._search = None  # calling it would fail
    moved.assign(x, near, second, upper, lower)
    assert (near == np.argmin(((x[:, None] - places - 1) ** 2).sum(2), 1)).all()
