"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

A lexical transducer turns each word into one letter: insult (by weight), threat, target, negation,
reported speech, end of a clause or of a sentence, or other. A second transducer carries reported
speech on to the end of its sentence, over commas and colons, while a negation ends with its clause.
Patterns over these letters then compose the clause grammar: an insult counts more next to a target, a
threat only with a target, and both count little when they are negated or reported. A text is scored
by its matched clauses.

The insult lexicon and the weights of the clause kinds are learned from labelled documents. Insults
are word beginnings, so inflected and compound forms are found too. At most ``MAX_SAMPLE`` labelled
documents are used, those with the smallest hash of the doc_id; everything else covers all rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.components import saved

MAX_SAMPLE = 20_000
MAX_STEMS = 5_000
MIN_TOXIC = 5  # toxic documents that a word beginning must stand in
_LENGTHS = (4, 5, 6, 8)
_WORD = re.compile(r"[^\W\d_]+")
_JOINED = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")  # with apostrophes inside
_MARKS = re.compile(r"([.!?;:,\n|]+)")
_SENTENCE_END = re.compile(r"[.!?\n|]")

# Function words of the grammar, in English, German, French and Spanish.
THREATS = re.compile(  # verbs in their common forms
    "(?:kill|hurt|destroy|beat|shoot|stabb?)(?:s|ed|en|ing)?"
    "|(?:töt|schl[aä]g|zerstör|umbring)(?:e|st|t|et|en)"
    "|(?:tue|frappe|détrui)(?:r|s|t|z|re|ra|rai)?"
    "|(?:mat|golpe)(?:ar|o|a|an|aré|ará)|destru(?:ir|yo|ye|yen|iré|irá)"
)
TARGETS = {
    "you", "your", "he", "she", "they", "them", "these", "du", "dich", "dein", "ihr", "euch", "tu", "toi",
    "te", "vous", "ils", "elles", "tú", "ti", "usted", "ustedes", "ellos", "ellas",
}
NEGATIONS = {
    "not", "no", "never", "nobody", "cannot", "nicht", "kein", "keine", "nie",
    "pas", "jamais", "aucun", "nunca", "jamás", "ningún",
}
REPORTS = {
    "said", "says", "wrote", "called", "quoted", "claimed", "sagte", "schrieb", "nannte", "dit", "écrit",
    "appelé", "dijo", "escribió", "llamó",
}

# Clause kinds over the letters I strong insult, i weak insult, K threat, T target, N negation, R report.
_KINDS = [
    re.compile(pattern)
    for pattern in (
        r"^(?=.*[NR]).*[IK]",  # negated or reported
        r"^(?!.*[NR])(?=.*T).*I",  # an insult with its target
        r"^(?!.*[NRT]).*I",  # an insult alone
        r"^(?!.*[NR])(?=.*T).*K",  # a threat with its target
        r"^(?!.*[IKNR]).*i",  # weak insults only
    )
]


def beginnings(word: str) -> set[str]:
    """The word and its beginnings; whole words are marked, so that a short one stands for itself alone."""
    return {word + "$"} | {word[:n] for n in _LENGTHS if len(word) >= n}


class ClauseGrammar:
    """Letters of words, and counts of matched clauses in a text."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.known: dict[str, str] = {}

    def letters(self, part: str) -> str:
        """Letters of the words in a part between spaces, ``/`` after a clause and ``.`` after a sentence."""
        out = []
        for piece in _MARKS.split(part.lower().replace("’", "'")):
            if piece and _MARKS.fullmatch(piece):
                out.append("." if _SENTENCE_END.search(piece) else "/")
            for joined in _JOINED.findall(piece):
                out += "N" if joined.endswith("n't") else map(self.letter, joined.split("'"))
        return "".join(out)

    def letter(self, word: str) -> str:
        weight = max((self.stems.get(b, 0.0) for b in beginnings(word)), default=0.0)
        if weight > 0:
            return "I" if weight >= 3 else "i"
        if THREATS.fullmatch(word):
            return "K"
        return next((k for k, words in (("T", TARGETS), ("N", NEGATIONS), ("R", REPORTS)) if word in words), "")

    @staticmethod
    def clauses(letters: str) -> list[str]:
        """The clauses with any letters; those that follow reported speech in its sentence begin with its letter."""
        found = []
        for sentence in letters.split("."):
            reported = ""
            for clause in filter(None, sentence.split("/")):
                found.append(reported + clause)
                reported = "R" if "R" in found[-1] else ""
        return found

    def features(self, text: str) -> list[float]:
        """Clauses of each kind, on a logarithmic scale, and the share of matched clauses."""
        if len(self.known) > 500_000:
            self.known.clear()
        parts = text.split(" ")
        for part in set(parts).difference(self.known):
            self.known[part] = self.letters(part)
        letters = "".join(map(self.known.__getitem__, parts))
        if not ("I" in letters or "K" in letters or "i" in letters):
            return [0.0] * (len(_KINDS) + 1)
        clauses = self.clauses(letters)
        counts = [sum(1 for c in clauses if kind.search(c)) for kind in _KINDS]
        return [*np.log1p(counts).tolist(), sum(counts[1:4]) / (letters.count("/") + letters.count(".") + 1)]


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = set(_WORD.findall(text.lower()))
            counts[toxic].update(set().union(*map(beginnings, words)))
        stems = list(counts[1].keys() | counts[0].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), pa.array([counts[0][s] for s in stems], pa.int64()), pa.array([counts[1][s] for s in stems], pa.int64())],
            ["stem", "clean", "toxic"],
        )


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Word beginnings typical of toxic texts, with the logarithm of how much likelier they are there."""
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return {}
    counts = sample.select("text", "toxic").mapInArrow(_stem_counts, "stem string, clean long, toxic long")
    weight = F.log((F.col("toxic") / n[1] + 1e-4) / (F.col("clean") / n[0] + 1e-4))
    found = (
        counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(f"toxic >= {MIN_TOXIC} and toxic >= 9 * clean")
        .withColumn("weight", weight)
        .orderBy(F.desc(F.col("weight") * F.col("toxic")), "stem")
        .limit(MAX_STEMS)
    )
    return {r["stem"]: r["weight"] for r in found.collect()}


def fit(features: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + 0.1 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1 and predicted.

    Labels of held-out documents (CRC-32 of the doc_id as text divisible by 5) are never learned
    from. Null labels are left out, null texts count as empty. Without labels of both kinds every
    score is 0. A repeated label row weighs twice.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).filter(F.col("toxic").isin(0, 1) & ~held_out)
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_sample)
    )
    sample = saved(texts.join(F.broadcast(chosen), "doc_id"))  # the sample's size is bounded
    stems = learn_stems(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ClauseGrammar(stems)
        for batch in batches:
            found = [grammar.features(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["x", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(features, "x array<double>, toxic int").collect() if stems else []
    weights = fit(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])) if rows else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ClauseGrammar(stems)
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            if weights is not None and batch.num_rows:
                x = np.array([grammar.features(t) for t in batch.column(1).to_pylist()])
                scores = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = texts.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
