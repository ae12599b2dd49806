"""Toxic passages: maximum-scoring segments of token log-odds.

Every word scores the log-odds of standing in a toxic rather than a clean
document, estimated under a Dirichlet prior and lowered by its uncertainty;
all other words cost a little.  One linear scan finds every maximal segment,
a passage that scores more than any longer or shorter one around it.  Long
texts hold high-scoring passages by chance, so a passage counts by how far it
exceeds the best that clean text of that length is expected to show (an
extreme-value law).  The evidence of all passages gives the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verlake.llm.batches import letter_words, map_batches, saved, text_slices

#: A word also counts by its beginnings of these lengths, so that inflected and unseen forms are caught.
STEMS = (4, 5, 6, 7)


def terms(word: str) -> list[str]:
    """The word and its beginnings, each of which has a score of its own."""
    return [word, *(word[:k] + "-" for k in STEMS if len(word) >= k)]


def segments(places: list[int], scores: list[float], cost: float) -> list[tuple[float, int, int]]:
    """All maximal segments as (score, first place, last place), in one pass.

    ``places`` are the words with a positive score, in order; each word
    between them takes off ``cost``.  A segment is joined with an earlier one
    only if the stretch up to its end then sums to more than either.
    """
    done: list[list[float]] = []  # score before, score after, first place, last place
    total, at = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total -= cost * (place - at - 1)
        new = [total, total + score, place, place]
        total, at = new[1], place
        while True:
            k = len(done) - 1
            while k >= 0 and done[k][0] >= new[0]:
                k -= 1
            if k < 0 or done[k][1] >= new[1]:
                break
            new = [done[k][0], new[1], done[k][2], new[3]]
            del done[k:]
        done.append(new)
    return [(b - a, int(i), int(j)) for a, b, i, j in done]


@dataclass
class ToxicityModel:
    """Scores of the telling words and stems, and the calibration of segments.

    ``rate`` and ``scale`` are the extreme-value law's parameters: clean text
    of n words shows scale * n * exp(-rate * s) segments of score s or more.
    ``slope`` and ``level`` turn evidence into a probability.
    """

    scores: dict[str, float] = field(default_factory=dict)
    cost: float = 0.5
    rate: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    level: float = -3.0

    @cached_property
    def openings(self) -> frozenset[str]:
        return frozenset(w[: STEMS[0]] for w in self.scores)

    def word_score(self, word: str) -> float:
        """The strongest score among the word and its beginnings; 0 if none is telling."""
        get = self.scores.get
        found = get(word, 0.0)
        if word[: STEMS[0]] in self.openings:
            found = max(found, *[get(word[:k] + "-", 0.0) for k in STEMS])
        return found

    def passages(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[float, int, int]]]]:
        """Number of words of each text, and its maximal segments by word place."""
        row, index, words = letter_words(texts)
        size = np.bincount(row, minlength=len(texts))
        value = np.array([self.word_score(w) for w in words] or [0.0])[index]
        told = np.flatnonzero(value > 0)
        place = told - (np.cumsum(size) - size)[row[told]]
        out: list[list[tuple[float, int, int]]] = [[] for _ in range(len(texts))]
        borders = np.searchsorted(row[told], np.arange(len(texts) + 1))
        for k in np.unique(row[told]).tolist():
            a, b = borders[k], borders[k + 1]
            out[k] = segments(place[a:b].tolist(), value[told[a:b]].tolist(), self.cost)
        return size, out

    def evidence(self, size: int, found: list[tuple[float, int, int]]) -> float:
        """Summed excess of the segments over what clean text of that size is expected to show."""
        return sum(max(0.0, self.rate * s - math.log(max(1.0, self.scale * size))) for s, _, _ in found)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(evidence) + self.level)))


def _word_scores(counts: list[tuple[str, int, int]], n_clean: int, n_toxic: int, prior: float, sureness: float, cost: float) -> dict[str, float]:
    """Log-odds under a Dirichlet prior spread like the whole corpus, less ``sureness`` standard errors.

    Words that would not outweigh a single ordinary word are left out.
    """
    word, clean, toxic = [c[0] for c in counts], np.array([c[1] for c in counts], float), np.array([c[2] for c in counts], float)
    base = prior * (clean + toxic) / max(1, n_clean + n_toxic)
    odds = lambda y, n: np.log((y + base) / np.maximum(n + prior - y - base, 0.5))
    delta = odds(toxic, n_toxic) - odds(clean, n_clean)
    low = delta - sureness * np.sqrt(1 / (toxic + base) + 1 / (clean + base))
    return {w: float(x) for w, x in zip(word, low, strict=True) if x > cost}


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, key: str = "doc_id") -> DataFrame:
    """Texts of about ``sample_rows`` labelled documents, chosen by a hash of their key.

    That bound makes the labels small enough to send to every task, which
    spares a shuffle of all texts.
    """
    chance = F.xxhash64(key).bitwiseAND(F.lit((1 << 30) - 1)) / F.lit(float(1 << 30))
    chosen = labels.where(chance < min(1.0, sample_rows / max(1, labels.count())))
    return docs.join(F.broadcast(chosen), key)


def without_copies(labelled: DataFrame) -> DataFrame:
    """One of each group of copies and near copies (text, toxic) with the same label.

    Texts count as copies if they share eight least word hashes; unrelated
    texts often share one or two.
    """
    words = F.split(F.coalesce("text", F.lit("")), r"\s+")
    # A second parameter of the inner function would be the word's place.
    least = lambda k: F.array_min(F.transform(words, lambda w: F.xxhash64(F.lit(k), w)))
    return labelled.groupBy("toxic", *map(least, range(8))).agg(F.min("text").alias("text")).select("text", "toxic")


def fit_toxicity(docs: DataFrame, sample_rows: int = 20_000, prior: float = 20.0, sureness: float = 3.0) -> ToxicityModel:
    """Learn from labelled documents (text, toxic 0/1).

    About ``sample_rows`` rows, chosen by a hash of their text, are read in
    full; that bounds the model and what the Spark driver sees.  Rows with a
    null label are ignored.  Without rows of both labels no word scores.
    """
    spark = docs.sparkSession
    labelled = docs.where("toxic is not null").select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    total = labelled.count()
    chance = F.xxhash64("text").bitwiseAND(F.lit((1 << 30) - 1)) / F.lit(float(1 << 30))
    sample = saved(spark, without_copies(labelled.where(chance < min(1.0, sample_rows / max(1, total)))), "toxicity-sample")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    model = ToxicityModel()
    if not n.get(0) or not n.get(1):
        return model

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            row, index, words = letter_words(part.column("text"))
            known: dict[str, int] = {}
            of = [[known.setdefault(t, len(known)) for t in terms(w)] for w in words]
            many = max(1, len(known))
            width = np.array([len(x) for x in of] or [0])
            flat, first = np.array([t for x in of for t in x], np.int64), np.cumsum(width) - width
            n_terms = width[index] if len(row) else row
            inner = np.arange(n_terms.sum()) - np.repeat(np.cumsum(n_terms) - n_terms, n_terms)
            pairs = np.unique(np.repeat(row, n_terms) * many + flat[np.repeat(first[index], n_terms) + inner]) if len(row) else row
            toxic = part.column("toxic").to_numpy()[pairs // many] == 1
            term = pairs % many
            clean_n, toxic_n = np.bincount(term[~toxic], minlength=len(known)), np.bincount(term[toxic], minlength=len(known))
            yield pa.RecordBatch.from_arrays([pa.array(list(known), pa.string()), pa.array(clean_n), pa.array(toxic_n)], ["term", "clean", "toxic"])

    counted = map_batches(sample, count_words, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # Terms in so few toxic documents, or no more common there, have no score.
    rows = counted.where(F.col("toxic") > sureness).where(F.col("toxic") / n[1] > F.col("clean") / n[0]).collect()
    model.scores = _word_scores([(r["term"], r["clean"], r["toxic"]) for r in rows], n[0], n[1], prior, sureness, model.cost)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            size, found = model.passages(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(size), pa.array([[s for s, _, _ in x] for x in found], pa.list_(pa.float64()))], ["toxic", "size", "found"])

    seen = [(r["toxic"], r["size"], r["found"]) for r in map_batches(sample, summarise, "toxic int, size long, found array<double>").collect()]
    _calibrate(model, seen)
    return model


def _calibrate(model: ToxicityModel, seen: list[tuple[int, int, list[float]]]) -> None:
    """Set the extreme-value law from the clean documents, and the probabilities from all."""
    clean = [(size, found) for toxic, size, found in seen if not toxic]
    words = sum(size for size, _ in clean)
    scores = [s for _, found in clean for s in found]
    typical = float(np.mean(scores or [s for toxic, _, found in seen if toxic for s in found] or [1.0]))
    share = (len(scores) + 0.5) / (words + 1)
    # The rate solves E[exp(rate * score)] = 1 for a word of clean text.
    low, high = 1e-6, 50 / typical
    for _ in range(60):
        rate = (low + high) / 2
        if share * math.exp(rate * typical) + (1 - share) * math.exp(-rate * model.cost) > 1:
            high = rate
        else:
            low = rate
    model.rate = low
    model.scale = (len(scores) + 0.5) / (words + 1) * math.exp(min(700.0, model.rate * typical))
    x = np.log1p([model.evidence(size, [(s, 0, 0) for s in found]) for _, size, found in seen])
    y = np.array([toxic for toxic, _, _ in seen], float)
    a, b = 1.0, -1.0
    for _ in range(50):  # Newton steps of a logistic fit with a weak pull towards zero
        p = 1 / (1 + np.exp(-(a * x + b)))
        w = p * (1 - p)
        gradient = np.array([((y - p) * x).sum() - 0.1 * a, (y - p).sum() - 0.1 * b])
        curve = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.clip(np.linalg.solve(curve, gradient), -2, 2)
        a, b = a + step[0], b + step[1]
    model.slope, model.level = max(0.0, float(a)), float(b)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """Each text's toxicity: key, score (0 to 1), passages (array of first_word, last_word, score).

    ``passages`` lists the segments that exceed what clean text of that length
    shows.  A null or empty text has none and scores the base rate.  Other
    columns are ignored.
    """
    passage = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            size, found = model.passages(part.column("text"))
            score = model.probability(np.array([model.evidence(n, x) for n, x in zip(size.tolist(), found, strict=True)]))
            told = [[{"first_word": i, "last_word": j, "score": s} for s, i, j in x if model.evidence(n, [(s, i, j)]) > 0] for n, x in zip(size.tolist(), found, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(score), pa.array(told, pa.list_(passage))], ["doc", "score", "passages"])

    rows = docs.select(docs[key].alias("doc"), docs["text"].cast("string").alias("text"))
    return map_batches(rows, work, f"doc {docs.schema[key].dataType.simpleString()}, score double, passages array<struct<first_word:long,last_word:long,score:double>>").withColumnRenamed("doc", key)
