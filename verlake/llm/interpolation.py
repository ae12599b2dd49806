"""Language-model scores by deleted interpolation.

The probability of a word mixes the shares it has after its last words, over
all text, and in a uniform choice.  The weights of the mix depend on how often
the last words were seen, and are learned by expectation-maximisation on a
part of the corpus whose counts are left out of the shares meanwhile.

Counts are taken over the whole corpus and grow with it, so no task could hold
them all.  Documents are dealt into parts.  Each part asks for the counts of
the n-grams it has, naming each once; the questions are sorted into buckets,
where they are added up and answered.  Then each part scores its documents
with the answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verlake.llm.batches import hashed_words, mixed, saved
from verlake.session import ship_package

#: Stand for the borders of a text among its words' hashes.
START, END = np.uint64(0x5B), np.uint64(0x5D0)
#: Parts of the corpus: whose counts make the shares while weights are learned, whose are held out then, and texts only to be scored.
KEPT, HELD, SCORED = range(3)
#: Ratios of shares are told apart up to a step of 1 / STEPS in their binary logarithm.
STEPS = 8


def ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each token, a row for each length up to ``order``; and the text of each token.

    Tokens are runs of characters other than ASCII white space, with A to Z in
    lower case, and one end for each text.  Single words have even hashes.
    """
    value, row, _ = hashed_words(texts, lower=pc.ascii_lower)
    n = len(texts)
    tokens, of = np.full(len(value) + n, END), np.empty(len(value) + n, np.int64)
    at = np.arange(len(value)) + row
    tokens[at], of[at] = value, row
    ends = np.cumsum(np.bincount(row, minlength=n)) + np.arange(n)
    of[ends] = np.arange(n)
    out = np.empty((order, len(tokens)), np.uint64)
    whole = tokens
    for k in range(order):
        if k:
            before = np.concatenate([np.full(k, START), tokens[:-k]]) if len(tokens) > k else np.full(len(tokens), START)
            before[np.arange(len(tokens)) - _starts(of, n) < k] = START
            whole = mixed(whole * np.uint64(0x9E3779B97F4A7C15) + before)
        out[k] = whole & ~np.uint64(1) | np.uint64(k > 0)
    return out, of


def _starts(of: np.ndarray, n: int) -> np.ndarray:
    """Place of the first token of each token's text."""
    return np.searchsorted(of, np.arange(n))[of] if n else of


def packed(counts: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest takes."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}").astype(np.int64) if n and data else np.zeros(n, np.int64)


@dataclass
class Totals:
    """Tokens, different words and texts that counts are taken over."""

    tokens: int
    words: int
    texts: int


def shares(counts: np.ndarray, of: np.ndarray, n: int, totals: Totals) -> tuple[np.ndarray, np.ndarray]:
    """What the uniform choice and n-grams of each length give each token, and the level of its history.

    The level combines the length of the longest history that was seen with
    the binary logarithm of its count.
    """
    first = np.arange(counts.shape[1]) == _starts(of, n)
    out = np.zeros((len(counts) + 1, counts.shape[1]))
    out[0], out[1] = 1 / (totals.words + 1), counts[0] / max(1, totals.tokens)
    level = np.zeros(counts.shape[1], np.int64)
    for k in range(1, len(counts)):
        history = np.where(first, totals.texts, np.concatenate([[0], counts[k - 1][:-1]]))
        seen = history > 0
        out[k + 1][seen] = counts[k][seen] / history[seen]
        level[seen] = 64 * k + np.log2(history[seen]).astype(np.int64)
    return out, level


def learn_weights(events: list[tuple[int, tuple[int, ...], int]], order: int, rounds: int = 60) -> np.ndarray:
    """Weights of the shares at each level by expectation-maximisation.

    An event is a level, the binary logarithms of the shares against the
    uniform choice in steps (None for no share), and how often it occurred.
    Each level leans on the weights of all levels together as if it had seen
    one more event, so that levels without events have weights too.
    """
    level = np.array([e[0] for e in events], np.int64)
    n = np.array([e[2] for e in events], float)
    share = np.array([[1.0, *(0.0 if x is None else 2.0 ** (x / STEPS) for x in e[1])] for e in events]).reshape(-1, order + 1)
    # A history that was not seen has no share in the mix.
    length = np.arange(64 * order) // 64
    open_ = np.arange(order + 1) <= length[:, None] + 1

    def fit(level: np.ndarray, weight: np.ndarray, prior: np.ndarray) -> np.ndarray:
        for _ in range(rounds):
            part = share * weight[level]
            part *= (n / part.sum(1))[:, None] if len(part) else 1
            weight = prior.copy()
            np.add.at(weight, level, part)
            weight /= weight.sum(1, keepdims=True)
        return weight

    even = np.full((1, order + 1), 1 / (order + 1))
    prior = open_ * fit(np.zeros_like(level), even, even)
    prior /= prior.sum(1, keepdims=True)
    return fit(level, prior, prior)


def score_texts(docs: DataFrame, training: Column, order: int = 2, held: int = 8, part_bytes: int = 8 << 20, key: str = "doc_id") -> DataFrame:
    """The language-model score of every text, learned from those that ``training`` marks.

    Returns key, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by single words,
    one added to each count) and score (log10 probability by the mix of
    n-grams up to ``order`` words).  A ``held``-th of the training texts, chosen by a hash,
    teaches the weights; the final counts include it.

    A null text counts as empty and has one token, its end.  Rows that repeat
    a key are texts of their own.  A null mark is no training text.  Without
    training texts all words are equally likely.  Words are told apart by
    64-bit hashes.  An empty table gives no rows.

    A part holds about ``part_bytes`` of text, or one longer text.  The number of messages
    between parts and buckets grows with the square of their number: give
    parts hundreds of megabytes where the corpus has many terabytes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind_of_key = docs.schema[key].dataType.simpleString()
    chosen = F.xxhash64(F.lit(3), "doc", "text")
    kind = F.when(~F.coalesce(training, F.lit(False)), SCORED).when(F.pmod(F.xxhash64(F.lit(3), docs[key], docs["text"].cast("string")), F.lit(held)) == 0, HELD).otherwise(KEPT)
    rows = docs.select(docs[key].alias("doc"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"), kind.alias("kind"))
    sizes = {r["kind"]: r for r in rows.groupBy("kind").agg(F.count("*").alias("texts"), F.sum(F.octet_length("text") + 8).alias("size")).collect()}
    parts = [-(-sizes[k]["size"] // part_bytes) if k in sizes else 0 for k in range(3)]
    buckets = max(1, sum(parts))
    first = F.element_at(F.array(*[F.lit(sum(parts[:k])) for k in range(3)]), F.col("kind") + 1)
    many = F.element_at(F.array(*[F.lit(max(1, n)) for n in parts]), F.col("kind") + 1)
    rows = rows.select("doc", "text", "kind", (first + F.pmod(F.hash(chosen), many)).cast("int").alias("part"))

    def cuts(keys: np.ndarray) -> np.ndarray:
        """Where each bucket's range of sorted hashes starts."""
        return np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))

    def ask(table: pa.Table) -> pa.Table:
        keys, n = np.unique(ngrams(table["text"].combine_chunks(), order)[0], return_counts=True)
        at, kind = cuts(keys), table["kind"][0].as_py()
        spans = [(b, slice(at[b], at[b + 1])) for b in range(buckets) if at[b + 1] > at[b]]
        return pa.table({
            "bucket": pa.array([b for b, _ in spans], pa.int32()),
            "part": pa.array([table["part"][0].as_py()] * len(spans), pa.int32()),
            "kind": pa.array([kind] * len(spans), pa.int32()),
            "keys": pa.array([keys[s].tobytes() for _, s in spans], pa.binary()),
            "n": pa.array([b"" if kind == SCORED else packed(n[s]) for _, s in spans], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
        n = np.concatenate([unpacked(x, len(k)) for x, k in zip(table["n"].to_pylist(), keys, strict=True)])
        kind, size = table["kind"].to_numpy(), np.array([len(k) for k in keys])
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        every = np.bincount(place, n, len(known)).astype(np.int64)
        kept = every - np.bincount(place, n * np.repeat(kind == HELD, size), len(known)).astype(np.int64)
        word = known & np.uint64(1) == 0
        ends = np.cumsum(size)
        totals = [[int(x[word].sum()), int((x[word] > 0).sum())] for x in (every, kept)]
        return pa.table({
            "part": table["part"],
            "bucket": table["bucket"],
            "counts": pa.array([packed(every[place[b - s : b]]) for b, s in zip(ends, size, strict=True)], pa.binary()),
            "kept": pa.array([packed(kept[place[b - s : b]]) if k == HELD else b"" for b, s, k in zip(ends, size, kind, strict=True)], pa.binary()),
            # Once for each bucket.
            **{name: pa.array([totals[i][j]] + [0] * (len(size) - 1), pa.int64()) for i, j, name in ((0, 0, "tokens"), (0, 1, "words"), (1, 0, "kept_tokens"), (1, 1, "kept_words"))},
        })

    asked = rows.groupBy("part").applyInArrow(ask, "bucket int, part int, kind int, keys binary, n binary")
    answers = saved(spark, asked.groupBy("bucket").applyInArrow(answer, "part int, bucket int, counts binary, kept binary, tokens long, words long, kept_tokens long, kept_words long"), "ngram-counts")
    total = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "words", "kept_tokens", "kept_words")]).first()
    texts = [sizes[k]["texts"] if k in sizes else 0 for k in range(3)]
    everything = Totals(total["tokens"], total["words"], texts[KEPT] + texts[HELD])
    without_held = Totals(total["kept_tokens"], total["kept_words"], texts[KEPT])

    def counted(table: pa.Table, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the n-grams at each token of a part, from the answers it got."""
        grams, of = ngrams(table["text"].combine_chunks(), order)
        keys, place = np.unique(grams, return_inverse=True)
        size = np.diff(cuts(keys))
        answers = answers.sort_by("bucket")
        n = np.concatenate([unpacked(x, size[b]) for b, x in zip(answers["bucket"].to_pylist(), answers[column].to_pylist(), strict=True)])
        return n[place.reshape(grams.shape)], of

    def summarise(table: pa.Table, answers: pa.Table) -> pa.Table:
        """How often each level and combination of shares occurs in held-out text."""
        counts, of = counted(table, answers, "kept")
        share, level = shares(counts, of, table.num_rows, without_held)
        with np.errstate(divide="ignore"):
            steps = np.where(share[1:] > 0, np.round(STEPS * np.log2(share[1:] / share[0])), -9999).astype(np.int64)
        found, n = np.unique(np.concatenate([level[None], steps]), axis=1, return_counts=True)
        return pa.table({"level": found[0], "steps": pa.array([[None if x == -9999 else x for x in column] for column in found[1:].T.tolist()], pa.list_(pa.int64())), "n": n})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        counts, of = counted(table, answers, "counts")
        n = table.num_rows
        share, level = shares(counts, of, n, everything)
        summed = lambda x: np.bincount(of, x, n)
        return pa.table({
            "doc": table["doc"],
            "n_tokens": np.bincount(of, minlength=n),
            "n_known": summed(counts[0] > 0).astype(np.int64),
            "train_tokens": np.full(n, everything.tokens),
            "base_score": summed(np.log10((counts[0] + 1) / (everything.tokens + everything.words + 1))),
            "score": summed(np.log10((share * weights[level].T).sum(0))),
        })

    with_answers = lambda some, column: some.groupBy("part").cogroup(answers.select("part", "bucket", column).groupBy("part"))
    held_answers = answers.where(F.length("kept") > 0).select("part", "bucket", "kept").groupBy("part")
    events = rows.where(F.col("kind") == HELD).groupBy("part").cogroup(held_answers).applyInArrow(summarise, "level long, steps array<long>, n long")
    # As many rows as there are levels and steps of a logarithm, however large the corpus.
    events = [(r["level"], tuple(r["steps"]), r["n"]) for r in events.groupBy("level", "steps").agg(F.sum("n").alias("n")).collect()]
    weights = learn_weights(events, order)
    schema = f"doc {kind_of_key}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_answers(rows, "counts").applyInArrow(score, schema).withColumnRenamed("doc", key)
