"""Language identification with unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.
A word's likelihood is the sum over all ways to cut it into pieces, found by
a forward pass over its letters; a text's is the product over its words.
Training alternates the same pass, forwards and backwards, with counting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verlake.llm.batches import letter_words, map_batches, saved, text_slices
from verlake.llm.pieces import SPACE, Pieces

UNKNOWN = "und"
#: Sums along a word are scaled anew after so many letters; doubles hold the products of that many probabilities and a piece's.
RESCALE = 16
#: Probability of a letter that no piece covers.
OTHER = 1e-7


class Lattice:
    """All segmentations of a list of words, as arcs between letter borders.

    Arcs are ordered by the border they end at, so that a pass over all words
    takes one vector step per letter position.
    """

    def __init__(self, words: list[str], pieces: Pieces):
        marked = [SPACE + w for w in words]
        size = np.fromiter(map(len, marked), np.int64, len(marked))
        first = np.cumsum(size) - size
        word = np.repeat(np.arange(len(marked)), size)
        found = np.fromiter(((end, i, n) for end, (i, n) in pieces.automaton.iter("".join(marked))), "i8,i8,i8")
        here = np.arange(len(word))
        end = np.concatenate([found["f0"], here])
        self.piece = np.concatenate([found["f1"], np.full(len(here), len(pieces.text))])
        self.word = word[end]
        self.end = end + 1 + self.word
        self.start = self.end - np.concatenate([found["f2"], np.ones(len(here), np.int64)])
        step = end - first[self.word]
        order = np.lexsort((self.end, step))
        self.piece, self.word, self.end, self.start, step = (x[order] for x in (self.piece, self.word, self.end, self.start, step))
        self.steps = np.flatnonzero(np.diff(step, prepend=-1, append=np.iinfo(np.int64).max))
        self.longest = int(found["f2"].max(initial=1))
        self.first, self.last, self.borders = first + np.arange(len(size)), first + np.arange(len(size)) + size, len(word) + len(size)

    def ways(self, weight: np.ndarray, back: bool = False) -> np.ndarray:
        """Log of the summed weight of all ways from a word's start to each border, or ``back`` from its end.

        ``weight`` has a row per arc.  The sums of a long word are scaled up
        again and again, so its length does not matter.
        """
        total, out = np.zeros((2, self.borders, *weight.shape[1:]))
        scale = np.zeros((len(self.first), *weight.shape[1:]))
        total[self.last if back else self.first] = 1
        spans = list(pairwise(self.steps.tolist()))
        for k, (a, b) in reversed([*enumerate(spans, 1)]) if back else enumerate(spans, 1):
            start, end = self.start[a:b], self.end[a:b]
            runs = np.flatnonzero(np.diff(end, prepend=-1))
            here, word = end[runs], self.word[a:b][runs]
            if back:
                out[here] = np.log(total[here]) + scale[word]
                np.add.at(total, start, total[end] * weight[a:b])
            else:
                total[here] = np.add.reduceat(total[start] * weight[a:b], runs)
                out[here] = np.log(total[here]) + scale[word]
            if k % RESCALE == 0:
                # All borders that arcs still to come can start from, or lead to.
                near = here[:, None] - np.arange(int(back), min(k, self.longest) + 1)
                most = total[near].max(1)
                total[near] /= most[:, None]
                scale[word] += np.log(most)
        if back:
            out[self.first] = np.log(total[self.first]) + scale
        return out


def few_at_a_time(words: list[str], letters: int = 30_000) -> Iterator[tuple[list[str], np.ndarray]]:
    """The words in lists of about so many letters, which bounds the size of a lattice, with the place of each.

    A word that alone has more is cut into words of that length.
    """
    cut = [w[k : k + letters] for w in words for k in range(0, len(w), letters)]
    of = np.repeat(np.arange(len(words)), [-(-len(w) // letters) for w in words])
    size = np.cumsum([len(w) + 1 for w in cut]) // letters
    for a, b in pairwise([0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(cut)]):
        if b > a:
            yield cut[a:b], of[a:b]


class LanguageModel:
    """Piece probabilities by language, and the words already scored.

    ``weight`` has a row per piece, the last one for letters outside the
    vocabulary, and a column per language.  ``remembered`` bounds the cache.
    """

    def __init__(self, languages: list[str], weight: np.ndarray, pieces: Pieces, remembered: int = 300_000):
        self.languages, self.weight, self.pieces, self.remembered = languages, weight, pieces, remembered
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log likelihood of each word in each language."""
        if len(self.known) > self.remembered:
            self.known, self.scores = {}, self.scores[:0]
        if new := [w for w in words if w not in self.known]:
            found = np.zeros((len(new), len(self.languages)))
            for some, of in few_at_a_time(new):
                lattice = Lattice(some, self.pieces)
                np.add.at(found, of, lattice.ways(self.weight[lattice.piece])[lattice.last])
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, found])
        return self.scores[[self.known[w] for w in words]]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its posterior probability for each text."""
        row, index, words = letter_words(texts)
        n, many = len(texts), len(self.languages)
        if not many or not len(row):
            return [UNKNOWN] * n, np.zeros(n)
        scores = self.word_scores(words)
        total = np.stack([np.bincount(row, scores[index, k], n) for k in range(many)], 1)
        best = total.argmax(1)
        sure = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        some = np.bincount(row, minlength=n) > 0
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, some, strict=True)], np.where(some, sure, 0.0)


def fit_languages(docs: DataFrame, pieces: Pieces, per_language: int = 1000, rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities from the rows of ``docs`` (text, lang) whose lang is not null.

    About ``per_language`` documents of each language, chosen by a hash of
    their text, are read in full; that bound is enough for 32,000 pieces.
    Only sums per language and piece reach the driver.
    """
    spark = docs.sparkSession
    labelled = docs.where("lang is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    weight = np.full((len(pieces.text) + 1, len(languages)), 1 / len(pieces.text))
    weight[-1] = OTHER
    if not languages:
        return LanguageModel(languages, weight, pieces)
    shares = spark.createDataFrame([(k, min(1.0, per_language / n)) for k, n in counts.items()], "lang string, share double")
    chance = (F.xxhash64("text").bitwiseAND(F.lit((1 << 30) - 1))) / F.lit(float(1 << 30))
    sample = labelled.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("text", "lang")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            row, index, words = letter_words(part.column("text"))
            code = part.column("lang").dictionary_encode()
            pairs, n = np.unique(code.indices.to_numpy()[row] * max(1, len(words)) + index, return_counts=True)
            yield pa.RecordBatch.from_arrays([code.dictionary.take(pa.array(pairs // max(1, len(words)))).cast(pa.string()), pa.array(words, pa.string()).take(pa.array(pairs % max(1, len(words)))), pa.array(n, pa.int64())], ["lang", "word", "n"])

    words = saved(spark, map_batches(sample, count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")

    for _ in range(rounds):
        now = weight

        def expect(batches: Iterator[pa.RecordBatch], now: np.ndarray = now) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(now)
            for batch in batches:
                words, every = batch.column("word").to_pylist(), batch.column("n").to_numpy()
                code = pc.index_in(batch.column("lang"), pa.array(languages, batch.schema.field("lang").type)).to_numpy(zero_copy_only=False)
                for some, of in few_at_a_time(words):
                    lattice, lang, n = Lattice(some, pieces), code[of], every[of]
                    arc = now[lattice.piece, lang[lattice.word]]
                    ahead = lattice.ways(arc)
                    share = np.exp(ahead[lattice.start] + np.log(arc) + lattice.ways(arc, back=True)[lattice.end] - ahead[lattice.last][lattice.word])
                    np.add.at(total, (lattice.piece, lang[lattice.word]), share * n[lattice.word])
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], ["piece", "lang", "n"])

        # Half a count for each piece keeps every probability above zero.
        counted = np.full_like(weight, 0.5)
        for r in map_batches(words, expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).collect():
            counted[r["piece"], r["lang"]] += r["n"]
        weight = counted / counted[:-1].sum(0)
        weight[-1] = OTHER
    return LanguageModel(languages, weight, pieces)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """The language of every text: key, lang_pred, score (its posterior probability).

    A text that is null or has no letter gets ``und`` and score 0, and so does
    every text if the model has seen no language.  Ties go to the language
    first in code point order.  Other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            lang, score = model.predict(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["doc", "lang_pred", "score"])

    rows = docs.select(docs[key].alias("doc"), docs["text"].cast("string").alias("text"))
    return map_batches(rows, work, f"doc {docs.schema[key].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("doc", key)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language, in one pass and with all columns unchanged."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            lang, _ = model.predict(part.column("text"))
            yield part.filter(pa.array([x != UNKNOWN for x in lang]))

    return map_batches(docs, work, docs.schema)
