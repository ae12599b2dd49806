"""Repeated lines: an exact set-similarity join over the lines of a corpus.

A line is a set of tokens, its runs of five words; a shorter line is one
token, made of all its words.  All lines order their
tokens alike, rare ones first.  Two lines as similar as the threshold
then share a token among the first few of each (the prefix filter); sizes and
token positions rule out most pairs that do (the length and positional
filters), and so do short signatures that differ in more bits than the sets
may in tokens; the rest are compared in full.  The later line of a similar pair is
removed.

Most lines that have an earlier match are like the first line that shares a
token with them, so each is compared with those first lines before any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from verlake.llm.batches import BitTable, filled, hashed_words, map_batches, mixed, saved, shingles, sorted_unique, text_slices
from verlake.session import ship_package

#: Words in a token; a line with fewer is one token.
WIDTH = 5
#: Token frequencies are counted in so many cells, whatever the size of the corpus.
CELL_BITS = 17
#: Lines in one set-building step; their number, a rarity class and 40 bits of a token share 64 bits.
STEP = 1 << 17
#: A row for a token of a line, as tasks pack many of them into one value.
TOKEN_ROW = np.dtype([("token", "<i8"), ("doc", "<i8"), ("line", "<i4"), ("size", "<i4"), ("place", "<i4"), ("bits", "<i4")])
#: Token rows that a task packs, or compares, at a time.
PACK = 1 << 18


def _line_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all lines with words and the line each is in; row and line number of these lines."""
    value, row, line = hashed_words(texts)
    new = (np.diff(row, prepend=-1) != 0) | (np.diff(line, prepend=-1) != 0)
    first = np.flatnonzero(new)
    token, of = shingles(value, np.cumsum(new) - 1, WIDTH)
    return token, of, row[first], line[first]


def _token_rarity(docs: DataFrame) -> np.ndarray:
    """Class of each frequency cell: the binary logarithm of its token count over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for part in text_slices(batches, limit=1 << 20):
            token, _, _, _ = _line_tokens(part.column("text"))
            total += np.bincount((token >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    cells = map_batches(docs.select("text"), count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << CELL_BITS, np.uint64)
    out[cells["cell"].to_numpy()] = np.log2(cells["n"].to_numpy()).astype(np.uint64) + np.uint64(1)
    return out


def _set_hashes(token: np.ndarray, of: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each line's set of whole tokens; ``of`` is sorted, ``size`` counts different tokens."""
    out = np.add.reduceat(token, np.searchsorted(of, np.arange(len(size))))
    # The sum is over different tokens, so lines that repeat one are summed anew.
    again = np.bincount(of, minlength=len(size)) != size
    if again.any():
        token, of = token[again[of]], of[again[of]]
        order = np.lexsort((token, of))
        token, of = token[order], of[order]
        new = np.concatenate([[True], (token[1:] != token[:-1]) | (of[1:] != of[:-1])])
        out[again] = 0
        np.add.at(out, of[new], token[new])
    return out


def line_sets(texts: pa.Array, rarity: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Token sets of all lines with words, some lines at a time.

    Yields row and line number of each line, where its tokens start (one entry
    more than lines), the tokens, in the common order, and a hash of each set.
    Tokens are cut to 40 bits, the hash is made of whole ones.
    """
    token, of, row, line = _line_tokens(texts)
    short = np.minimum(rarity[(token >> np.uint64(64 - CELL_BITS)).astype(np.int64)], np.uint64(63)) << np.uint64(40) | token >> np.uint64(24)
    for a in range(0, len(row), STEP):
        some = slice(*np.searchsorted(of, [a, a + STEP]))
        whole = sorted_unique((of[some] - a).astype(np.uint64) << np.uint64(46) | short[some])
        n = min(STEP, len(row) - a)
        cuts = np.searchsorted(whole, np.arange(n + 1, dtype=np.uint64) << np.uint64(46))
        yield row[a : a + n], line[a : a + n], cuts, whole & np.uint64((1 << 46) - 1), _set_hashes(token[some], of[some] - a, np.diff(cuts))


def _signatures(token: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """32 bits for each set, each the parity of its tokens there: sets that differ in n tokens differ in n bits at most."""
    return np.bitwise_xor.reduceat(np.uint32(1) << (token & np.uint64(31)).astype(np.uint32), cuts[:-1]).view(np.int32)


def _parts(rarity: np.ndarray) -> int:
    """Into how many parts token rows are packed, a power of two: about a million tokens of the corpus fall to each."""
    return 1 << max(10, int(np.log2(np.exp2(rarity.astype(float)).sum())) - 20)


def _packed(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Token rows as values of ``TOKEN_ROW``, one value for all rows of a part that are packed together."""

    def pack() -> pa.RecordBatch:
        rows = np.concatenate(held)
        held.clear()
        part = (rows["token"] & (parts - 1)).astype(np.int32)
        order = np.argsort(part)
        part = part[order]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        offsets = (np.append(first, len(rows)) * TOKEN_ROW.itemsize).astype(np.int32)
        values = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(rows[order])])
        return pa.RecordBatch.from_arrays([pa.array(part[first]), values], ["part", "rows"])

    held: list[np.ndarray] = []
    for batch in batches:
        for a in range(0, batch.num_rows, PACK):
            some = batch.slice(a, PACK)
            rows = np.empty(some.num_rows, TOKEN_ROW)
            for name in TOKEN_ROW.names:
                rows[name] = some.column(name).to_numpy()
            held.append(rows)
            if sum(map(len, held)) >= PACK:
                yield pack()
    if held:
        yield pack()


def _tokens(docs: DataFrame, rarity: np.ndarray, threshold: float, parts: int = 0) -> DataFrame:
    """A row for each prefix token of each line: token, doc, line, size, place, bits (the line's signature).

    One more row, at place -1, has the hash of the whole set as its token, by
    which equal lines meet.  Of equal lines read together only the first has
    these rows.  The others are known to repeat it; they have a row at place
    -2, whose token spreads them evenly however common the line is.

    With ``parts`` the rows come packed by the low bits of their token, as
    part, rows: Spark then moves a few large values instead of many small rows.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=2 << 20):
            doc = part.column("doc").to_numpy()
            for row, line, cuts, token, whole in line_sets(part.column("text"), rarity):
                size = np.diff(cuts)
                order = np.lexsort((line, doc[row], whole))
                new = np.diff(whole[order], prepend=~whole[order[:1]]) != 0
                keep, first = order[new], order[new][np.cumsum(new) - 1]
                again = order[(doc[row[order]] != doc[row[first]]) | (line[order] != line[first])]
                # The smallest sets are similar to equal ones only, which meet by their hash.
                n = np.where(size[keep] >= threshold * (size[keep] + 1) - 1e-9, size[keep] - np.ceil(threshold * size[keep] - 1e-9).astype(np.int64) + 1, 0)
                rare, within = np.repeat(keep, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                of = np.concatenate([again, keep, rare])
                place = np.concatenate([np.full(len(again), -2), np.full(len(keep), -1), within])
                key = np.concatenate([_key(doc[row[again]], line[again]), whole[keep], token[cuts[rare] + within]]).view(np.int64)
                bits = np.where(place < 0, 0, _signatures(token, cuts)[of])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc[row[of]]), *(pa.array(x, pa.int32()) for x in (line[of], size[of], place, bits))], ["token", "doc", "line", "size", "place", "bits"])

    if parts:
        return map_batches(docs, lambda batches: _packed(work(batches), parts), "part int, rows binary")
    return map_batches(docs, work, "token long, doc long, line int, size int, place int, bits int")


def _with_firsts(rows: np.ndarray, known: int = 0, last: bool = True) -> tuple[pa.RecordBatch, np.ndarray]:
    """Token rows, each with the first line that has its token, unless it is that line itself; and these first rows.

    The first ``known`` rows are the first ones of rows seen before.  Where an
    earlier line now takes the place of one of them, it has a row too, with
    itself, as lines seen before have not met it.  The ``last`` time, tokens that
    occur once are left out before the rest is ordered.
    """
    old = np.arange(len(rows)) < known
    if last:
        order = np.argsort(rows["token"])
        token = rows["token"][order]
        same = np.concatenate([[False], token[1:] == token[:-1], [False]])
        some = order[same[1:] | same[:-1] | (rows["place"][order] == -2)]
        rows, old = rows[some], old[some]
    kind = np.minimum(rows["place"], 0)
    order = np.lexsort((rows["line"], rows["doc"], kind, rows["token"]))
    rows, kind, old = rows[order], kind[order], old[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows["token"][1:] != rows["token"][:-1]) | (kind[1:] != kind[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    firsts = rows[first]
    met = (rows["doc"] != firsts["doc"]) | (rows["line"] != firsts["line"]) | (kind == -2)
    met[first[old & ~old[first] & (kind == 0)]] = True
    columns = {**{c: rows[c][met] for c in TOKEN_ROW.names}, **{f"first_{c}": firsts[c][met] for c in TOKEN_ROW.names[1:]}}
    return pa.RecordBatch.from_pydict(columns), rows[new & (kind > -2)]


def _met(batches: Iterator[pa.RecordBatch], parts: int, pack: int = PACK) -> Iterator[pa.RecordBatch]:
    """``_with_firsts`` over all packed rows, which come part by part.

    A part made large by a common token is read in pieces, of which only the
    first row of each token stays in memory.
    """
    held, known, n, current = [], 0, 0, None
    for batch in batches:
        for part, value in zip(batch.column("part").to_pylist(), batch.column("rows"), strict=True):
            more = part == current
            if n >= (4 * pack if more else pack // 2):
                found, firsts = _with_firsts(np.concatenate(held), known, last=not more)
                yield found
                held = [firsts[firsts["token"] & (parts - 1) == part]] if more else []
                known, n = sum(map(len, held)), 0
            # A copy, so that the batch it came in can go.
            held.append(np.frombuffer(value.as_buffer(), TOKEN_ROW).copy())
            n, current = n + len(held[-1]), part
    if held:
        yield _with_firsts(np.concatenate(held), known)[0]


def _first_matches(tokens: DataFrame, parts: int) -> DataFrame:
    """Each row packed in ``tokens`` with the first line that has its token, or set hash, unless it is that line itself; known repeats stay.

    Spark brings the rows of a part together, spilling where needed.  In a very
    large part a line may come with another earlier line than the first; the first
    then has a row with itself.
    """
    ordered = tokens.repartition("part").sortWithinPartitions("part")
    names = "doc long, line int, size int, place int, bits int"
    return map_batches(ordered, lambda batches: _met(batches, parts), f"token long, {names}, " + ", ".join(f"first_{x}" for x in names.split(", ")))


#: Stands for a whole document among line numbers.
WHOLE = np.array([-1])


def _key(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    return mixed(doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + line.astype(np.uint64))


def _full_sets(docs: DataFrame, rarity: np.ndarray, wanted: DataFrame) -> DataFrame:
    """Token sets of the wanted lines (doc, line), and of a few others, as doc, line, tokens."""

    def keys(part: pa.RecordBatch) -> np.ndarray:
        doc = part.column("doc").to_numpy()
        return np.concatenate([_key(doc, part.column("line").to_numpy()), _key(doc, WHOLE)])

    table = BitTable(wanted.select("doc", "line"), keys)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=2 << 20):
            part = part.filter(pa.array(table.has(_key(part.column("doc").to_numpy(), WHOLE))))
            split = pc.split_pattern(filled(part.column("text")), "\n")
            count = pc.list_value_length(split).to_numpy()
            doc = np.repeat(part.column("doc").to_numpy(), count)
            line = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            some = np.flatnonzero(table.has(_key(doc, line)))
            for row, _, cuts, token, _ in line_sets(split.flatten().take(pa.array(some)), rarity):
                for k, at in enumerate(some[row].tolist()):
                    found.append((doc[at], line[at], token[cuts[k] : cuts[k + 1]].tobytes()))
                    if len(found) >= 5000:
                        yield batch()
            if found:
                yield batch()

    found: list[tuple[int, int, bytes]] = []

    def batch() -> pa.RecordBatch:
        columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.binary()))]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, ["doc", "line", "tokens"])

    return map_batches(docs, work, "doc long, line int, tokens binary")


def _matched(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The lines (doc, line) of ``pairs`` whose set is similar to that of (first_doc, first_line)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for a in range(0, part.num_rows, 2000):
                some = part.slice(a, 2000)
                sets = [x for c in ("tokens", "first_tokens") for x in some.column(c).to_pylist()]
                size = np.array([len(x) // 8 for x in sets])
                n = some.num_rows
                # Tokens have 46 bits, which leaves room for the number of the pair.
                token = np.sort(np.repeat(np.arange(2 * n, dtype=np.uint64) % np.uint64(n), size) << np.uint64(46) | np.frombuffer(b"".join(sets), np.uint64))
                both = np.bincount((token[1:][token[1:] == token[:-1]] >> np.uint64(46)).astype(np.int64), minlength=n)
                similar = both >= threshold * (size[:n] + size[n:] - both) - 1e-9
                yield some.select(["doc", "line"]).filter(pa.array(similar))

    own = pairs.join(sets, ["doc", "line"])
    both = own.join(sets.toDF("first_doc", "first_line", "first_tokens"), ["first_doc", "first_line"])
    return map_batches(both.select("doc", "line", "tokens", "first_tokens"), work, "doc long, line int").distinct()


def _possible(threshold: float) -> Column:
    """Length, positional and signature filters, for rows whose sets have their first common token at these places."""
    size, place, bits, first_size, first_place, first_bits = (F.col(f"{x}{c}") for x in ("", "first_") for c in ("size", "place", "bits"))
    needed = (size + first_size) * F.lit(threshold / (1 + threshold)) - 1e-9
    return (
        (F.least(size, first_size) >= F.greatest(size, first_size) * threshold - 1e-9)
        & (F.least(size - place, first_size - first_place) >= needed)
        # As long without its sign, whose bits would count too.
        & (F.bit_count(bits.bitwiseXOR(first_bits).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))) <= size + first_size - 2 * needed)
    )


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The lines (doc, line) that are similar to an earlier line; ``docs`` has doc (long) and text.

    Lines are numbered from 0 and ordered by document key, then number.
    """
    spark = docs.sparkSession
    rarity = _token_rarity(docs)
    parts = _parts(rarity)
    met = saved(spark, _first_matches(_tokens(docs, rarity, threshold, parts), parts), "line-tokens")
    equal = saved(spark, met.where("place < 0").select("doc", "line").distinct(), "equal-lines")
    near = saved(spark, met.where("place >= 0").join(equal, ["doc", "line"], "left_anti"), "near-lines")

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = saved(spark, pairs.where(_possible(threshold)).select("doc", "line", "first_doc", "first_line").distinct(), "line-pairs")
        wanted = pairs.select("doc", "line").union(pairs.select("first_doc", "first_line")).distinct()
        # Without pairs there is no text to read again.
        return saved(spark, _matched(pairs, saved(spark, _full_sets(docs, rarity, wanted), "line-sets"), threshold), "matched-lines") if pairs.take(1) else equal.where("false")

    earlier = F.struct("first_doc", "first_line") < F.struct("doc", "line")
    matched = compared(near.where(earlier))
    # Lines unlike every first line are compared with the other earlier lines they share a token with.
    rest = near.join(matched, ["doc", "line"], "left_anti").select("token", "doc", "line", "size", "place", "bits")
    others = near.select("token", *[F.col(c).alias(f"first_{c}") for c in ("doc", "line", "size", "place", "bits")])
    return equal.union(matched).union(compared(rest.join(others, "token").where(earlier)))


@F.arrow_udf(StringType())
def _without(text: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts without the lines of these numbers; null stays null."""
    def cut(text: str, gone: set[int]) -> str:
        return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)

    return pa.array([None if t is None else cut(t, set(g)) for t, g in zip(text.to_pylist(), gone.to_pylist(), strict=True)], pa.string())


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8, drop_empty: bool = False, key: str = "doc_id") -> DataFrame:
    """``docs`` without lines that are similar to an earlier one of any document.

    Two lines are similar if the Jaccard similarity of their sets of five-word
    runs (lower case, split at white space) is at least ``threshold``; lines of
    fewer words if they have the same words in the same order.  Lines without
    words always stay.  Columns are unchanged, but for ``text`` and, where there is one, ``n_chars``, its length.  With
    ``drop_empty``, documents that lose their last word are dropped.

    Null and empty texts stay as they are, and so do rows without a key.  Rows
    that share a key count as one document: of repeated rows all keep the same
    lines.  Keys are integers.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[key].cast("long").alias("doc"), docs["text"].cast("string").alias("text")).where("doc is not null and text is not null")
    gone = saved(spark, repeated_lines(texts, threshold), "repeated-lines")
    gone = gone.groupBy("doc").agg(F.collect_set("line").alias("lines"))
    # Only texts that lose a line go through Python; the row as one column keeps its names apart.
    joined = docs.select(F.struct("*").alias("row"), docs[key].cast("long").alias("doc")).join(gone, "doc", "left")
    hit = F.col("lines").isNotNull()
    ship_package(spark)
    joined = joined.withColumn("left", _without(F.when(hit, F.col("row.text").cast("string")), F.col("lines")))
    if drop_empty:
        joined = joined.where(~hit | F.col("left").rlike(r"\S"))
    changed = {"text": F.col("left"), "n_chars": F.length("left")}
    kept = lambda f: F.col("row")[f.name]
    return joined.select([F.when(hit, changed[f.name].cast(f.dataType)).otherwise(kept(f)).alias(f.name) if f.name in changed else kept(f).alias(f.name) for f in docs.schema])
