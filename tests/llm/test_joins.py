"""Near-duplicate, search and mixing operators against brute force on rows built here."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from verlake.llm import lines, links, mixing, ngrams, topk, vectors
from verlake.llm.batches import STEP_CONF, BitTable, hashed_words, mixed, saved, shingles


def grams(words, width=5):
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def similar(a, b):
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b) - 1e-9


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies with a word changed, short, empty and null ones."""
    random.seed(11)
    word = lambda: "".join(random.choices("abcdefghij", k=4))
    out = [None, "", "  ", "one two", "One  two"]
    for _ in range(12):
        base = [word() for _ in range(random.randint(20, 90))]
        out += [" ".join(base)] * random.randint(1, 3)
        for _ in range(3):
            other = list(base)
            other[random.randrange(len(other))] = word()
            out.append(" ".join(other))
    return out


def test_ngram_join_equals_brute_force(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    sets = [grams((t or "").lower().split()) for t in texts]
    want = [sum(similar(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    got = {r["doc_id"]: r for r in ngrams.near_duplicates(docs).collect()}
    assert [got[i]["n_links"] for i in range(len(texts))] == want
    kept = {r["doc_id"] for r in ngrams.keep_representatives(docs).collect()}
    assert kept == {r["class_id"] for r in got.values()}
    assert ngrams.near_duplicates(docs.where("false")).count() == 0


def reachable(keys, linked):
    """Smallest key that each key can reach; ``linked`` are pairs of row numbers."""
    least = {k: k for k in keys}
    for _ in keys:
        for i, j in linked:
            least[keys[i]] = least[keys[j]] = min(least[keys[i]], least[keys[j]])
    return least


def test_links_are_kept_where_keys_repeat(spark, texts):
    some = [t for t in texts if t and t.strip()]
    keys = [k % 17 for k in range(len(some))]
    sets = [grams(t.lower().split()) for t in some]
    linked = [(i, j) for i in range(len(some)) for j in range(len(some)) if i != j and similar(sets[i], sets[j])]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in ngrams.near_duplicates(spark.createDataFrame(list(zip(keys, some, strict=True)), "doc_id long, text string")).collect()}
    most = {k: max(sum(i == a for a, _ in linked) for i in range(len(some)) if keys[i] == k) for k in keys}
    assert got == {k: (least, most[k]) for k, least in reachable(keys, linked).items()}

    random = np.random.default_rng(3)
    base = random.normal(size=(40, 16))
    data = base[np.arange(120) % 40] + random.normal(size=(120, 16)) * 0.05
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    keys = [k % 50 for k in range(120)]
    linked = [(i, j) for i, j in np.argwhere(unit @ unit.T >= 0.93).tolist() if i != j]
    frame = spark.createDataFrame([(k, v.tolist(), 1) for k, v in zip(keys, data, strict=True)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in vectors.near_duplicates(frame).collect()}
    most = {k: max(sum(i == a for a, _ in linked) for i in range(120) if keys[i] == k) for k in keys}
    assert got == {k: (least, most[k]) for k, least in reachable(keys, linked).items()}


def test_large_groups_are_compared_in_blocks(spark):
    items = spark.range(100).selectExpr("id div 50 as `group`", "id as item", "1L as weight")
    near = lambda t: np.abs(t["item"].to_numpy()[:, None] - t["item"].to_numpy()) <= 1
    found = links.linked_in_groups(items, near, block=7)
    assert {r["item"]: r["n"] for r in found.groupBy("item").sum("links").toDF("item", "n").collect()} == {i: 2 - (i % 50 in (0, 49)) for i in range(100)}
    assert {(r["item"], r["component"]) for r in links.components(found).collect()} == {(i, i // 50 * 50) for i in range(100)}


def test_repeated_lines_equal_brute_force(spark, texts):
    some = [t for t in texts if t]
    docs = [(k, "\n".join(some[k : k + 3]), "x", 7) for k in range(0, len(some), 2)] + [(900, None, None, 0), (901, "", None, 0), (None, some[8], "y", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, line string, n_chars long")
    seen, want = [], {}
    for key, text, _, _ in docs:
        left = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            tokens = grams(words) if words and key is not None else None
            if not any(similar(tokens, x) for x in seen):
                left.append(line)
            if tokens:
                seen.append(tokens)
        want[key] = None if text is None else "\n".join(left)
    got = lines.remove_repeated_lines(frame)
    assert got.columns == frame.columns and {r["doc_id"]: r["text"] for r in got.collect()} == want


def test_added_names_do_not_clash(spark):
    docs = spark.createDataFrame([(1, "same line here\nother words", 5, "a"), (2, "same line here\nlast", 6, "b")], "doc_id long, text string, doc long, lines string")
    docs = docs.withColumns({"left": F.lit(1), "row": F.lit(2), "copies": F.lit(3), "taken": F.lit(4), "source": F.lit("x")})
    got = lines.remove_repeated_lines(docs)
    assert got.columns == docs.columns and {r["doc_id"]: (r["text"], r["doc"], r["left"]) for r in got.collect()} == {1: ("same line here\nother words", 5, 1), 2: ("last", 6, 1)}
    mixed = mixing.mixed_documents(docs, share=2.0)
    assert mixed.columns == docs.columns and mixed.count() == 4


def test_many_repeated_lines_in_one_text(spark):
    docs = spark.createDataFrame([(1, "the same line\n" * 60_000 + "end")], "doc_id long, text string")
    assert lines.remove_repeated_lines(docs).first()["text"] == "the same line\nend"


def test_signatures_bound_the_difference():
    random.seed(5)
    for _ in range(200):
        a, b = ({random.getrandbits(40) for _ in range(random.randint(1, 60))} for _ in range(2))
        b |= set(random.sample(sorted(a), len(a) // 2))
        x, y = lines._signatures(np.array([*a, *b], np.uint64), np.array([0, len(a), len(a) + len(b)])).tolist()
        assert ((x ^ y) & 0xFFFFFFFF).bit_count() <= len(a ^ b)


def test_a_common_line_does_not_meet_in_one_task(spark):
    docs = spark.createDataFrame([(k, "one very common line of text") for k in range(1000)], "doc long, text string").coalesce(1)
    tokens = lines._tokens(docs, lines._token_rarity(docs), 0.8)
    assert max(r["count"] for r in tokens.groupBy("token").count().collect()) < 10
    assert lines.repeated_lines(docs).count() == 999


def test_token_rows_move_in_few_values(spark, texts):
    docs = spark.createDataFrame(list(enumerate(t for t in texts * 20 if t)), "doc long, text string").coalesce(1)
    rarity = lines._token_rarity(docs)
    rows = [tuple(r) for r in lines._tokens(docs, rarity, 0.8).collect()]
    packed = lines._tokens(docs, rarity, 0.8, parts=8).collect()
    assert len(packed) <= 8 < len(rows)
    assert sorted(rows) == sorted(r for p in packed for r in np.frombuffer(p["rows"], lines.TOKEN_ROW).tolist())
    assert all(token % 8 == p["part"] for p in packed for token in np.frombuffer(p["rows"], lines.TOKEN_ROW)["token"])


def test_lines_of_a_large_part_all_meet():
    random = np.random.default_rng(3)
    rows = np.zeros(3000, lines.TOKEN_ROW)
    rows["doc"] = random.permutation(3000)
    rows["token"] = random.integers(0, 12, 3000) * random.integers(0, 2, 3000)
    rows["place"] = random.integers(-2, 3, 3000)
    batch = next(lines._packed([pa.RecordBatch.from_pydict({c: rows[c] for c in lines.TOKEN_ROW.names})], 4))
    pieces = [(part, value[a : a + 640]) for part, value in zip(*(c.to_pylist() for c in batch.columns), strict=True) for a in range(0, len(value), 640)]
    packed = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*pieces, strict=True)], ["part", "rows"])
    for pack in (10, 100, 10_000):
        got = [r for b in lines._met([packed], 4, pack) for r in b.to_pylist()]
        for kind in (-2, -1, 0):
            for token in range(12):
                docs = sorted(rows["doc"][(rows["token"] == token) & (np.minimum(rows["place"], 0) == kind)].tolist())
                here = [r for r in got if r["token"] == token and min(r["place"], 0) == kind]
                if kind < 0:
                    assert sorted(r["doc"] for r in here) == docs[kind + 2 :]
                else:
                    # Every two lines meet: as a row, or because the earlier one has a row of its own.
                    assert all(r["first_doc"] <= r["doc"] for r in here) and {r["doc"] for r in here} >= set(docs[1:])
                    assert docs[0] in {r["doc"] for r in here} or {r["first_doc"] for r in here} <= {docs[0]}


def test_texts_of_two_or_three_words():
    for n in range(6):
        value, row, _ = hashed_words(pa.array([" ".join("abcdef"[:n])]))
        assert len(shingles(value, row, 5)[0]) == min(n, 1)


def test_equal_lines_are_told_by_whole_tokens():
    # Two sets that differ only below the 40 bits kept for the join, and one with a token repeated.
    token = np.array([5 << 24, (5 << 24) + 1, 5 << 24, 5 << 24], np.uint64)
    a, b, c = lines._set_hashes(token, np.array([0, 1, 2, 2]), np.array([1, 1, 1]))
    assert a != b and a == c


def test_vectors_link_within_their_label_only(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(6, 16))
    data = [(base[k % 6] + random.normal(size=16) * 0.05).tolist() for k in range(120)]
    rows = [(k, v, k % 2) for k, v in enumerate(data)] + [(200, data[0], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, data[0], None), (205, [None, 1.0], 0), (206, [], 0)]
    got = {r["vec_id"]: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_rows=30).collect()}
    good = [(k, np.array(v) / np.linalg.norm(v), x) for k, v, x in rows if k <= 200]
    want = {k: sum(j != k and x == y and v @ w >= 0.93 for j, w, y in good) for k, v, x in good}
    assert sum(got[k]["n_links"] for k in want) >= 0.9 * sum(want.values()) and all(got[k]["n_links"] <= n for k, n in want.items())
    assert all(got[k]["n_links"] == 0 and got[k]["component_id"] == k for k in range(201, 207))


def test_vectors_link_across_many_cells(spark):
    random = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base = unit(random.normal(size=(2000, 64)))
    data = unit(np.concatenate([base, base + 0.38 * unit(random.normal(size=base.shape))]))
    want = (data @ data.T >= 0.93).sum(1) - 1
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(data)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in vectors.near_duplicates(table, cell_rows=16, sample_rows=1000).collect()}
    found = np.array([got[k] for k in range(len(data))])
    assert want.sum() > 3000 and (found <= want).all() and found.sum() >= 0.995 * want.sum()


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(4)
    data = np.round(random.normal(size=(300, 8)), 1)
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(500, None), (501, [float("inf")] * 8), (502, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.search(table, table.where("vec_id % 50 = 0"), k=5, part_rows=70, query_rows=3)
    whole = np.floor(data * 1024).astype(int)
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[k]), k) for k in range(300) if k != q)[:5]
        want |= {(q, n, k, -s) for n, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_mix_meets_its_targets(spark):
    sources = ["a", "b", "c", None]
    rows = [(k, "w " * (k % 37), sources[k % 7 % 4]) for k in range(4000)] + [(5000, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, bucket_rows=500).toPandas()
    assert len(mix) == len(rows) and mix.copies.max() <= 2
    total = mix.assign(taken=mix.copies * mix["size"], source=mix.source.fillna("~")).groupby("source").agg({"taken": "sum", "target": "max", "source_size": "max"})
    assert total.target.sum() == pytest.approx(1.5 * mix["size"].sum()) and (total.target <= 2 * total.source_size + 1e-6).all()
    assert (abs(total.taken - total.target) <= 0.02 * total.target).all()
    assert mixing.mixed_documents(docs, bucket_rows=500).count() == mix.copies.sum()
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_mix_keeps_rows_without_a_key(spark):
    docs = spark.createDataFrame([(None, "a b c", "x", 1), (None, "a b c", "x", 2), (7, "a b c", "x", 3), (7, "a b c", "x", 4)], "doc_id long, text string, source string, taken_id long")
    mixed = mixing.mixed_documents(docs, share=2.0)
    assert mixed.columns == docs.columns
    assert sorted(r["taken_id"] for r in mixed.collect()) == [1, 1, 2, 2, 3, 3, 4, 4]


def test_written_steps_leave_no_shuffle_files_and_keep_the_session(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\d+_0\.data", disk.getAllFiles().mkString(" ")))
    before, settings = shuffled(), {k: spark.conf.get(k, None) for k in STEP_CONF}
    out = saved(spark, spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    # Spark removes them in the background.
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before
    assert {k: spark.conf.get(k, None) for k in STEP_CONF} == settings
    assert out.count() == 10


def test_key_table_lets_few_other_keys_pass(spark):
    keys = lambda part: mixed(part.column("id").to_numpy().astype(np.uint64))
    table = BitTable(spark.range(1000), keys, bits=14)
    assert table.has(mixed(np.arange(1000, dtype=np.uint64))).all()
    assert table.has(mixed(np.arange(1000, 101_000, dtype=np.uint64))).mean() < 0.03
