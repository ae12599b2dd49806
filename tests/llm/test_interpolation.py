"""Interpolated n-gram scores against counting in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from verlake.llm import interpolation


@pytest.fixture
def docs(spark):
    """Made-up texts over few words, with odd white space, odd letters, an empty text and a null."""
    random.seed(4)
    words = ["the", "The", "cat", "sat", "été", "Été", "on", "mat.", "x y", "日本"]
    texts = [random.choice([" ", "\n", "\t "]).join(random.choices(words, k=random.randint(1, 30))) for _ in range(120)] + ["", None, "  ", "unseen words"]
    rows = [(k, t, "c") for k, t in enumerate(texts)] + [(None, "the cat", "c"), (3, "the cat", "c")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, part string")


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["</s>"]


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_plain_counting(docs, monkeypatch, order):
    rows, frame = docs
    random.seed(1)
    weights = np.random.default_rng(2).random((64 * order, order + 1))
    monkeypatch.setattr(interpolation, "learn_weights", lambda events, order: weights)
    trained = lambda k: k is not None and k % 3 != 0 and k < 120
    counts, texts = Counter(), 0
    for k, text, _ in rows:
        if trained(k):
            texts += 1
            t = ["<s>"] * order + tokens(text)
            for n in range(1, order + 1):
                counts.update(tuple(t[i - n + 1 : i + 1]) for i in range(order, len(t)))
    total = sum(n for g, n in counts.items() if len(g) == 1)
    vocabulary = sum(len(g) == 1 for g in counts)
    want = []
    for k, text, _ in rows:
        t = ["<s>"] * order + tokens(text)
        base = score = 0
        for i in range(order, len(t)):
            c = counts[(t[i],)]
            base += math.log10((c + 1) / (total + vocabulary + 1))
            share, level = [1 / (vocabulary + 1), c / total] + [0.0] * (order - 1), 0
            for n in range(1, order):
                history = tuple(t[i - n : i])
                seen = texts if set(history) == {"<s>"} else counts[history]
                if seen:
                    share[n + 1], level = counts[(*history, t[i])] / seen, 64 * n + int(math.log2(seen))
            score += math.log10(sum(share * weights[level]))
        want.append((k if k is not None else -1, len(t) - order, sum(counts[(w,)] > 0 for w in t[order:]), total, base, score))
    got = interpolation.score_texts(frame, (F.col("doc_id") % 3 != 0) & (F.col("doc_id") < 120), order=order, part_bytes=500).collect()
    got = sorted((-1 if r[0] is None else r[0], *tuple(r)[1:]) for r in got)
    assert len(got) == len(want)
    for a, b in zip(got, sorted(want), strict=True):
        assert a == pytest.approx(b)


def test_mixture_weights_are_recovered():
    random = np.random.default_rng(3)
    # Words drawn from a known mix: uniform, by frequency, and after their history.
    true = np.array([0.1, 0.3, 0.6])
    words = 50
    single, after = random.dirichlet(np.full(words, 0.3)), random.dirichlet(np.full(words, 0.1))
    drawn = random.choice(words, 40_000, p=true @ np.stack([np.full(words, 1 / words), single, after]))
    step = lambda p: round(interpolation.STEPS * math.log2(p * words)) if p > 1e-300 else None
    events = [(70, (step(single[w]), step(after[w])), n) for w, n in Counter(drawn.tolist()).items()]
    weights = interpolation.learn_weights(events, 2)
    assert weights[70] == pytest.approx(true, abs=0.03)
    assert weights.sum(1) == pytest.approx(1) and (weights[:64, 2] == 0).all()


def test_held_out_text_scores_better_than_by_single_words(spark):
    random.seed(6)
    follow = {w: random.choices(range(60), k=3) for w in range(60)}
    texts = []
    for _ in range(400):
        w, out = random.randrange(60), []
        for _ in range(40):
            out.append(f"w{w}")
            w = random.choice(follow[w])
        texts.append(" ".join(out))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = interpolation.score_texts(frame, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").agg(F.avg("score"), F.avg("base_score")).first()
    assert got[0] > 0.5 * got[1]
    assert interpolation.score_texts(frame.where("false"), F.lit(True)).count() == 0
    untrained = interpolation.score_texts(frame, F.lit(None).cast("boolean")).first()
    assert untrained["train_tokens"] == 0 and untrained["base_score"] == 0
