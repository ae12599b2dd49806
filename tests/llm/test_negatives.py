"""Hard-negative mining against brute force."""

import numpy as np
from pyspark.sql import functions as F

from verlake.llm.negatives import MultiIndex, mine_negatives


def test_cells_come_in_order_of_their_bounds():
    random = np.random.default_rng(1)
    index = MultiIndex(4, (np.zeros((5, 2)),) * 2, (np.zeros(5),) * 2, random.integers(0, 2, (5, 5)))
    first, second = random.normal(size=(2, 5))
    found = list(index.cells(first, second))
    want = sorted((first[i] + second[j] for i, j in np.argwhere(index.sizes)), reverse=True)
    assert [x[0] for x in found] == want


def test_negatives_equal_brute_force(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(6, 9))
    data = np.round(np.concatenate([centres[k % 6] + 0.6 * random.normal(size=9) for k in range(600)]).reshape(600, 9), 1)
    data[50:150] = data[50]  # a large group of copies
    rows = [(k, v.tolist(), k % 4) for k, v in enumerate(data)]
    odd = [(700, None, 1), (720, [None, 1.0], 1), (740, [float("nan")] * 9, 1), (760, [1.0] * 9, None), (None, [1.0] * 9, 1), (780, [0.0] * 9, 9), (800, [], 2), (0, rows[0][1], 0)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, weights string, target int")
    whole = {k: (np.floor(256 * np.array(v)).astype(int), x) for k, v, x in rows} | {780: (np.zeros(9, int), 9), 800: (np.zeros(9, int), 2)}
    want = set()
    for a in range(0, 801, 20):
        if a in whole:
            scores = sorted((-int(whole[a][0] @ v), k, x) for k, (v, x) in whole.items() if k != a)
            for p, positive, _ in [s for s in scores if s[2] == whole[a][1]][:5]:
                window = [(-s, k) for s, k, x in scores if x != whole[a][1] and -80 * p <= -100 * s <= -100 * p][:5]
                want |= {(a, positive, n, k, -p, s) for n, (s, k) in enumerate(window, 1)}
    got = mine_negatives(table, F.col("vec_id") % 20 == 0, cell_rows=6, near_rows=30)
    assert len(want) > 500 and {tuple(r) for r in got.collect()} == want
    assert mine_negatives(table, F.lit(False)).count() == 0 and mine_negatives(table.where("false"), F.lit(True)).count() == 0
