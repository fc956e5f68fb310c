"""Hard negatives against all scores computed at once."""

import math

import numpy as np

from dimtrail.llm.hard_negatives import (bit_planes, hard_negatives, inner_products, subset_sums)

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score long"


def expected(rows, anchors):
    sound = [(i, [math.floor(256 * float(np.float32(x))) for x in v], l) for i, v, l in rows
             if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, la in sound:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, l) for i, v, l in sound if i != a)
        for p, i, _ in [s for s in scored if s[2] == la][:5]:
            fit = [s for s in scored if s[2] != la and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit[:5], 1)]
    return sorted(out)


def test_lookups_equal_products():
    rng = np.random.default_rng(1)
    a, c = rng.integers(-300, 300, (7, 24)), rng.integers(-1000, 1000, (50, 24))
    assert (inner_products(subset_sums(a), bit_planes(c)) == c @ a.T).all()
    assert (inner_products(subset_sums(a), bit_planes(c * 0)) == 0).all()


def test_equals_all_scores(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 20))
    rows = []
    for i in range(600):
        v = centres[i % 6] + 0.3 * rng.standard_normal(20)
        rows.append((i, (v / np.linalg.norm(v)).tolist(), int(rng.integers(0, 4)) if i % 3 else i % 6))
    rows += [(i, rows[1][1], i % 3) for i in range(600, 640)]   # one vector many times
    rows += [(700, None, 1), (710, rows[0][1], None), (720, [float("nan")] * 20, 1),
             (730, [None] * 20, 1), (740, [0.0] * 20, 2), (750, rows[0][1][:11], 9),
             (760, [float("inf")] + [0.0] * 19, 1)]
    anchors = set(range(0, 800, 10))
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA).repartition(6)
    asked = table.where("vec_id % 10 = 0").select("vec_id")
    got = hard_negatives(table, asked)
    assert sorted(map(tuple, got.collect())) == expected(rows, anchors)


def test_large_components_repeated_anchors_and_empty_tables(spark):
    rows = [(1, [9000.0, 1.0], 1), (1, [9000.0, 1.0], 1), (2, [8000.0, -1.0], 1), (3, [7000.0, 0.0], 2)]
    table = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)
    one = table.where("vec_id = 1").select("vec_id")
    p, n = 2304000 * 2048000 - 256 * 256, 2304000 * 1792000
    assert [tuple(r) for r in hard_negatives(table, one).collect()] == [(1, 2, 1, 3, p, n)]
    assert hard_negatives(table.limit(0), one).collect() == []
    assert hard_negatives(table, one.limit(0)).collect() == []
