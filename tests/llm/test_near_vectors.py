import numpy as np

from dimtrail.llm.near_vectors import descend, near_vector_groups
from tests.llm.test_near_text import brute_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_and_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    seeds = rng.standard_normal((150, 24))
    wide = seeds[0] + 0.02 * rng.standard_normal((60, 24))   # more links than a list holds
    pairs = seeds[1:40] + 0.03 * rng.standard_normal((39, 24))
    vectors = np.concatenate([seeds, wide, pairs, seeds[:3], seeds[:3], 2 * seeds[5:6]])
    vectors = vectors.astype(np.float32).astype(float)
    rows = [(int(i), v.tolist(), 1) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    odd = [(1000, None, 1), (1001, [0.0] * 24, 1), (1002, [float("nan")] * 24, 1),
           (1003, [None] * 24, None), (1004, [], 1), (1005, [float("inf")] + [0.0] * 23, 1)]
    got = {r["vec_id"]: r for r in
           near_vector_groups(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    near = {(a, b) for a in unit for b in unit if a != b and unit[a] @ unit[b] >= 0.95}
    want = brute_components(list(unit), lambda a, b: (a, b) in near)
    for i in unit:
        assert got[i]["n_links"] == sum((i, j) in near for j in unit)
        assert got[i]["component_id"] == want[i] and got[i]["kept"] == (want[i] == i)
    assert all(tuple(got[i])[1:] == (0, i, True) for i, _, _ in odd)


def test_single_vector_and_empty_table(spark):
    one = spark.createDataFrame([(4, [1.0, 2.0], 1)], SCHEMA)
    assert [tuple(r) for r in near_vector_groups(one).collect()] == [(4, 0, 4, True)]
    assert near_vector_groups(one.limit(0)).collect() == []


def test_links_between_tight_clusters(spark):
    rng = np.random.default_rng(5)
    axes = np.linalg.qr(rng.standard_normal((48, 48)))[0]
    # Cosines are about 0.99 inside each cluster of 15 and 0.96 across the two.
    centres = [axes[0] + 0.125 * axes[1], axes[0] - 0.125 * axes[1]]
    tight = [c + 0.1 * axes[2 + i] for c in centres for i in range(15)]
    vectors = np.concatenate([tight, rng.standard_normal((300, 48))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    got = {r["vec_id"]: tuple(r)[1:] for r in
           near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, l int"))
           .collect()}
    assert all(got[i] == (29, 0, i == 0) for i in range(30))
    assert all(got[i] == (0, i, True) for i in range(30, 330))


def test_full_lists_are_made_longer(spark):
    """Groups of 20 and 30 end up in lists; only the group of 60 is left for the whole table."""
    rng = np.random.default_rng(7)
    groups = [20] * 30 + [30] * 5 + [60]
    vectors = np.concatenate([c + 0.02 * rng.standard_normal((n, 32)) for n, c in
                              zip(groups, rng.standard_normal((len(groups), 32)))])
    points = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                                   "id long, vec array<double>, copies long")
    lists, marked = descend(points, 0.95, 0.98)
    full = {r["id"] for r in marked.where("full").collect()}
    assert full == set(range(len(vectors) - 60, len(vectors)))
    size = np.repeat(groups, groups)
    for r in lists.collect():
        if r["src"] not in full:
            assert sum(n["link"] for n in r["near"]) == size[r["src"]] - 1
