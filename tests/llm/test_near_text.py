import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dimtrail.llm.components import connected_components
from dimtrail.llm.near_text import fingerprint, near_text_groups, spanning_links


def brute_components(ids, linked):
    """Smallest id reachable from each id, by following every link."""
    found = {}
    for start in sorted(ids):
        if start in found:
            continue
        stack, found[start] = [start], start
        while stack:
            here = stack.pop()
            for other in ids:
                if other not in found and linked(here, other):
                    found[other] = start
                    stack.append(other)
    return found


def test_fingerprint_takes_bits_set_in_over_half_of_the_shingles():
    text = "The quick\tBROWN fox \n jumps over the lazy dog é"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 4) == want
    assert fingerprint("one two", 4) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None, 4) == fingerprint(" \n ", 4) == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_links_join_what_brute_force_joins(radius):
    rng = random.Random(radius)
    groups = [[rng.getrandbits(64)] for _ in range(5)]
    for g in groups:
        for _ in range(rng.choice([0, 3, 90])):
            g.append(rng.choice(g) ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(7))))
    prints = np.array([p for g in groups for p in g], np.uint64)
    bucket = np.array([i // 2 for i, g in enumerate(groups) for _ in g])
    links = spanning_links(prints, bucket, radius)
    rows = list(range(len(prints)))
    near = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    got = brute_components(rows, lambda a, b: (a, b) in near)
    want = brute_components(rows, lambda a, b: bucket[a] == bucket[b] and (
        int(prints[a]) ^ int(prints[b])).bit_count() <= radius)
    assert got == want and len(links) == len(rows) - len(set(want.values()))


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(120):
        words = rng.choices(vocabulary, k=60) if i % 3 == 0 else list(base)
        base = words
        if i % 3 == 1:
            words = [*words[:-1], "changed"]
        rows.append((i * 7 % 120, " ".join(words), "clash"))
    rows += [(500, None, "x"), (501, "", "x"), (502, " \n", None), (503, "only two", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r["doc_id"]: r for r in near_text_groups(docs).collect()}
    prints = {i: fingerprint(t, 4) for i, t, _ in rows}
    want = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert all(r["fingerprint"] == f"{prints[i]:016x}" for i, r in got.items())
    assert want[502] == 500


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e")], schema)
    assert [r["component_id"] for r in near_text_groups(docs).collect()] == [1, 1, 1]
    assert near_text_groups(spark.createDataFrame([], schema)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(1, 60).select((F.col("id") - 1).alias("a"), F.col("id").alias("b"))
    star = spark.range(101, 160).select(F.col("id").alias("a"), F.lit(100).cast("long").alias("b"))
    odd = spark.createDataFrame([(7, 7), (None, 3)], "a long, b long")
    got = dict(connected_components(chain.unionByName(star).unionByName(odd)).collect())
    assert got == {i: 0 for i in range(60)} | {i: 100 for i in range(100, 160)}


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    from corpus_pipeline import drop_near_duplicates
    a, b, c = (" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "green", "blue"))
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (3, c), (None, "x y z"), (None, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (3, b), (3, c), (None, "x y z")], key=str)


def test_pipeline_keeps_extra_columns_whatever_their_names(spark):
    from corpus_pipeline import drop_near_duplicates
    text = "one two three four five six seven eight"
    rows = [(1, text, "a", 7, "k"), (2, text, "b", 8, "l"), (3, "quite another text of other words", "c", 9, "m"),
            (3, "a third one with the same id", "d", 10, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string, row_id int, own string")
    got = drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [rows[0], *sorted(rows[2:])]
