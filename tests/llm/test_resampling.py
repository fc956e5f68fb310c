"""Importance resampling against a plain computation with one loop per text."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from dimtrail.llm.hashed_ngrams import crc32
from dimtrail.llm.resampling import cutoff, resampled

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, id string"


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(g.encode()) % 10000 for g in grams]


def expected(docs, target, percent=25):
    found = {d: features(t) for d, t in docs}
    s = Counter(b for _, f in found.values() for b in f)
    t = Counter(b for x in target for b in features(x)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    out, pool = {}, []
    for d, (n, f) in found.items():
        total = sum(math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000))))
                    for b in f)
        weight = total // len(f) if f else 0
        h = int(sha256(f"7:{d}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[d] = [d, len(f), weight, score, None]
        if n >= 20:
            pool.append((-score, d))
    for rank, (_, d) in enumerate(sorted(pool)[:percent * len(pool) // 100], 1):
        out[d][4] = rank
    return sorted(map(tuple, out.values()))


def made_up_texts():
    rng = np.random.default_rng(3)
    words = ["Tea", "naïve", "straße", "x1", "ß", "日本", "Don't", "a", "B", "w" * 200]
    for i in range(300):
        n = int(rng.integers(0, 60))
        yield i, " ".join(rng.choice(words, n)) + rng.choice(["", ".", "Tea"])
    yield from [(300, None), (301, ""), (302, "... !"), (303, "ab " * 9000), (304, "z" * 100_000)]


def test_equals_plain_computation(spark):
    docs = list(made_up_texts())
    target = ["tea tea straße x1", None, "", "Tea B"]
    got = resampled(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA).repartition(5),
                    spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(docs, target)


def test_repeated_rows_nulls_and_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    assert resampled(spark.createDataFrame([], SCHEMA), target).collect() == []
    text = "one two three four five " * 5
    rows = [(1, text, "", "")] * 5 + [(None, text, "", "")] * 3
    got = resampled(spark.createDataFrame(rows, SCHEMA), target, percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4] and len(got) == 8


@pytest.mark.parametrize("wanted", [1, 77, 500, 999, 1000])
def test_cutoff_among_ties(spark, wanted):
    rows = spark.range(1000).selectExpr("id", "id % 7 AS score", "id AS line")
    order = sorted((-(i % 7), i) for i in range(1000))
    score, i, _ = cutoff(rows, wanted, 1000)
    assert (-score, i) == order[wanted - 1]


def test_crc_goes_on_from_earlier_bytes():
    data = np.frombuffer(b"abc" * 100, np.uint8)
    first = crc32(data, np.array([0, 3]), np.array([2, 290]))
    assert first.tolist() == [zlib.crc32(b"ab"), zlib.crc32((b"abc" * 100)[3:293])]
    assert crc32(data, np.array([2]), np.array([1]), first[:1]).tolist() == [zlib.crc32(b"abc")]
