import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as ReferenceTokenizer

from dimtrail.llm.jobs import tokenizer_file
from dimtrail.llm.mixing import cycled_weights, mix, mixed_copies, share_out
from dimtrail.llm.packing import Limits, Packer, Tokenizer, pack_documents

DOCS = "doc_id long, text string, source string"


def brute_targets(sizes, weights, total_rate=1.5, most=2.0):
    """Share out by weight, cap, and share the excess again until no source is above."""
    left, full = total_rate * sum(sizes), set()
    while True:
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        rest = left - sum(most * sizes[i] for i in full)
        over = {i for i, w in enumerate(weights)
                if i not in full and weight and rest * w / weight > most * sizes[i]}
        if not over:
            return [most * s if i in full else rest * weights[i] / weight
                    for i, s in enumerate(sizes)]
        full |= over


@pytest.mark.parametrize("sizes", [[10, 900, 40, 40, 7, 300], [5, 5, 5], [0, 10, 10], [100]])
def test_targets_equal_repeated_sharing(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]
    table = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r["source"]: r["target"] for r in share_out(cycled_weights(table, (5, 2, 1))).collect()}
    want = brute_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))])
    assert [got[n] for n in names] == pytest.approx(want)


def test_taken_words_come_near_the_targets_and_reruns_agree(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', 1 + cast(id % 37 as int))").alias("text"),
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 4)).alias("source"))
    copies = mixed_copies(docs)
    rows = copies.join(docs, "doc_id").groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_copies")).alias("taken"), F.first("target").alias("target"))
    for r in rows.collect():
        assert abs(r["taken"] - r["target"]) <= 40
    assert sorted(copies.collect()) == sorted(mixed_copies(docs).collect())
    assert copies.agg(F.max("n_copies")).first()[0] <= 2
    mixed = {r["doc_id"]: r["count"] for r in mix(docs).groupBy("doc_id").count().collect()}
    assert mixed == {r["doc_id"]: r["n_copies"] for r in copies.collect() if r["n_copies"]}


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, "x y", "a"), (3, "x y", "a"),
                                  (None, "z", None)], DOCS)
    rows = mixed_copies(docs).collect()
    assert len(rows) == 5 and {r["size"] for r in rows} == {0, 1, 2}
    assert mix(docs).columns == docs.columns
    assert mixed_copies(docs.limit(0)).collect() == []


def test_token_ids_equal_the_tokenizers_library():
    with open(tokenizer_file(), encoding="utf-8") as f:
        ours = Tokenizer(f.read())
    theirs = ReferenceTokenizer.from_file(tokenizer_file())
    for text in ["It's  two   spaces", " lead and trail ", "a\n b \nc\t\td", "é ü 漢字 🙂🙂", "x  y",
                 "don't 12 345,6 !!", "tab\t end", " ", "\n", "a" * 3000, "one two one two",
                 "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>\n c", "<|endoftext| >"]:
        ids = np.frombuffer(ours.ids(text), "<u4").tolist()
        assert ids == theirs.encode(text, add_special_tokens=False).ids, text


def test_sequences_hold_all_ids_within_every_limit():
    rng = np.random.default_rng(5)
    limits = Limits(tokens=64, segments=3, loss_tokens=40)
    examples = [(i, 0, np.arange(n), int(n * rng.random()))
                for i, n in enumerate(rng.integers(1, 150, 200))]
    packer = Packer(limits, 0)
    rows = packer.pack(examples[:120], False) + packer.pack(examples[120:], True)
    sequences = {}
    for doc, start, ids, sequence, offset in rows:
        assert ids.tolist() == list(range(start, start + len(ids)))
        sequences.setdefault(sequence, []).append((offset, len(ids), start, examples[doc][3]))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 64 and len(parts) <= 3
        assert sum(max(0, s + n - max(s, prompt)) for _, n, s, prompt in parts) <= 40
    assert sum(len(r[2]) for r in rows) == sum(len(e[2]) for e in examples)


@pytest.mark.parametrize("length", [1, 3, 7])
def test_many_short_documents_fill_their_sequences_quickly(length):
    n = (1 << 20) // length
    began = time.monotonic()
    rows = Packer(Limits(), 0).pack([(i, 0, np.arange(length), 0) for i in range(n)], True)
    assert time.monotonic() - began < 30
    held = np.bincount([r[3] for r in rows], [len(r[2]) for r in rows])
    assert held.sum() == n * length
    assert all(int(h) == 2048 or int(h).bit_count() == 1 for h in held) and (held < 2048).sum() < 12


def test_packed_documents_read_back(spark):
    texts = ["word " * 3000, None, "", "short one", "short one", "ü" * 500]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS).repartition(2)
    rows = pack_documents(docs, tokenizer_file()).collect()
    theirs = ReferenceTokenizer.from_file(tokenizer_file())
    for i, text in enumerate(texts):
        parts = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in parts), "<u4").tolist()
        assert ids == theirs.encode(text or "", add_special_tokens=False).ids + [1]
        assert {r["doc_tokens"] for r in parts} == {len(ids)}
    lengths = {}
    for r in rows:
        lengths[r["sequence_id"]] = lengths.get(r["sequence_id"], 0) + r["length"]
    assert all(n == 2048 or n.bit_count() == 1 for n in lengths.values())
    assert pack_documents(docs.limit(0), tokenizer_file()).collect() == []
    assert os.path.basename(tokenizer_file()).endswith(".json")
