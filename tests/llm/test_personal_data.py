"""Personal data: all result columns against a plain computation, and both ways to mark terms."""

import re
from hashlib import sha256

import pytest

from dimtrail.llm import batches, personal_data
from dimtrail.llm.jobs import personal_data_in_documents

# All addresses and numbers are made up for the test.
TEXTS = ["Zorblat writes from z.orb@mail.example today", "ask Zorblat at z.orb@mail.example, please",
         "old friend Zorblat: z.orb@mail.example", "Zorblat sent z.orb@mail.example a card",
         "no address here but ZORBLAT and İzorblat", "call +49 (30) 1234-5678 or 10.0.0.255, not 10.0.0.256",
         "4111 1111 1111 1111 and 4111 1111 1111 1112", None, "", "x" * 50_000 + "@a.b"] + [
         f"plain words number {i} about nothing much" for i in range(60)]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def made(spark, folder):
    rows = [(i, t, "a") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, held string").repartition(3).write.parquet(
        f"{folder}/documents.parquet")


@pytest.mark.parametrize("sent", [500_000, 0])
def test_all_columns(spark, work_dir, monkeypatch, sent):
    monkeypatch.setattr(personal_data, "TERMS_SENT", sent)
    made(spark, work_dir)
    got = {r["doc_id"]: r for r in personal_data_in_documents(spark, work_dir).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = [f"email:{m.start()}:{m.end()}" for m in EMAIL.finditer(text or "")]
        spans += {5: ["phone:5:23", "ip:27:37"], 6: ["card:0:19"]}.get(i, [])
        assert got[i]["base_sha256"] == sha256(",".join(spans).encode()).hexdigest(), i
        assert [got[i][f"n_{k}"] for k in personal_data.KINDS] == [
            sum(s.startswith(k) for s in spans) for k in personal_data.KINDS]
        name = (text or "").lower().find("zorblat")
        marked = [s for s in got[i]["spans"].split(",") if s and s not in spans]
        assert marked == ([f"removed:{name}:{name + 7}"] if 0 <= name and i < 5 else []), i


def test_marking_terms_shuffles_no_text(spark, work_dir):
    made(spark, work_dir)
    docs = spark.read.parquet(f"{work_dir}/documents.parquet")
    for found in (personal_data.personal_spans(docs), personal_data.sanitised(docs)):
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == len(TEXTS)


@pytest.mark.parametrize("size,left", [("64m", "4194304b"), ("100k", "100k"), ("7b", "7b")])
def test_batch_size_with_units(spark, size, left):
    before = spark.conf.get(batches.BATCH)
    try:
        spark.conf.set(batches.BATCH, size)
        batches.bounded_batches(spark.range(1))
        assert spark.conf.get(batches.BATCH) == left
    finally:
        spark.conf.set(batches.BATCH, before)
