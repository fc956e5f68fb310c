"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder) and works on all rows that the stage before it kept.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm.jobs import table, tokenizer_file
from dimtrail.llm.joins import measured
from dimtrail.llm.language import UNKNOWN, held_out, language_samples, predicted_language
from dimtrail.llm.mixing import mix
from dimtrail.llm.near_text import near_text_groups
from dimtrail.llm.packing import pack_documents
from dimtrail.llm.personal_data import sanitised
from dimtrail.session import shared_work_dir


def label_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's predicted language; drop texts that have none."""
    samples = language_samples(docs.where(~held_out()))
    found = docs.withColumn("lang", predicted_language("text", samples)["lang"])
    return found.where(F.col("lang") != UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows without an id, and different texts under one id, get ids of their own from 2 ** 62 on
    while groups are formed, so each group keeps one row and unlike texts stay apart.
    """
    own = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text",
                       own.alias("own"))
    repeated = measured(rows.where("doc_id IS NOT NULL").groupBy("doc_id")
                        .agg(F.min("own").alias("first"), F.count("*").alias("n"))
                        .where("n > 1").select("doc_id", "first"))
    rows = rows.join(repeated, "doc_id", "left").withColumn("row_id", F.when(
        F.col("doc_id").isNull() | (F.col("first") != F.col("own")), F.col("own")).otherwise(F.col("doc_id")))
    copies = near_text_groups(rows, "row_id").where("row_id != component_id").select("row_id")
    kept = rows.join(measured(copies.distinct(), rows=1_000_000), "row_id", "left_anti")
    plain = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (kept.where(plain).select("row.*")
            .unionByName(kept.where(~plain).dropDuplicates(["row_id"]).select("row.*")))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take personal data and terms that disclose it out of the texts."""
    return sanitised(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("label_languages", label_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_personal_data", remove_personal_data),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables.

    Each stage but the last is written to the shared work folder and read again, so that a
    lost executor costs no more than tasks of the stage at hand.
    """
    docs = table(spark, folder, "documents")
    work = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return STAGES[-1][1](spark, docs, folder)
