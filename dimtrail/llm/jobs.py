"""Jobs over a folder of Parquet tables: each applies one operator to its whole table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html), ``benchmark`` (text) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm.batches import bounded_batches
from dimtrail.llm.chat import formatted_conversations, read_turns, unescape
from dimtrail.llm.html_text import extracted_text
from dimtrail.llm.language import held_out, language_samples, predicted_language
from dimtrail.llm.licences import licence_notices
from dimtrail.llm.mixing import mixed_copies
from dimtrail.llm.near_text import near_text_groups
from dimtrail.llm.near_vectors import near_vector_groups
from dimtrail.llm.packing import pack_documents
from dimtrail.llm.personal_data import KINDS, personal_spans
from dimtrail.llm.quality import judged
from dimtrail.llm.resampling import resampled
from dimtrail.llm.text_classifier import rated


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_text_groups(table(spark, folder, "documents"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_spans(table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    rank = F.array(*[F.lit(k) for k in (*KINDS, "general", "removed")])
    ordered = F.transform(F.sort_array(F.transform(F.concat("spans", "terms"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))), lambda s: s)
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(ordered).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens, with a check sum of ids."""
    packed = pack_documents(table(spark, folder, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return licence_notices(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_vector_groups(table(spark, folder, "embeddings"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    return mixed_copies(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read turns and loss-bearing texts back from the output."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def read_back(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        from hashlib import sha256
        rows = []
        for text, marked in zip(texts, spans):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in marked)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), sha256(said.encode()).hexdigest(), len(loss),
                         sha256(loss.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return (formatted_conversations(turns)
            .select("conv_id", read_back("formatted", "loss_spans").alias("d"),
                    F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "d.*", "formatted_chars"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document; texts labelled as good are the trusted target."""
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return judged(table(spark, folder, "documents"), good)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return (bounded_batches(table(spark, folder, "pages")).select("page_id", "url", extracted_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out quarter."""
    docs = table(spark, folder, "documents")
    samples = language_samples(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        predicted_language("text", samples).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the drawn quarter."""
    return resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Score of every document, learned from the labels of four fifths of the ids."""
    left_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, folder, "labels").where(~left_out).select("doc_id", F.expr("quality = 1"))
    return (rated(table(spark, folder, "documents"), labels)
            .select("doc_id", left_out.alias("held_out"), "score",
                    (F.col("score") >= least).cast("int").alias("predicted")))
