"""Mix sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimtrail.llm.joins import measured
from dimtrail.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 1024   # parts of the hash range in which a source's cut-off is looked up


def word_count(text: str = "text") -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by code point, null last."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(cycle, nth % len(weights)))


def share_out(sizes: DataFrame, total_rate: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target``: ``total_rate`` times all sizes, shared by weight.

    No source gets more than ``most`` times its size; the excess goes to the others by weight
    until none is above.  Sources are taken in the order in which a growing share per unit of
    weight fills them up, so one running sum finds the share at which the total is used up.
    """
    cap = F.lit(most) * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(total_rate) * F.sum("source_size").over(whole) - F.coalesce(
        F.sum(cap).over(before), F.lit(0.0))
    share = left / F.sum("weight").over(after)
    return (sizes.withColumn("share", share)
            .withColumn("full", cap / F.col("weight") <= F.col("share"))
            .withColumn("share", F.first(F.when(~F.col("full"), F.col("share")), True).over(whole))
            .withColumn("target", F.when(F.col("full"), cap)
                        .otherwise(F.col("share") * F.col("weight")))
            .drop("share", "full", "weight"))


def _position(doc_id: str, seed: int) -> Column:
    """A document's place in [0, 1), from the hash of its id and the seed."""
    return F.expr(f"pmod(xxhash64({seed}, `{doc_id}`), {1 << 52}L) / {float(1 << 52)}D")


def mixing_plan(sized: DataFrame, weights: tuple[float, ...], total_rate: float, most: float
                ) -> DataFrame:
    """One row per source: source_size, target, whole copies and hash cut-off of one more copy.

    ``sized`` has source, size and position.  The repetition rate is target / source_size.  Its
    whole part repeats every document; the fraction is the share of the source, by size and in
    hash order, that gets one more copy, so that long documents do not carry the source away
    from its target.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = share_out(cycled_weights(sizes, weights), total_rate, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (plan.withColumn("copies", F.floor(rate))
            .withColumn("wanted", (rate - F.floor(rate)) * F.col("source_size")))
    slices = (sized.groupBy("source", F.floor(F.col("position") * SLICES).alias("slice"))
              .agg(F.sum("size").alias("held")))
    upto = F.sum("held").over(Window.partitionBy("source").orderBy("slice")) - F.col("held")
    cut = (slices.withColumn("before", upto).withColumnRenamed("source", "of")
           .join(plan.select("source", "wanted"), F.col("of").eqNullSafe(F.col("source")))
           .where("before < wanted AND wanted <= before + held")
           .select("of", ((F.col("slice") + (F.col("wanted") - F.col("before")) / F.col("held"))
                          / SLICES).alias("cutoff")))
    return (plan.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "copies",
                    F.coalesce("cutoff", F.lit(0.0)).alias("cutoff")))


def mixed_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 source: str = "source", weights: tuple[float, ...] = (5, 2, 1),
                 total_rate: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id, size in words, source_size, target and n_copies.
    Null texts have size 0, null sources form one source, and equal ids share their hash, so
    repeated rows are taken alike.  Reruns agree.  An empty table gives an empty result.
    """
    sized = checkpointed(docs.select(
        F.col(doc_id).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"))
        .withColumn("position", _position("id", seed)))
    return _with_copies(sized, mixing_plan(sized, weights, total_rate, most), "source").select(
        F.col("id").alias(doc_id), "size", "source_size", "target", "n_copies")


def _with_copies(docs: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    """Join the plan and count each document's copies; ``docs`` has a column ``position``."""
    plan = measured(plan.withColumnRenamed("source", "of"))
    more = (F.col("position") < F.col("cutoff")).cast("long")
    return (docs.join(plan, docs[source].eqNullSafe(plan["of"]))
            .withColumn("n_copies", F.col("copies") + more))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), total_rate: float = 1.5, most: float = 2.0,
        seed: int = 7) -> DataFrame:
    """The mixed documents: every row as often as :func:`mixed_copies` says, columns unchanged.

    Texts go from the scan to the output without a shuffle while the sources are few.
    """
    sized = checkpointed(docs.select(F.col(source).alias("source"), word_count(text).alias("size"),
                                     _position(doc_id, seed).alias("position")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(source).alias("source"), _position(doc_id, seed).alias("position"))
    taken = _with_copies(rows, mixing_plan(sized, weights, total_rate, most), "source")
    return (taken.where("n_copies > 0")
            .select("row", F.explode(F.expr("sequence(1L, n_copies)")).alias("copy"))
            .select("row.*"))
