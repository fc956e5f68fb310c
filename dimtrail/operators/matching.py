"""Find rows of two tables whose names and addresses differ in a few characters.

A name with at most ``k`` typing errors still holds one of ``k`` + 1 pieces of the right name, a few
places off at most.  So the names that occur are joined on pieces, each pair found is compared in full
once, and only rows with near names have their addresses compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtrail.functions.text import comparable


def _piece(length: Column, i: Column, errors: int) -> tuple[Column, Column]:
    """Place and size of the ``i``-th of ``errors`` + 1 even pieces of a text; later ones are longer."""
    pieces = errors + 1
    size, rest = F.floor(length / pieces), length % pieces
    return i * size + F.greatest(i - (pieces - rest), F.lit(0)), size + (i >= pieces - rest).cast("int")


def _stored_pieces(rows: DataFrame, errors: int) -> DataFrame:
    length = F.length("name")
    cut = rows.select("*", length.alias("at_length"), F.explode(F.sequence(F.lit(0), F.lit(errors))).alias("i"))
    start, size = _piece(F.col("at_length"), F.col("i"), errors)
    return cut.withColumn("piece", F.substring("name", start + 1, size))


def _asked_pieces(rows: DataFrame, errors: int) -> DataFrame:
    """Stretches of a name that would be a piece of a stored name with few enough errors.

    With the ``i``-th piece intact and no earlier one, at least ``i`` errors lie before it, so it has
    moved by ``i`` places at most if the others lie behind it; the same holds from the end.
    """
    length = F.length("name")
    lengths = F.sequence(F.greatest(length - errors, F.lit(1)), length + errors)
    cut = (rows.select("*", F.explode(lengths).alias("at_length"))
           .select("*", F.explode(F.sequence(F.lit(0), F.lit(errors))).alias("i")))
    start, size = _piece(F.col("at_length"), F.col("i"), errors)
    more, behind = length - F.col("at_length"), errors - F.col("i")
    low = F.greatest(start - F.col("i"), start + more - behind, F.lit(0))
    high = F.least(start + F.col("i"), start + more + behind, length - size)
    return (cut.withColumn("size", size)
            .withColumn("place", F.explode(F.when(low <= high, F.sequence(low, high))))
            .withColumn("piece", F.substring("name", F.col("place") + 1, F.col("size")))
            .drop("place", "size"))


def _near_names(asked: DataFrame, stored: DataFrame, errors: int) -> DataFrame:
    """Each pair of names at most ``errors`` apart once, with their distance ``n``."""
    a = _asked_pieces(asked.select("name").distinct(), errors)
    s = _stored_pieces(stored.select(F.col("stored_name").alias("name")).distinct(), errors)
    pairs = a.join(s.withColumnRenamed("name", "stored_name").hint("merge"), ["at_length", "i", "piece"])
    return (pairs.select("name", "stored_name", F.levenshtein("name", "stored_name", errors).alias("n"))
            .where("n >= 0").distinct())


def near_matches(asked: DataFrame, stored: DataFrame, asked_id: str, stored_id: str,
                 name: str = "Name", address: str = "Address", name_errors: int = 2,
                 address_errors: int = 3) -> DataFrame:
    """All pairs of ids whose names and addresses are nearly equal, with their ``distance``.

    Texts are compared in composed lower case without surplus white space.  An error is a character
    put in, left out or replaced.  The distance adds up both texts' errors; of several rows with the
    same ids the nearest counts.  NULL and empty texts and NULL ids match nothing.  No pair is missed.
    """
    def prepared(rows: DataFrame, row_id: str, out: str) -> DataFrame:
        return (rows.where(F.col(row_id).isNotNull() & F.col(name).isNotNull() & F.col(address).isNotNull())
                .select(F.col(row_id).alias(out), comparable(F.col(name)).alias("name"),
                        comparable(F.col(address)).alias("address"))
                .where("name != '' AND address != ''"))

    a, s = prepared(asked, asked_id, "_asked"), prepared(stored, stored_id, "_stored")
    s = s.withColumnsRenamed({"name": "stored_name", "address": "stored_address"})
    # Cut names are many times larger than the tables they come from, and so are the pairs of names:
    # merge joins never gather them in one place, however small the tables look.
    pairs = (a.join(_near_names(a, s, name_errors).hint("merge"), "name")
             .join(s.hint("merge"), "stored_name")
             .where(F.abs(F.length("address") - F.length("stored_address")) <= address_errors))
    return (pairs.select("_asked", "_stored", "n",
                         F.levenshtein("address", "stored_address", address_errors).alias("a"))
            .where("a >= 0").groupBy("_asked", "_stored")
            .agg(F.min(F.col("n") + F.col("a")).cast("long").alias("distance"))
            .select(F.col("_asked").alias(asked_id), F.col("_stored").alias(stored_id), "distance"))
