"""Quality rules for texts: fixed limits, and likeness to a trusted target by n-gram statistics.

Words and word pairs are hashed into buckets.  Their shares in trusted texts and in the whole
corpus form two multinomial distributions; a document's score is the log-likelihood ratio of
the two, divided by its number of n-grams.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtrail.llm.joins import measured

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1 << 14
WINDOW = 5
PRIOR = 10.0
IDS_SENT = 1_000_000   # trusted ids up to which they go to the texts instead of both being shuffled


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _covered(hashes: Column) -> Column:
    """Words that lie in a window whose hash occurs at least twice."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        twice = F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"])
                         | (F.get(s, k + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def cover(at: Column) -> Column:
        step = F.transform(at, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    return _let(_let(placed, starts), cover)


def repeated_words(words: Column) -> Column:
    """Words in windows of five words that a text holds twice or more, the first one included."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
        .otherwise(_covered(h))))


def text_counts(text: Column, words: Column) -> dict[str, Column]:
    """The figures that the fixed limits use; all are 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words),
    }
    return {k: v.cast("long") for k, v in counts.items()}


def ngram_buckets(words: Column, buckets: int = BUCKETS) -> Column:
    """Bucket numbers of all words and word pairs of a text."""
    def number(h: Column) -> Column:
        return F.pmod(h, F.lit(buckets)).cast("int")
    pairs = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.concat(
        F.transform(h, lambda x: number(x)),
        F.transform(F.slice(h, 2, F.greatest(F.size(h), F.lit(1))),
                    lambda x, i: number(F.xxhash64(F.get(h, i), x)))))
    return pairs


def bucket_weights(texts: DataFrame, text: str, trusted: Column, buckets: int = BUCKETS
                   ) -> list[float]:
    """Log ratio of each bucket's share in trusted texts to its share in all texts.

    Counts cover every n-gram of every text.  They are added up by bucket before the shuffle;
    the result has ``buckets`` numbers at any input size.  Both shares start from the corpus
    with a weight of PRIOR n-grams, so that buckets with few trusted n-grams say little; with no
    trusted text at all every weight is zero.
    """
    counts = (texts.select(trusted.alias("trusted"),
                           F.explode(ngram_buckets(words_of(F.col(text)), buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("trusted").alias("good")))
    share = F.broadcast(counts.agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good")))
    expected = F.col("n") * F.col("all_good") / F.col("all_n")
    ratio = F.log((F.col("good") + PRIOR) / (expected + PRIOR))
    known = dict(counts.join(share).select("bucket", ratio).collect())
    return [round(known.get(b, 0.0), 6) for b in range(buckets)]


def likeness(words: Column, weights: list[float]) -> Column:
    """Mean weight of a text's n-grams; 0 for a text without words."""
    table = F.from_json(F.lit(str(weights)), "array<double>")
    total = F.aggregate(ngram_buckets(words, len(weights)), F.lit(0.0),
                        lambda a, b: a + F.get(table, b))
    return F.when(F.size(words) > 0, total / (2 * F.size(words) - 1)).otherwise(F.lit(0.0))


def judged(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text",
           least: float = -0.15) -> DataFrame:
    """Counts, score and verdict for every document.

    ``trusted_ids`` has one column with the ids of trusted documents.  A text fails the fixed
    limits with fewer than 10 words or with more than 20 % of them in repeated windows; of the
    others, those whose score is at least ``least`` are kept.  Null and empty texts fail.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    good = measured(trusted_ids.toDF("good").where("good IS NOT NULL").distinct(), IDS_SENT)
    marked = rows.join(good, rows["id"] == good["good"], "left")
    weights = bucket_weights(marked, "text", F.col("good").isNotNull())

    def measures(w: Column) -> Column:
        return F.struct(*[v.alias(k) for k, v in text_counts(F.col("text"), w).items()],
                        likeness(w, weights).alias("score"))

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (rows.select(F.col("id").alias(doc_id),
                        _let(words_of(F.col("text")), measures).alias("m"))
            .select(doc_id, "m.*").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least)))
