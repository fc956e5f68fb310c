"""Draw the documents of a corpus that resemble a target, by importance resampling.

Words and word pairs are hashed into buckets.  The log ratio of a bucket's share in the target to
its share in the corpus is its gain; a document's weight is the mean gain of its n-grams.  Adding
Gumbel noise to the weights and taking the highest sums draws without replacement, with chances in
proportion to the exponential of the weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtrail.llm.batches import bounded_batches
from dimtrail.llm.hashed_ngrams import crc32, utf8, words_in
from dimtrail.operators.numbering import numbered
from dimtrail.session import checkpointed

BUCKETS = 10_000
LEAST_WORDS = 20
SCALE = 1000       # gains, weights and scores are whole thousandths
MARGIN = 0.005     # half the width of the first bracket, as a share of the documents
SKETCH = 1000      # accuracy of the quantile sketch: its ranks are off by 1 / SKETCH at most


def _folded() -> np.ndarray:
    """For each byte: A-Z in lower case, bytes of words as they are, all others 0."""
    t = np.arange(256, dtype=np.uint8)
    t[65:91] += 32
    words = np.zeros(256, bool)
    words[48:58] = words[97:123] = words[128:] = True
    return np.where(words[t], t, 0).astype(np.uint8)


def ngram_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words per text, text of each n-gram, bucket of each n-gram) for all words and word pairs."""
    data, places = utf8(texts)
    data = _folded()[data]
    starts, lengths, owner = words_in(data > 0, places)
    words = crc32(data, starts, lengths)
    second = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    space, one = np.array([32], np.uint8), np.ones(len(second), np.int64)
    led = crc32(space, np.zeros(len(second), np.int64), one, words[second - 1])
    pairs = crc32(data, starts[second], lengths[second], led)
    return (np.bincount(owner, minlength=len(texts)), np.concatenate([owner, owner[second]]),
            np.concatenate([words, pairs]).astype(np.int64) % buckets)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """N-grams per bucket over all texts.

    Tasks add up their own texts first, so at most ``buckets`` rows leave each of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(ngram_buckets(batch.column(0), buckets)[2], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = (bounded_batches(texts).select(F.col(text).cast("string"))
             .mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect())
    out = np.zeros(buckets, np.int64)
    for bucket, n in found:
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the shares of each bucket, smoothed by one n-gram per bucket."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(text: str, gain: np.ndarray) -> Column:
    """Struct (n_words, n_features, weight) of a text."""
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        words, owner, bucket = ngram_buckets(texts, len(gain))
        features = np.bincount(owner, minlength=len(texts))
        total = np.zeros(len(texts), np.int64)
        np.add.at(total, owner, gain[bucket])
        return pa.StructArray.from_arrays(
            [pa.array(v.astype(np.int64)) for v in (words, features, total // np.maximum(features, 1))],
            ["n_words", "n_features", "weight"])
    return weigh(F.col(text).cast("string"))


def noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from the hash of the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.coalesce(F.floor(-SCALE * F.log(-F.log(uniform))), F.lit(0))


def cutoff(scored: DataFrame, wanted: int, rows: int) -> tuple | None:
    """(score, id, line) of the last of the ``wanted`` highest rows of ``scored``.

    A quantile sketch gives a bracket of scores in which that row should lie.  Counting the rows
    above and inside it tells whether it does; if not, the bracket is widened.  Only the rows
    inside are sorted.
    """
    if not wanted:
        return None
    aim, margin = 1 - wanted / rows, MARGIN
    while True:
        ends = [max(0.0, aim - margin), min(1.0, aim + margin)]
        low, high = scored.agg(F.percentile_approx("score", ends, SKETCH)).first()[0]
        if margin >= 1:
            low, high = scored.agg(F.min("score"), F.max("score")).first()
        above, inside = scored.agg(F.count_if(F.col("score") > high),
                                   F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
        margin *= 8
    bracket = scored.where(F.col("score").between(low, high)).select("score", "id", "line")
    return tuple(numbered(bracket, "n", order=_best_first()).where(F.col("n") == wanted - above)
                 .select("score", "id", "line").first())


def _best_first() -> list[Column]:
    return [F.desc("score"), F.asc_nulls_last("id"), F.asc("line")]


def resampled(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
              target_text: str = "text", percent: int = 25, seed: int = 7, buckets: int = BUCKETS
              ) -> DataFrame:
    """Weight, score and place in the draw for every document.

    Of the documents with at least 20 words, ``percent`` per cent are drawn (rounded down): those
    with the highest scores, ties to the smaller id.  Returns the id, n_features, weight, score and
    rank, which counts the drawn ones from 1 and is null for the others.  Texts that are null or
    hold no word have no features and weight 0, and are never drawn.  Repeated rows score alike and
    are drawn one by one; a null id gets no noise and comes last among equal scores.  Without a
    target text the gains only depend on the corpus.  An empty table gives an empty result.
    """
    rows = bounded_batches(docs).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    gain = gains(bucket_counts(rows, "text", buckets), bucket_counts(target, target_text, buckets))
    scored = checkpointed(rows.select("id", weighed("text", gain).alias("w")).select(
        "id", "w.*", (F.col("w.weight") + noise("id", seed)).alias("score"),
        F.monotonically_increasing_id().alias("line")))
    eligible = scored.where(F.col("n_words") >= LEAST_WORDS)
    n = eligible.count()
    last = cutoff(eligible, percent * n // 100, n)
    columns = [F.col("id").alias(doc_id), "n_features", "weight", "score"]
    never = F.lit(None).cast("long").alias("rank")
    if last is None:
        return scored.select(*columns, never)
    score, name, line = map(F.lit, last)
    later_id = (F.col("id") > name) | (F.col("id").isNull() & name.isNotNull())
    after = (F.col("score") < score) | ((F.col("score") == score) & (F.coalesce(later_id, F.lit(
        False)) | (F.col("id").eqNullSafe(name) & (F.col("line") > line))))
    drawn = (F.col("n_words") >= LEAST_WORDS) & ~after
    ranked = numbered(scored.where(drawn), "rank", order=_best_first())
    return ranked.select(*columns, "rank").unionByName(scored.where(~drawn).select(*columns, never))
