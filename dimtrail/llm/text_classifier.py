"""Rate texts by a linear model over n-gram indicators, learned from labelled texts.

The indicators say which byte n-grams a text holds, and how much of it repeats itself.  Each one is
scaled by its log-count ratio between the two classes, as naive Bayes would weigh it; a support
vector machine is then fitted to the scaled indicators by dual coordinate descent.  Texts that the
fit did not see turn its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtrail.llm.batches import bounded_batches
from dimtrail.llm.hashed_ngrams import crc32, utf8, words_in
from dimtrail.session import checkpointed

LONGEST = 4              # bytes of the longest n-grams
BITS = 16                # n-grams are hashed into 2 ** BITS buckets
LEVELS = 16              # steps of each share of repeated words: anywhere, in pairs, side by side
FEATURES = (1 << BITS) + 3 * LEVELS
LABELLED = 8000          # most labelled texts that the model is fitted to
COST = 1.0
PASSES = 30
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """The numbers of the features that each text has, in order."""
    data, places = utf8(texts)
    key, grams = np.zeros(len(data), np.uint32), []
    ahead = np.append(data, np.zeros(LONGEST, np.uint8)).astype(np.uint32)
    for n in range(LONGEST):
        key |= ahead[n:n + len(data)] << np.uint32(8 * n)
        grams.append(((key + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BITS))
    starts, lengths, owner = words_in(~SPACE[data], places)
    words = crc32(data, starts, lengths).astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) + words[1:]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, (lo, hi) in enumerate(zip(places[:-1], places[1:])):
        seen = np.zeros(FEATURES, bool)
        for n, hashes in enumerate(grams):
            seen[hashes[lo:max(lo, hi - n)]] = True
        own, two = words[first[i]:first[i + 1]], pairs[first[i]:max(first[i], first[i + 1] - 1)]
        repeats = (len(own) - len(np.unique(own)), len(two) - len(np.unique(two)),
                   np.count_nonzero(own[1:] == own[:-1]))
        for kind, n in enumerate(repeats):
            at = (1 << BITS) + kind * LEVELS
            seen[at:at + LEVELS * n // max(len(own), 1)] = True   # every level that is reached
        yield np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """Weights of the scaled indicators and the line that turns margins into log-odds."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        margins = np.array([margin(f, self.ratio, self.weight) for f in indicators(texts)])
        return 1 / (1 + np.exp(-np.clip(self.slope * (margins + self.bias) + self.offset, -30, 30)))


def margin(features: np.ndarray, ratio: np.ndarray, weight: np.ndarray) -> float:
    x = ratio[features]
    return float(x @ weight[features]) / max(float(np.sqrt(x @ x)), 1e-9)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much likelier each feature is among good texts than among the others, as a logarithm."""
    def share(some: np.ndarray) -> np.ndarray:
        held = [rows[i] for i in np.flatnonzero(some)]
        counts = np.bincount(np.concatenate(held), minlength=FEATURES) + 1.0
        return counts / counts.sum()
    return np.log(share(good) / share(~good))


def support_vectors(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray, seed: int = 7
                    ) -> tuple[np.ndarray, float]:
    """Weights and bias of least hinge loss, by dual coordinate descent.

    Every text has unit length plus a constant 1 for the bias.  Both classes weigh the same in
    total, however rare one of them is.
    """
    scale = [1 / max(float(np.linalg.norm(ratio[f])), 1e-9) for f in rows]
    sign = np.where(good, 1.0, -1.0)
    most = COST * len(rows) / (2 * np.where(good, good.sum(), (~good).sum()))
    weight, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(PASSES):
        moved = 0.0
        for i in order.permutation(len(rows)):
            x = ratio[rows[i]] * scale[i]
            slack = sign[i] * (x @ weight[rows[i]] + bias) - 1
            new = min(max(alpha[i] - slack / 2, 0.0), most[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weight[rows[i]] += step * x
                bias += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weight, bias


def odds_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds of a good text, by Newton's method."""
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, line = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (aim - p)
                               - 1e-6 * line)
        line += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(line[0], 0.0)), float(line[1])


def fitted(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """The model of some labelled texts; every fifth of them only serves to find the odds.

    With fewer than five texts of a class every text gets the share of good ones, or 0.5 if there
    are no labels at all.
    """
    if min(good.sum(), (~good).sum()) < 5:
        share = (good.sum() + 1) / (len(good) + 2)
        flat = np.zeros(FEATURES)
        return Model(flat, flat, 0.0, 0.0, float(np.log(share / (1 - share))))
    nth = np.where(good, np.cumsum(good), np.cumsum(~good))
    learn = nth % 5 > 0
    some = [f for f, use in zip(rows, learn) if use]
    ratio = log_count_ratios(some, good[learn])
    weight, bias = support_vectors(some, good[learn], ratio)
    margins = np.array([margin(f, ratio, weight) for f, use in zip(rows, learn) if not use])
    return Model(ratio, weight, bias, *odds_line(margins + bias, good[~learn]))


def learned(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, most: int = LABELLED) -> Model:
    """A model fitted to at most ``most`` labelled texts, picked by the hash of their id.

    ``labels`` has an id and a boolean: good or not.  Only that many ids are sent to the texts, and
    only the features of those texts reach the driver, at any size of the tables.
    """
    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([f.tobytes() for f in indicators(texts)], pa.binary())

    known = labels.toDF("labelled", "good").where("labelled IS NOT NULL AND good IS NOT NULL")
    some = checkpointed(known.orderBy(F.xxhash64("labelled"), "labelled", "good").limit(most))
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
            .join(F.broadcast(some), F.col("id") == F.col("labelled"))
            .select("id", "good", features("text").alias("f")).toPandas())
    rows = rows.sort_values(["id", "good", "f"]).head(most)
    return fitted([np.frombuffer(f, np.int32) for f in rows["f"]], rows["good"].to_numpy(bool))


def rated(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          most: int = LABELLED) -> DataFrame:
    """The id and a score from 0 to 1 for every whole text; higher means likelier good.

    Scores come from the text alone.  Null and empty texts count as texts without n-grams.
    Repeated rows score alike.  An empty table gives an empty result.
    """
    model = learned(bounded_batches(docs), labels, doc_id, text, most)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return docs.select(F.col(doc_id), score(F.col(text).cast("string")).alias("score"))
