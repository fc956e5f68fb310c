"""Hard negatives: vectors of other labels that score nearly as high as an anchor's own kind.

Vectors are rounded to whole numbers, so scores are exact.  For every anchor and every group of
eight dimensions a table holds the sums of all 256 subsets of the anchor's values.  A candidate is
stored as bit planes: a byte of a plane picks the dimensions whose value has that bit, and thereby
the sum to look up.  Shifting and adding the sums of all planes gives the inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimtrail.session import checkpointed

GROUP = 8                # dimensions of one table
BLOCK_BYTES = 8 << 20    # most bytes of anchors that are sent to the tasks at once
ANCHORS = 64             # anchors scored side by side, so that their tables stay in the cache
CANDIDATES = 4096        # candidates scored side by side
LARGEST = 1 << 24        # rounded components beyond it are cut to it


def rounded(vectors: list, scale: int, width: int) -> np.ndarray:
    """Whole numbers below ``scale`` times each component; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), -(-width // GROUP) * GROUP), np.int64)
    for row, v in zip(out, vectors):
        v = np.asarray(v, np.float64)[:width]
        row[:len(v)] = np.clip(np.floor(scale * v), -LARGEST, LARGEST)
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums [group, subset, anchor] of all subsets of each anchor's groups of dimensions."""
    groups = anchors.T.reshape(-1, GROUP, len(anchors))
    sums = np.zeros((len(groups), 1 << GROUP, len(anchors)), anchors.dtype)
    for bit in range(GROUP):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit:bit + 1]
    return sums


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """Bytes [plane, group, candidate] of the two's complement, the plane of the sign first."""
    size = int(max(candidates.max(initial=0), ~candidates.min(initial=0))).bit_length()
    planes = [np.packbits((candidates >> p & 1).astype(np.uint8), axis=1, bitorder="little").T
              for p in range(size, -1, -1)]
    return np.ascontiguousarray(planes)


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact scores [candidate, anchor]: look up, shift, add; the plane of the sign counts negative."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for p, plane in enumerate(planes):
        total <<= 1
        for table, subsets in zip(sums, plane):
            total += table[subsets]
        if p == 0:
            np.negative(total, out=total)
    return total


def _tables(anchors: np.ndarray, largest: int) -> np.ndarray:
    """Subset sums in 32 bits if every score with components up to ``largest`` fits."""
    bound = int(np.abs(anchors).sum(axis=1).max(initial=0)) * 2 * (largest + 1)
    return subset_sums(anchors.astype(np.int32 if bound < 1 << 31 else np.int64))


def _best(found: pd.DataFrame, group: list[str], count: int) -> pd.DataFrame:
    """The ``count`` highest rows of each group, ties to the smaller id."""
    found = found.sort_values([*group, "score", "id"], ascending=[True] * len(group) + [False, True])
    return found[found.groupby(group).cumcount() < count]


def _scan(candidates: DataFrame, anchors: pd.DataFrame, scale: int, count: int, near: bool
          ) -> DataFrame:
    """Score all candidates against a block of anchors; each task returns its best finds.

    With ``near`` those are rows of the anchor's label.  Otherwise they are rows of other labels
    within the limits (low, high) of each of the anchor's positives.
    """
    width = max(map(len, anchors["vec"]))
    names, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    whole = rounded(list(anchors["vec"]), scale, width)
    limits = None if near else (np.stack(anchors["low"]), np.stack(anchors["high"]))

    def found_in(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids, kinds = part["id"].to_numpy(), part["label"].to_numpy()
        values = rounded(list(part["vec"]), scale, width)
        planes, largest = bit_planes(values), int(np.abs(values).max(initial=0))
        for at in range(0, len(names), ANCHORS):
            some = slice(at, at + ANCHORS)
            score = inner_products(_tables(whole[some], largest), planes)
            same = kinds[:, None] == labels[None, some]
            if near:
                c, a = np.nonzero(same & (ids[:, None] != names[None, some]))
                yield _best(pd.DataFrame({"anchor": a + at, "nth": 0, "id": ids[c],
                                          "score": score[c, a]}), ["anchor"], count)
                continue
            for nth in range(limits[0].shape[1]):
                low, high = limits[0][some, nth], limits[1][some, nth]
                c, a = np.nonzero(~same & (score >= low) & (score <= high))
                yield _best(pd.DataFrame({"anchor": a + at, "nth": nth, "id": ids[c],
                                          "score": score[c, a]}), ["anchor"], count)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, rows = [], 0
        for batch in batches:
            for at in range(0, len(batch), CANDIDATES):
                new = pd.concat(found_in(batch.iloc[at:at + CANDIDATES]))
                kept.append(new)
                rows += len(new)
                if rows > 4 * count * len(names):
                    kept = [_best(pd.concat(kept), ["anchor", "nth"], count)]
                    rows = 0
        if kept:
            best = _best(pd.concat(kept), ["anchor", "nth"], count)
            yield best.assign(anchor=names[best["anchor"].to_numpy(int)])

    found = candidates.mapInPandas(search, "anchor long, nth int, id long, score long")
    order = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, vec_id: str = "vec_id",
                   vector: str = "embedding", label: str = "label", positives: int = 5,
                   negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """The hardest negatives of each anchor and each of its positives.

    ``anchors`` has one column with the ids of the anchors, all of them rows of ``vectors``.  Scores
    are inner products of whole numbers: each component becomes the floor of ``scale`` times
    itself.  An anchor's positives are the ``positives`` other rows of its label with the highest
    scores.  For each of them the result holds the ``negatives`` rows of other labels that score
    highest, no higher than the positive and no lower than ``least_percent`` per cent of it: the
    columns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    Ties go to smaller ids.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    Repeated rows are candidates one by one, but a row with the anchor's id is never its positive;
    an anchor that is stored several times is asked once, with its smallest label and vector.
    Shorter vectors count as filled up with zeros, and rounded components beyond 2 ** 24 as
    2 ** 24.  Empty tables give an empty result.

    Anchors are handled in blocks of at most 8 MB.  Each block meets the whole table where it
    lies; what a task returns is bounded by the block, not by the table.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & sound)
            .select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vec"),
                    F.col(label).cast("string").alias("label")))
    asked = anchors.toDF("asked").where("asked IS NOT NULL").distinct()
    asked = checkpointed(rows.join(asked, rows["id"] == asked["asked"], "left_semi").groupBy("id")
                         .agg(F.min(F.struct("label", "vec")).alias("row")).select("id", "row.*"))
    n, width = asked.agg(F.count("*"), F.max(F.size("vec"))).first()
    blocks = -(-n * 8 * max(width or 1, 1) // BLOCK_BYTES)
    result = None
    for block in range(blocks):
        some = asked.where(F.expr(f"pmod(xxhash64(id), {blocks}) = {block}")).orderBy("id").toPandas()
        if len(some):
            found = _block(rows, some, positives, negatives, least_percent, scale)
            result = found if result is None else result.unionByName(found)
    if result is None:
        result = vectors.sparkSession.createDataFrame([], RESULT)
    return result


RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


def _block(rows: DataFrame, some: pd.DataFrame, positives: int, negatives: int, least_percent: int,
           scale: int) -> DataFrame:
    """Results for one block of anchors, written to the shared folder."""
    near = _scan(rows, some, scale, positives, near=True).toPandas()
    own = {k: g.sort_values("rank") for k, g in near.groupby("anchor")}
    pairs, low, high = [], [], []
    for name in some["id"]:
        mine = own.get(name)
        scores = [] if mine is None else mine["score"].tolist()
        pairs += [] if mine is None else [(name, k, int(i), s) for k, (i, s) in enumerate(
            zip(mine["id"], scores))]
        filled = positives - len(scores)
        # No score lies between 1 and 0: anchors with fewer positives ask for nothing more.
        low.append(np.array([-(-least_percent * s // 100) for s in scores] + [1] * filled))
        high.append(np.array(scores + [0] * filled))
    found = _scan(rows, some.assign(low=low, high=high), scale, negatives, near=False)
    known = rows.sparkSession.createDataFrame(
        pairs, "anchor_id long, nth int, positive_id long, positive_score long")
    return checkpointed(
        found.withColumnsRenamed({"anchor": "anchor_id", "id": "negative_id", "score": "negative_score"})
        .join(F.broadcast(known), ["anchor_id", "nth"])
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
