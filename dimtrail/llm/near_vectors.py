"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours.  The lists start from windows over
vectors sorted by the signs of random projections, and improve by comparing the neighbours of
each vector with one another.  A list that ends in a link may be too short: it is made longer
and filled again.  Only vectors whose longest list still ends in a link, members of large groups,
are compared with all others.  A brute-force search for some vectors tells which share of the
other links was found, and the search goes on until it is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimtrail.llm.components import connected_components
from dimtrail.session import checkpointed

NEIGHBOURS = 10     # length of a list at first
LONGEST = 40        # length of a list that was full of links
ORDERS = 4          # random orders that lists start from
SIGNS = 24          # projections whose signs make up an order
SPAN = 1024         # vectors of an order that are compared with each other
BLOCK = 8192        # vectors that one pass over the table compares with all others
AUDITED = 256       # vectors with links, and as many others, searched for by brute force
ROUNDS = 20
FOUND = "src long, dst long, sim double, link boolean, room int"


def unit(vectors: pd.Series | list) -> np.ndarray:
    """Rows of length one in double precision; shorter vectors are filled up with zeros."""
    rows = [np.asarray(v, np.float64) for v in vectors]
    width = max(map(len, rows), default=0)
    if any(len(r) != width for r in rows):
        rows = [np.pad(r, (0, width - len(r))) for r in rows]
    x = np.array(rows).reshape(len(rows), width)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = max(a.shape[1], b.shape[1])
    return (np.pad(a, ((0, 0), (0, width - a.shape[1])))
            @ np.pad(b, ((0, 0), (0, width - b.shape[1]))).T)


def _found(ids: np.ndarray, room: np.ndarray, i: np.ndarray, j: np.ndarray, sims: np.ndarray,
           threshold: float) -> pd.DataFrame:
    """Neighbour rows; ``room`` is the length of the list that a find goes to.

    Similarities are rounded so that equal finds are equal rows.
    """
    return pd.DataFrame({"src": ids[i], "dst": ids[j], "sim": np.round(sims, 6),
                         "link": sims >= threshold, "room": room[i]})


def first_neighbours(points: DataFrame, threshold: float, first_order: int) -> DataFrame:
    """Nearest neighbours of each vector, as many as it has ``room`` for, inside windows of
    several random orders."""
    def signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = unit(batch["vec"])
            for order in range(first_order, first_order + ORDERS):
                planes = np.random.default_rng(order).standard_normal((SIGNS, x.shape[1]))
                bits = (x @ planes.T > 0).astype(np.int64) @ (1 << np.arange(SIGNS)[::-1])
                yield batch.assign(place=(order << SIGNS) + bits)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SPAN):
                part = batch.iloc[max(0, min(at, len(batch) - SPAN)):at + SPAN]
                part = part[~part["id"].duplicated()]   # a window may span two orders
                x, ids, room = unit(part["vec"]), part["id"].to_numpy(), part["room"].to_numpy()
                sims = x @ x.T
                np.fill_diagonal(sims, -2)
                for length in np.unique(room):
                    rows, k = np.flatnonzero(room == length), min(int(length), len(ids) - 1)
                    if k > 0:
                        best = np.argpartition(-sims[rows], k - 1, axis=1)[:, :k].ravel()
                        row = np.repeat(rows, k)
                        yield _found(ids, room, row, best, sims[row, best], threshold)

    kind = points.schema["vec"].dataType.simpleString()
    placed = points.select("id", "vec", "room").mapInPandas(
        signs, f"id long, vec {kind}, room int, place long")
    return (placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
            .mapInPandas(compare, FOUND))


def best_lists(found: DataFrame) -> DataFrame:
    """The nearest finds of each vector as (src, near, room), nearest first."""
    near = F.sort_array(F.collect_set(F.struct("sim", "dst", "link")), asc=False)
    return (found.groupBy("src").agg(near.alias("near"), F.max("room").alias("room"))
            .withColumn("near", F.slice("near", F.lit(1), F.col("room"))))


def finds(lists: DataFrame) -> DataFrame:
    """The entries of all lists, as they were found."""
    return lists.select("src", "room", F.inline("near")).select("src", "dst", "sim", "link", "room")


def neighbours_of_neighbours(lists: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Compare all vectors that are neighbours of one vector, or have it as a neighbour.

    A vector may be in very many lists; its nearest ones are looked at in each round.  Finds
    are passed on if they beat the last entry of the list they would go to.
    """
    flat = lists.select("src", F.inline("near"))
    rank = F.row_number().over(Window.partitionBy("dst").orderBy(F.desc("sim"), "src"))
    back = flat.withColumn("n", rank).where(F.col("n") <= NEIGHBOURS)
    members = (flat.select(F.col("src").alias("at"), F.col("dst").alias("id"))
               .unionByName(back.select(F.col("dst").alias("at"), F.col("src").alias("id")))
               .distinct())
    last = lists.select(F.col("src").alias("id"), "room", F.when(
        F.size("near") >= F.col("room"), F.element_at("near", -1)["sim"]).otherwise(-2.0)
        .alias("least"))
    rows = (members.join(points.select("id", "vec").join(last, "id"), "id")
            .repartition("at").sortWithinPartitions("at"))

    def introduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            cut = int(np.searchsorted(rest["at"].to_numpy(), rest["at"].iloc[-1]))
            if cut:
                yield compare(rest.iloc[:cut])
                rest = rest.iloc[cut:]
        if rest is not None:
            yield compare(rest)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        x, ids, least = unit(part["vec"]), part["id"].to_numpy(), part["least"].to_numpy()
        room = part["room"].to_numpy()
        starts = np.flatnonzero(np.diff(part["at"].to_numpy(), prepend=np.nan))
        rows, columns, sims = [], [], []
        for lo, hi in zip(starts, [*starts[1:], len(ids)]):
            s = x[lo:hi] @ x[lo:hi].T
            np.fill_diagonal(s, -3)
            i, j = np.nonzero(s > least[lo:hi, None])
            rows.append(i + lo)
            columns.append(j + lo)
            sims.append(s[i, j])
        return _found(ids, room, np.concatenate(rows), np.concatenate(columns),
                      np.concatenate(sims), threshold).drop_duplicates(["src", "dst"])

    return rows.select("at", "id", "vec", "least", "room").mapInPandas(introduce, FOUND)


def marked(points: DataFrame, lists: DataFrame) -> DataFrame:
    """The vectors with ``full``, true if the list may lack links, and ``some``, if it has any."""
    ends = lists.select(F.col("src").alias("id"), F.element_at("near", -1)["link"].alias("full"),
                        F.element_at("near", 1)["link"].alias("some"))
    return checkpointed(points.join(ends, "id", "left").select(
        *points.columns, F.coalesce("full", F.lit(True)).alias("full"),
        F.coalesce("some", F.lit(False)).alias("some")))


def listed_links(lists: DataFrame) -> DataFrame:
    """Links (src, dst) that some list holds, in both directions."""
    one = lists.select("src", F.inline("near")).where("link").select("src", "dst")
    return one.unionByName(one.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def recall(points: DataFrame, lists: DataFrame, threshold: float) -> float:
    """Share of the links of some vectors, found by brute force, that the lists hold.

    Half of the vectors have links in their lists, so that there are links to ask for.  Vectors
    with full lists are left out, as they are compared with all others anyway.
    """
    rest = points.where("NOT full")
    asked = [r for some in ("some", "NOT some") for r in rest.where(some).orderBy(
        F.xxhash64("id"), "id").limit(AUDITED).select("id", "vec").collect()]
    if not asked:
        return 1.0
    names, x = np.array([r["id"] for r in asked], np.int64), unit([r["vec"] for r in asked])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            i, j = np.nonzero(cosines(x, unit(batch["vec"])) >= threshold)
            yield pd.DataFrame({"src": names[i], "dst": batch["id"].to_numpy()[j]})

    true = rest.select("id", "vec").mapInPandas(search, "src long, dst long").where("src != dst")
    known = listed_links(lists).withColumn("met", F.lit(1))
    links, met = true.join(known, ["src", "dst"], "left").agg(F.count("*"), F.count("met")).first()
    return met / links if links else 1.0


def descend(points: DataFrame, threshold: float, least_recall: float) -> tuple[DataFrame, DataFrame]:
    """Neighbour lists and the marked vectors, once enough links are found."""
    saturated = F.element_at("near", -1)["link"] & (F.col("room") < LONGEST)

    def written(found: DataFrame) -> tuple[DataFrame, int, int]:
        lists = checkpointed(best_lists(found))
        links, short = lists.agg(F.sum(F.size(F.filter("near", lambda x: x["link"]))),
                                 F.count_if(saturated)).first()
        return lists, links or 0, short

    lists, links, _ = written(
        first_neighbours(points.withColumn("room", F.lit(NEIGHBOURS)), threshold, 0))
    for step in range(1, ROUNDS + 1):
        lists, now, short = written(
            finds(lists).unionByName(neighbours_of_neighbours(lists, points, threshold)))
        grown, links = now - links, now
        if grown > 0.01 * links:
            continue
        if not short:
            known = marked(points, lists)
            if recall(known, lists, threshold) >= least_recall:
                return lists, known
        lists = lists.withColumn("room", F.when(saturated, LONGEST).otherwise(F.col("room")))
        rooms = points.join(lists.select(F.col("src").alias("id"), "room"), "id", "left").fillna(
            NEIGHBOURS, ["room"])
        lists, links, _ = written(
            finds(lists).unionByName(first_neighbours(rooms, threshold, step * ORDERS)))
    raise RuntimeError(f"less than {least_recall:.0%} of the links found in {ROUNDS} rounds")


def pivots(x: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Parts of the rows, each of them linked with the part's first row."""
    left, parts = np.arange(len(x)), []
    while len(left):
        near = x[left] @ x[left[0]] >= threshold
        near[0] = True
        parts.append(left[near])
        left = left[~near]
    return parts


def links_of_full_lists(points: DataFrame, threshold: float) -> DataFrame:
    """Compare the vectors with full lists with all vectors.

    Returns rows (id, linked, peer): ``linked`` adds up to the vectors, copies counted, that link
    with a vector of a full list, or to those with full lists that link with another one.  ``peer``
    is a vector of the same group.  A vector is only compared with a part if its angle to the
    part's first row is small enough for a link with any row of the part.
    """
    full = points.where("full").select("id", "vec", "copies")
    blocks = -(-full.count() // BLOCK)
    found = points.sparkSession.createDataFrame([], "id long, linked long, peer long")
    for block in range(blocks):
        rows = full.where(F.expr(f"pmod(xxhash64(id), {blocks}) = {block}")).orderBy("id").collect()
        if rows:
            found = found.unionByName(_compared_with_all(points, rows, threshold))
    return checkpointed(found)


def _compared_with_all(points: DataFrame, rows: list, threshold: float) -> DataFrame:
    names, x = np.array([r["id"] for r in rows], np.int64), unit([r["vec"] for r in rows])
    weight = np.array([r["copies"] for r in rows], np.int64)
    parts = pivots(x, threshold)
    first = np.array([p[0] for p in parts])
    angle = np.arccos(min(1.0, threshold))
    reach = np.array([np.cos(min(np.pi, angle + np.arccos(np.clip(x[p] @ x[p[0]], -1, 1)).max()))
                      for p in parts]) - 1e-6

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        linked = np.zeros(len(names), np.int64)
        for batch in batches:
            for at in range(0, len(batch), SPAN):
                some = batch.iloc[at:at + SPAN]
                y, ids, copies = unit(some["vec"]), some["id"].to_numpy(), some["copies"].to_numpy()
                others = np.zeros(len(ids), np.int64)
                close = cosines(x[first], y) >= reach[:, None]
                for k in np.flatnonzero(close.any(axis=1)):
                    part, j = parts[k], np.flatnonzero(close[k])
                    near = cosines(x[part], y[j]) >= threshold
                    near &= names[part][:, None] != ids[j]
                    linked[part] += near @ copies[j]
                    others[j] += weight[part] @ near
                    met = ids[j][near.any(axis=0)]
                    yield pd.DataFrame({"id": met, "linked": 0, "peer": names[part[0]]})
                own = (others > 0) & ~some["full"].to_numpy(bool)
                yield pd.DataFrame({"id": ids[own], "linked": others[own], "peer": ids[own]})
        own = linked > 0
        yield pd.DataFrame({"id": names[own], "linked": linked[own], "peer": names[own]})

    return points.select("id", "vec", "copies", "full").mapInPandas(
        search, "id long, linked long, peer long")


def linked_groups(points: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """(id, linked, component) of every vector with links; copies count in ``linked``."""
    found, listed = links_of_full_lists(points, threshold), checkpointed(listed_links(lists))
    groups = connected_components(listed.unionByName(
        found.where("id != peer").select(F.col("id").alias("src"), F.col("peer").alias("dst"))),
        "src", "dst")
    rest = points.where("NOT full")
    short = (listed.join(rest.select(F.col("id").alias("src")), "src")
             .join(rest.select(F.col("id").alias("dst"), "copies"), "dst")
             .select(F.col("src").alias("id"), F.col("copies").alias("linked")))
    linked = short.unionByName(found.select("id", "linked")).groupBy("id").agg(
        F.sum("linked").alias("linked"))
    return groups.withColumnRenamed("node", "id").join(linked, "id")


def near_vector_groups(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                       threshold: float = 0.95, least_recall: float = 0.98) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, its own included) and ``kept`` (the id
    is that smallest one).  Vectors that are null, zero, empty or hold null or non-finite
    numbers link with nothing, and neither do rows without an id.  Equal vectors are compared
    once and counted as often as they occur.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vec"))
    largest = F.array_max(F.transform("vec", lambda v: F.abs(v)))
    sound = (F.col("id").isNotNull() & (F.size("vec") > 0) & ~F.exists("vec", lambda v: v.isNull())
             & (largest > 0) & (largest < float("inf")))
    firsts = checkpointed(rows.where(F.coalesce(sound, F.lit(False))).groupBy("vec")
                          .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    if firsts.isEmpty():
        found = firsts.select("id", F.lit(0).cast("long").alias("linked"),
                              F.col("id").alias("component"))
    else:
        lists, points = descend(firsts, threshold, least_recall)
        found = linked_groups(points, lists, threshold)
    known = firsts.join(found, "id", "left").select(
        F.col("vec").alias("v"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n"),
        F.coalesce("component", "id").alias("c"))
    joined = rows.join(known, F.coalesce(sound, F.lit(False)) & (rows["vec"] == known["v"]), "left")
    component = F.coalesce("c", "id")
    return joined.select(F.col("id").alias(vec_id), F.coalesce("n", F.lit(0)).cast("long")
                         .alias("n_links"), component.alias("component_id"),
                         (F.col("id") == component).alias("kept"))
