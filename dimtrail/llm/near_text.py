"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint sums up the hashed word shingles of a text, so texts that share most shingles
get fingerprints that differ in few of their 64 bits.  Equal fingerprints count as one row from
then on.  Fingerprints within the radius agree on some of the bit ranges they are cut into, so
they only meet inside buckets of equal ranges.  There the comparison is bit-sliced: bit k of 64
fingerprints is one machine word, carry-save counters add up 64 distances at a time, and blocks
in which every distance has passed the radius are left out of what remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtrail.llm.batches import bounded_batches
from dimtrail.llm.components import connected_components
from dimtrail.session import checkpointed

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
SEED = 42
TILE = 4096          # fingerprints of one bucket that one comparison takes from either side
BUCKET_TARGET = 2048  # mean bucket size from which buckets are keyed on more bits


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), 1 << 15):
        part = [digest(joined[s:e], SEED) for s, e in zip(starts[i:i + (1 << 15)], ends[i:])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4,
                     name: str = "print") -> DataFrame:
    """Add each row's fingerprint as a signed long; a null text counts as empty."""
    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch],
                                     np.uint64).view(np.int64))
    return docs.withColumn(name, prints(F.col(text)))


def within_radius(prints: np.ndarray, bucket: np.ndarray, radius: int):
    """Compare all fingerprints of each bucket, bit-sliced.

    ``bucket`` numbers the buckets 0, 1, ... and is sorted.  Returns the blocks that hold
    links: the row, the position in its bucket of the block's first fingerprint and a word with
    a bit for each linked fingerprint of the block, the row itself left out.
    """
    sizes = np.bincount(bucket)
    words = -(-sizes // 64)
    first_word, first_row = np.cumsum(words) - words, np.cumsum(sizes) - sizes
    place = np.arange(len(prints)) - first_row[bucket]
    lane = first_word[bucket] * 64 + place
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")
    spread = np.zeros((int(words.sum()) * 64, 65), np.uint8)
    spread[lane, :64], spread[lane, 64] = bits, 1
    planes = np.ascontiguousarray(np.packbits(spread.T, axis=1, bitorder="little")).view("<u8")
    flip = np.where(bits.T, ALL, np.uint64(0))

    row = np.repeat(np.arange(len(prints)), words[bucket])
    nth = np.arange(len(row)) - np.repeat(np.cumsum(words[bucket]) - words[bucket], words[bucket])
    word = first_word[bucket][row] + nth
    # The counters start so high that the carry out of the last one means "past the radius".
    levels = max(1, radius.bit_length())
    start = (1 << levels) - 1 - radius
    counter = [np.full(len(row), ALL if start >> k & 1 else 0, np.uint64) for k in range(levels)]
    past = ~planes[64, word]
    for k in range(0, 64, 2):
        x, y = planes[k, word] ^ flip[k, row], planes[k + 1, word] ^ flip[k + 1, row]
        either = x ^ y
        carry = (x & y) | (either & counter[0])
        counter[0] ^= either
        for level in range(1, levels):
            counter[level], carry = counter[level] ^ carry, counter[level] & carry
        past |= carry
        if k % 8 == 6:
            live = past != ALL
            if not live.all():
                row, word, past = row[live], word[live], past[live]
                counter = [c[live] for c in counter]
    near, base = ~past, (word - first_word[bucket[row]]) * 64
    own = place[row] - base
    inside = (own >= 0) & (own < 64)
    near[inside] &= ~(np.uint64(1) << own[inside].astype(np.uint64))
    keep = near != 0
    return row[keep], base[keep], near[keep]


def spanning_links(prints: np.ndarray, bucket: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Row pairs that connect all linked rows of each bucket: one fewer than a group has rows."""
    near: dict[int, int] = {}
    for row, base, word in zip(*(x.tolist() for x in within_radius(prints, bucket, radius))):
        near[row] = near.get(row, 0) | word << base
    first_row = np.searchsorted(bucket, np.arange(int(bucket[-1]) + 1)).tolist()
    links, unseen = [], {}
    for row in near:
        b = int(bucket[row])
        unseen[b] = unseen.get(b, 0) | 1 << row - first_row[b]
    for row in list(near):
        b = int(bucket[row])
        base = first_row[b]
        if not unseen[b] >> row - base & 1:
            continue
        unseen[b] ^= 1 << row - base
        stack = [row]
        while stack:
            found = near[stack.pop()] & unseen[b]
            unseen[b] ^= found
            while found:
                low = found & -found
                found ^= low
                stack.append(base + low.bit_length() - 1)
                links.append((row, stack[-1]))
    return links


def _masks(parts: int, agree: int) -> list[int]:
    """Signed bit masks of every choice of ``agree`` out of ``parts`` ranges of the 64 bits."""
    edges = [round(64 * i / parts) for i in range(parts + 1)]
    ranges = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    whole = [sum(c) for c in combinations(ranges, agree)]
    return [m - (1 << 64) if m >> 63 else m for m in whole]


def near_links(prints: DataFrame, radius: int, rows: int) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most ``radius`` bits.

    ``prints`` has one row (id, print) per distinct fingerprint and ``rows`` rows.  The links
    join all fingerprints that are within the radius, directly or through others, without
    listing every pair.  Fingerprints within the radius agree on c of radius + c bit ranges;
    c grows with the number of rows to keep buckets small, and any c finds every link.  A
    larger bucket is cut into tiles that meet pairwise in groups of their own.
    """
    agree = 1
    while rows >> 64 * agree // (radius + agree) > BUCKET_TARGET and agree < 4:
        agree += 1
    masks = _masks(radius + agree, agree)
    keyed = prints.select("id", "print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("k")).select("id", "print", "k.part", "k.bits")
    sizes = keyed.groupBy("part", "bits").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("long")
    met = (keyed.join(sizes, ["part", "bits"])
           .withColumn("tiles", tiles)
           .withColumn("tile", F.expr("pmod(xxhash64(id), tiles)"))
           .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
           .select("id", "print", F.xxhash64(
               "part", "bits", F.least("tile", "other"), F.greatest("tile", "other"))
               .alias("bucket")))
    groups = max(1, rows * len(masks) // TILE)

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["bucket", "id"])
        bucket = np.unique(pdf["bucket"].to_numpy(), return_inverse=True)[1]
        ids = pdf["id"].to_numpy()
        pairs = np.array(spanning_links(pdf["print"].to_numpy().view(np.uint64), bucket, radius),
                         np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return (met.groupBy(F.expr(f"pmod(bucket, {groups}L)").alias("g"))
            .applyInPandas(link, "a long, b long"))


def near_text_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id reachable over links, its own included.  Null and
    wordless texts share fingerprint zero and are linked like any others.  Repeated ids keep
    their rows; a row with a null id keeps its fingerprint and gets the group of its text.
    An empty table gives an empty result.
    """
    prints = checkpointed(with_fingerprint(
        bounded_batches(docs).select(F.col(doc_id).alias("id"), F.col(text).alias("text")),
        "text", shingle)
        .select("id", "print"))
    firsts = checkpointed(prints.where("id is not null").groupBy("print")
                          .agg(F.min("id").alias("id")))
    groups = connected_components(near_links(firsts, radius, firsts.count()))
    of_print = (firsts.join(groups.withColumnRenamed("node", "id"), "id", "left")
                .select("print", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(of_print, "print", "left")
            .select(F.col("id").alias(doc_id),
                    F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    "component_id"))
