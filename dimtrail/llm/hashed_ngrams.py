"""Hashed n-grams of many texts at once, computed on their UTF-8 bytes.

Texts arrive as one Arrow array, whose bytes lie side by side.  All stretches of a batch are hashed
in step, one byte of each at a time, so that no Python loop runs over words.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEPS = 64   # bytes hashed in step; the rare longer stretches are finished one by one
ALL = np.uint32(0xFFFFFFFF)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in one array, and the place where each text begins, then the end.

    Null texts are empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[places[0]:places[-1]], places - places[0]


@lru_cache(1)
def _crc_table() -> np.ndarray:
    """CRC-32 of every byte, from its polynomial."""
    t = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        t = np.where(t & 1, (t >> 1) ^ np.uint32(0xEDB88320), t >> 1)
    return t


def crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, before: np.ndarray | None = None
          ) -> np.ndarray:
    """CRC-32 of each stretch of ``data``; ``before`` holds the values of what comes before them."""
    table = _crc_table()
    order = np.argsort(STEPS - np.minimum(lengths, STEPS).astype(np.uint8), kind="stable")
    size, at = lengths[order], starts[order]
    crc = (before[order] if before is not None else np.zeros(len(order), np.uint32)) ^ ALL
    unread = np.searchsorted(-np.minimum(size, STEPS), -np.arange(STEPS), side="left")
    for i, n in enumerate(unread):
        if not n:
            break
        part = crc[:n]
        crc[:n] = table[(part ^ data[at[:n] + i]) & 0xFF] ^ (part >> 8)
    crc ^= ALL
    for k in np.flatnonzero(size[:unread[-1]] > STEPS):
        crc[k] = zlib.crc32(data[at[k] + STEPS:at[k] + size[k]], int(crc[k]))
    out = np.empty_like(crc)
    out[order] = crc
    return out


def words_in(inside: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, text) of every longest run of word bytes, none of which crosses two texts."""
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    joined = np.unique(places[1:-1])
    joined = joined[(joined > 0) & (joined < len(inside))]
    joined = joined[inside[joined] & inside[joined - 1]]
    starts, ends = np.sort(np.append(starts, joined)), np.sort(np.append(ends, joined))
    return starts, ends - starts, np.searchsorted(places, starts, side="right") - 1
