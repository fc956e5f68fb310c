"""Pack tokenized examples into training sequences of a fixed length.

Each task packs the documents it reads, a window at a time, so neither texts nor token ids are
shuffled.  Sequences are filled one after the other by a dot-product heuristic for vector bin
packing: of the examples that still fit, take the one whose needs in tokens, segments and
loss-bearing tokens best match what the sequence has left.  A gap that no example fits is filled
by cutting one.  What a task has left at its end goes into sequences whose lengths are powers of
two, which need no padding where batches are formed by length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtrail.llm.batches import bounded_batches

END_ID = 1
WINDOW = 1 << 20        # tokens that are packed together
KNOWN_PIECES = 250_000  # text pieces whose ids a Python worker remembers
#: Split pattern of byte-level vocabularies of this kind.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACE = re.compile(r"[^\S \n]")
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold.  By default only its tokens count."""
    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable letter: itself if printable,
    else the next letter from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Pieces(dict):
    """Ids by piece; those of a new piece are worked out when it is first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) > KNOWN_PIECES:
            self.clear()
        ids = self[piece] = array("I", self.encode(" " + piece)).tobytes()
        return ids


class Tokenizer:
    """Ids of a byte-level BPE vocabulary given as the JSON text of its tokenizer file.

    Tokens never span a lone space between two other characters, so a text is the sequence of
    its space-separated pieces, and the ids of pieces seen before are looked up.
    """

    def __init__(self, definition: str):
        spec, letters = json.loads(definition), _byte_letters()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._added = {t: array("I", [i]).tobytes() for t, i in special.items()}
        longest = sorted(map(re.escape, special), key=len, reverse=True)
        self._at_added = re.compile(f"({'|'.join(longest)})" if special else r"(?!)()")
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encode = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._known = _Pieces(self._encode)

    def ids(self, text: str) -> bytes:
        """The ids as 32-bit numbers.  Tokens added to the vocabulary cut the text first."""
        if not any(token in text for token in self._added):
            return self._plain_ids(text)
        parts = self._at_added.split(text)
        return b"".join(self._added[part] if i % 2 else self._plain_ids(part)
                        for i, part in enumerate(parts) if part)

    def _plain_ids(self, text: str) -> bytes:
        single = not (text.startswith(" ") or text.endswith(" ") or "  " in text or " \n" in text
                      or "\n " in text or OTHER_SPACE.search(text))
        pieces = text.split(" ") if single else LONE_SPACE.split(text)
        return array("I", self._encode(pieces[0])).tobytes() + b"".join(
            map(self._known.__getitem__, pieces[1:]))

    def forget(self) -> None:
        """Free the memory that known pieces take."""
        self._known.clear()


@lru_cache(1)
def tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


class _Stock:
    """Examples by what they need, so that choosing one does not take longer the more there are."""

    def __init__(self, need_of: Callable[[tuple], tuple]):
        self.need_of, self.place, self.kinds = need_of, {}, []
        self._need, self._count = np.zeros((64, 3)), np.zeros(64)

    @property
    def need(self) -> np.ndarray:
        return self._need[:len(self.kinds)]

    @property
    def count(self) -> np.ndarray:
        return self._count[:len(self.kinds)]

    def add(self, part: tuple) -> None:
        need = self.need_of(part)
        i = self.place.setdefault(need, len(self.kinds))
        if i == len(self.kinds):
            self.kinds.append([])
            if i == len(self._count):
                self._need = np.concatenate([self._need, np.zeros_like(self._need)])
                self._count = np.concatenate([self._count, np.zeros_like(self._count)])
            self._need[i] = need
        self.kinds[i].append(part)
        self._count[i] += 1

    def take(self, i: int, n: int) -> list[tuple]:
        taken = self.kinds[i][-n:]
        del self.kinds[i][-n:]
        self._count[i] -= n
        return taken


class Packer:
    """Places examples of one task into sequences; examples are (doc, start, ids, prompt)."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence, self.left = limits, first_sequence, []

    def pack(self, examples: list[tuple], last: bool) -> list[tuple]:
        """Rows (doc, start, ids, sequence, offset) of all full sequences.

        Examples of a sequence that stays short wait for the next call, unless it is the last.
        """
        size, out, parts = self.limits.tokens, [], self.left
        self.left = []
        for doc, start, ids, prompt in examples:
            if self.limits.loss_tokens >= size:
                while len(ids) >= size:
                    out.append((doc, start, ids[:size], self.sequence, 0))
                    self.sequence += 1
                    start, ids = start + size, ids[size:]
            if len(ids):
                parts.append((doc, start, ids, prompt))
        limit = np.array([size, self.limits.segments, self.limits.loss_tokens], float)
        stock = _Stock(self._need)
        for part in parts:
            stock.add(part)
        need, count = stock.need, stock.count
        weight = count @ need / max(1, count.sum()) / limit ** 2
        while stock.count.any():
            room, chosen = limit.copy(), []
            while room[0] > 0 and room[1] > 0:
                need, count = stock.need, stock.count
                fits = (need <= room).all(axis=1) & (count > 0)
                if fits.any():
                    i = int(np.where(fits, need @ (weight * room), -1).argmax())
                    # Where many of a kind fit, half of them go in before looking again.
                    fit = (room[need[i] > 0] // need[i][need[i] > 0]).min()
                    taken = stock.take(i, max(1, int(min(count[i], fit // 2))))
                    chosen += taken
                    room -= len(taken) * need[i]
                    continue
                i = int(np.where(count > 0, need[:, 0], 0).argmax())
                if not count[i]:
                    break
                doc, start, ids, prompt = stock.kinds[i][-1]
                cut = int(min(room[0], len(ids), max(0, prompt - start) + room[2]))
                if not cut:
                    break
                stock.take(i, 1)
                chosen.append((doc, start, ids[:cut], prompt))
                room -= self._need(chosen[-1])
                if len(ids) > cut:
                    stock.add((doc, start + cut, ids[cut:], prompt))
            if room[0] > 0 and not stock.count.any():
                if not last:
                    self.left = chosen
                    break
                self._by_powers(chosen, out)
            else:
                self._emit(chosen, out)
        return out

    def _need(self, part: tuple) -> tuple[int, int, int]:
        """Tokens, segments and tokens after the prompt, which bear loss."""
        _, start, ids, prompt = part
        return len(ids), 1, max(0, start + len(ids) - max(start, prompt))

    def _emit(self, chosen: list[tuple], out: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, _ in chosen:
            out.append((doc, start, ids, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def _by_powers(self, chosen: list[tuple], out: list[tuple]) -> None:
        total, queue = sum(len(p[2]) for p in chosen), chosen[::-1]
        for bit in range(total.bit_length() - 1, -1, -1):
            room, parts = total & 1 << bit, []
            while room:
                doc, start, ids, prompt = queue.pop()
                parts.append((doc, start, ids[:room], prompt))
                if len(ids) > room:
                    queue.append((doc, start + room, ids[room:], prompt))
                room -= len(parts[-1][2])
            if parts:
                self._emit(parts, out)


def pack_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id",
                   text: str = "text", prompt: str | None = None,
                   limits: Limits = Limits()) -> DataFrame:
    """Tokenize every document, end it with id 1 and pack all ids into sequences.

    Returns one row per piece of a document: doc_id, start (ids of the document before it),
    length, ids (little-endian 32-bit numbers), doc_tokens, sequence_id and offset (place in
    the sequence, gapless from 0).  Every id lies in exactly one piece.  ``prompt`` names a
    column whose text comes first and bears no loss.  Null texts count as empty: one id.
    Repeated rows are packed as often as they occur; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = bounded_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens_of = tokenizer(definition.value)
        encode = tokens_of.ids
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        tokens: list[int] = []   # by number of the document within the task
        names: list[int | None] = []
        window, size, done = [], 0, 0

        def packed(last: bool) -> Iterator[pd.DataFrame]:
            found = packer.pack(window, last)
            for i in range(0, len(found), 512):
                part = found[i:i + 512]
                doc, start, ids, sequence, offset = zip(*part)
                yield pd.DataFrame({
                    "doc_id": pd.array([names[d] for d in doc], "Int64"), "start": start,
                    "length": [len(x) for x in ids], "ids": [x.tobytes() for x in ids],
                    "doc_tokens": [tokens[d] for d in doc], "sequence_id": sequence,
                    "offset": offset})

        for batch in batches:
            for name, words, before in zip(batch["doc_id"], batch["text"], batch["prompt"]):
                head = np.frombuffer(encode(before), "<u4") if before else np.empty(0, "<u4")
                body = np.frombuffer(encode(words), "<u4") if words else np.empty(0, "<u4")
                ids = np.concatenate([head, body, np.array([END_ID], "<u4")])
                names.append(None if pd.isna(name) else int(name))
                tokens.append(len(ids))
                window.append((len(names) - 1, 0, ids, len(head)))
                size += len(ids)
                if size >= WINDOW:
                    yield from packed(False)
                    window, size = [], 0
        tokens_of.forget()
        yield from packed(True)

    return rows.mapInPandas(pack, PIECES)
