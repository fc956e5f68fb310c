"""Language identification by cross-parsing against samples of each language.

A suffix automaton accepts exactly the substrings of a sample.  Read greedily, a text falls
into phrases that each occur in the sample; the better the sample's language fits, the longer
its phrases and the fewer of them.  The language that needs the fewest phrases wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dimtrail.llm.batches import bounded_batches

UNKNOWN = "und"
END, STRANGE, GAP = 0, 1, 2   # codes: filling, a letter in no sample, anything between words
LANE = 512                    # characters that one lane reads
CHUNK = 1 << 20               # characters that are parsed side by side

Samples = tuple[tuple[str, str], ...]


def language_samples(docs: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id",
                     texts: int = 40, chars: int = 400) -> Samples:
    """(language, sample) pairs: the first ``chars`` of ``texts`` labelled texts per language.

    The bound on what is learned is languages x texts x chars.  Rows are picked by the hash of
    ``order``, so reruns agree; rows without a text or a label are not used.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h", "t"))
    rows = (bounded_batches(docs).select(F.col(lang).alias("lang"), F.substring(text, 1, chars).alias("t"),
                        F.xxhash64(order).alias("h"))
            .where(r"lang IS NOT NULL AND t RLIKE '\\p{L}'").withColumn("n", rank)
            .where(F.col("n") <= texts).orderBy("lang", "n").collect())
    joined: dict[str, list[str]] = {}
    for r in rows:
        joined.setdefault(r["lang"], []).append(r["t"])
    return tuple((k, "\n".join(v)) for k, v in joined.items())


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Moves of the automaton that accepts every substring of ``codes``, stored sparsely.

    A state is a place in the array, and its move by a code lies that many entries further on.
    An entry holds the state it belongs to in the upper half and 2 * next state in the lower one.
    Where the entry belongs to another state, the substring ends and a new phrase begins: the
    move is that of state 0, whose entries come first and are marked by an added 1.
    """
    moves, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        state, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[state] = clone
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
        last = state
    return _packed(moves, width)


def _packed(moves: list[dict[int, int]], width: int) -> np.ndarray:
    """Lay the moves of all states into one array, those of states with many moves first.

    A state whose moves fit into none of the places tried gets a new stretch at the end.
    """
    taken = bytearray(2 * sum(map(len, moves)) + 2 * width)
    place, used, pick = {0: 0}, {0}, Random(0)
    for state in sorted(range(1, len(moves)), key=lambda s: -len(moves[s])):
        out = moves[state]
        at, tries = 0, 0
        while out and (at in used or any(taken[at - width + c] for c in out)):
            at, tries = width + pick.randrange(len(taken) - width), tries + 1
            if tries > 50:
                at = width + len(taken)
                taken.extend(bytes(width))
        place[state] = at       # a state without moves is like the start: any code begins a phrase
        used.add(at)
        for c in out:
            taken[at - width + c] = 1
    table = np.full(width + len(taken), -1 << 32, np.int64)
    table[:width] = 1
    for state, out in enumerate(moves):
        at = place[state]
        for c, to in out.items():
            table[at + c] = (at << 32) + 2 * place[to] + (state == 0)
    table[END] = 0
    return table


@lru_cache(1)
def _model(samples: Samples) -> tuple[np.ndarray, list[np.ndarray]]:
    """Code of every character, and each language's automaton."""
    letters = _letters()
    codes = np.where(letters, STRANGE, GAP).astype(np.int32)
    known = sorted({c for _, s in samples for c in s.lower() if c.isalpha()})
    for i, c in enumerate(known):
        codes[[ord(x) for x in {c, *(u for u in (c.upper(), c.title()) if len(u) == 1)}]] = GAP + 1 + i
    width = GAP + 1 + len(known)
    return codes, [suffix_automaton(_squeezed(codes[_points(s)]).tolist(), width)
                   for _, s in samples]


def _squeezed(codes: np.ndarray) -> np.ndarray:
    """Runs of non-letters become one gap."""
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != GAP) | (codes[:-1] != GAP)
    return codes[keep]


def count_phrases(texts: list[np.ndarray], tables: list[np.ndarray], width: int) -> np.ndarray:
    """Phrases per text and language.  Whole texts are cut into lanes that are read in step."""
    lanes = [-(-len(t) // LANE) for t in texts]
    grid = np.zeros((sum(lanes), LANE), np.int32)
    flat, at = grid.ravel(), 0
    for t, n in zip(texts, lanes):
        flat[at:at + len(t)] = t
        at += n * LANE
    steps = np.ascontiguousarray(grid.T)
    owner = np.repeat(np.arange(len(texts)), lanes)
    found = np.empty((len(texts), len(tables)))
    for k, table in enumerate(tables):
        first = table[:width]
        state, phrases = np.zeros(len(grid), np.int32), np.zeros(len(grid), np.int32)
        for codes in steps:
            entry = table[state + codes]
            move = np.where(entry >> 32 == state, entry, first[codes]).astype(np.int32)
            phrases += move & 1
            state = move >> 1
        found[:, k] = np.bincount(owner, phrases, len(texts))
    return found


def classify(texts: pd.Series, samples: Samples) -> pd.DataFrame:
    """Language and score of each text of a batch."""
    names = np.array([name for name, _ in samples] or [UNKNOWN], object)
    lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if samples:
        codes, tables = _model(samples)
        width, letters = int(codes.max()) + 1, _letters()
        width = max(width, GAP + 1)
        rows, parts, size = [], [], 0

        def flush() -> None:
            if rows:
                phrases = count_phrases(parts, tables, width)
                best = phrases.argmin(axis=1)
                ranked = np.sort(phrases, axis=1)
                lang[rows] = names[best]
                score[rows] = 1 - ranked[:, 0] / ranked[:, 1] if len(names) > 1 else 1.0
            rows.clear()
            parts.clear()

        for i, text in enumerate(texts):
            points = _points(text) if text else np.empty(0, "<u4")
            if not letters[points].any():
                continue
            rows.append(i)
            parts.append(_squeezed(codes[points]))
            size += len(parts[-1])
            if size >= CHUNK:
                flush()
                size = 0
        flush()
    return pd.DataFrame({"lang": lang, "score": score})


def predicted_language(text: str, samples: Samples) -> Column:
    """Struct (lang, score) predicted from a whole text alone.

    ``lang`` is a language of the samples, or ``und`` with score 0 for a null text or one
    without letters.  The score is the share of phrases that the winner saves over the next
    language: 0 for a tie (the first language by name wins), near 1 for a clear case.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield classify(batch, samples)
    return predict(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that training leaves for measuring accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
