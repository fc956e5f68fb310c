"""Find and remove personal data, with the terms around it that would give it away.

Patterns find the protected entities: email and IP addresses, card and phone numbers.  A term
that keeps turning up near one entity, and hardly elsewhere, reveals the entity even after it
is gone.  How much it reveals is its pointwise mutual information with the entity over the
corpus, as a share of the entity's own information content.  Terms over one threshold are
generalised, those over a higher one are removed, wherever they stand in any text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtrail.llm.batches import bounded_batches
from dimtrail.llm.joins import measured
from dimtrail.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
LABELS = {k: f"[{k.upper()}]" for k in KINDS} | {"general": "[TERM]", "removed": ""}
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W_]+")
NOT_DIGIT = re.compile(r"[^0-9]")
TERMS_SENT = 500_000       # most disclosing terms, and most letters in them, that every task gets;
LETTERS_SENT = 16 << 20    # beyond that, texts are joined with the terms they hold

Span = tuple[int, int, str]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each character is looked at once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def entities(text: str) -> list[Span]:
    """All (start, end, kind), by start and then in the order of ``KINDS``."""
    found = [(s, e, "email") for s, e in emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text)
              if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def nearby_terms(text: str, spans: list[Span], reach: int, width: int = 400) -> list[dict]:
    """Terms up to ``reach`` words from an entity, on its line of sight of ``width`` characters."""
    found = []
    for start, end, kind in spans:
        entity = xxhash.xxh64_intdigest(f"{kind}:{text[start:end].lower()}") >> 1
        lo = max(0, start - width)
        before = [m.span() for m in TERM.finditer(text, lo, start) if lo == 0 or m.start() > lo]
        after = [m.span() for m in TERM.finditer(text, end, end + width)
                 if m.end() < end + width or m.end() == len(text)]
        places = before[-reach:] + after[:reach]
        places = [(s, e) for s, e in places if not any(s < b and a < e for a, b, _ in spans)]
        terms = [text[s:e].lower() for s, e in places]
        context = xxhash.xxh64_intdigest("\n".join(terms)) >> 1
        found += [{"entity": entity, "context": context, "term": t} for t in terms]
    return found


def places_of_terms(text: str, spans: list[Span], kinds: dict[str, str]) -> list[dict]:
    """Every place of the terms in a text, but for those inside an entity."""
    # Only "İ" turns into letters that are cut differently.
    if "İ" not in text and kinds.keys().isdisjoint(TERM.findall(text.lower())):
        return []
    starts, ends = [], []
    for start, end, _ in spans:
        starts.append(start)
        ends.append(max(end, ends[-1] if ends else 0))
    found = []
    for m in TERM.finditer(text):
        kind = kinds.get(m[0].lower())
        if kind:
            before = bisect_left(starts, m.end())    # entities that start before the term ends
            if not before or ends[before - 1] <= m.start():
                found.append({"start": m.start(), "end": m.end(), "kind": kind})
    return found


def _near(text: str, reach: int) -> Column:
    @F.pandas_udf("array<struct<entity:long,context:long,term:string>>")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([nearby_terms(t, entities(t), reach) if t else [] for t in batch], dtype=object)
    return near(F.col(text))


def distinct_words(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def revealing_terms(near: DataFrame, texts: DataFrame, total: int, contexts: int = 3,
                    general: float = 0.6, removed: float = 0.9) -> DataFrame:
    """(entity, term, kind) for terms that disclose an entity.

    ``near`` has a row per entity, context and term; equal contexts, as in copies of a text,
    count once.  With n(e) contexts of an entity, n(e, t) of them holding the term, and df(t) of
    N texts holding it, the term discloses log(n(e, t) / n(e) / (df(t) / N)) / log(N / n(e)).
    Only terms in at least ``contexts`` different contexts of an entity are judged.
    """
    seen = near.select("entity", "context", "term").distinct()
    of_entity = near.select("entity", "context").distinct().groupBy("entity").agg(
        F.count("*").alias("n_entity"))
    pairs = (seen.groupBy("entity", "term").agg(F.count("*").alias("n_both"))
             .where(F.col("n_both") >= contexts).join(of_entity, "entity"))
    # Counted before the join, so that a common word is one row there and not one per text.
    spread = (texts.select(F.explode(distinct_words("text")).alias("term"))
              .groupBy("term").agg(F.count("*").alias("df")))
    n = F.lit(float(max(total, 2)))
    gain = F.log(F.col("n_both") / F.col("n_entity") * n / F.col("df"))
    part = gain / F.log(F.greatest(n / F.col("n_entity"), F.lit(2.0)))
    return (spread.join(measured(pairs), "term").withColumn("part", part)
            .where(F.col("part") >= general)
            .select("entity", "term", F.when(F.col("part") >= removed, "removed")
                    .otherwise("general").alias("kind")))


def disclosing_terms(docs: DataFrame, doc_id: str, text: str, reach: int) -> DataFrame:
    """(term, kind) of all terms that disclose an entity anywhere.

    A term that is generalised for one entity and removed for another is removed.
    """
    texts = bounded_batches(docs).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    near = checkpointed(texts.select(_near("text", reach).alias("near")).where(F.size("near") > 0)
                        .select(F.inline("near")))
    telling = revealing_terms(near, texts, texts.count())
    return checkpointed(telling.groupBy("term").agg(F.max("kind").alias("kind")))


def _sent(terms: DataFrame) -> Broadcast | None:
    """The terms as a dictionary for every task, unless there are too many."""
    rows, letters = terms.agg(F.count("*"), F.coalesce(F.sum(F.length("term")), F.lit(0))).first()
    if rows > TERMS_SENT or letters > LETTERS_SENT:
        return None
    return terms.sparkSession.sparkContext.broadcast({r["term"]: r["kind"] for r in terms.collect()})


def _held_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(key, held) for every text that holds some of the terms, which are too many to send."""
    words = texts.select(text_key("id", "text").alias("key"), F.explode(distinct_words("text")).alias("term"))
    return words.join(terms, "term").groupBy("key").agg(
        F.map_from_entries(F.collect_set(F.struct("term", "kind"))).alias("held"))


def _with_terms(docs: DataFrame, doc_id: str, text: str, reach: int) -> tuple[DataFrame, Broadcast | None]:
    """(row, text, held): each document as a struct, its text, and the disclosing terms it holds.

    As a rule the tasks know all terms, ``held`` is null and texts stay where they are read.
    """
    terms = disclosing_terms(docs, doc_id, text, reach)
    rows = bounded_batches(docs).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                        F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sent = _sent(terms)
    if sent is not None:
        return rows.withColumn("held", F.lit(None).cast("map<string,string>")), sent
    return rows.join(_held_terms(rows, terms), text_key("id", "text") == F.col("key"), "left").drop("key"), None


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = 8
                   ) -> DataFrame:
    """Where each document holds personal data or terms that disclose it.

    Returns one row per input row: the id, ``text_key`` (hash of id and text), ``spans`` of the
    patterns and ``terms``, both arrays of (start, end, kind) in code points, end exclusive.
    Null and empty texts have none; repeated rows get the same spans.
    """
    place = "array<struct<start:long,end:long,kind:string>>"
    rows, sent = _with_terms(docs, doc_id, text, reach)

    @F.pandas_udf(f"spans {place}, terms {place}")
    def places(texts: pd.Series, held: pd.Series) -> pd.DataFrame:
        found = [entities(t) if t else [] for t in texts]
        return pd.DataFrame({
            "spans": [[{"start": s, "end": e, "kind": k} for s, e, k in x] for x in found],
            "terms": [places_of_terms(t, x, _kinds(sent, h)) if t else []
                      for t, x, h in zip(texts, found, held)]})

    return rows.select(F.col("id").alias(doc_id), text_key("id", "text").alias("text_key"),
                       places("text", "held").alias("p")).select(doc_id, "text_key", "p.*")


def _kinds(sent: Broadcast | None, held: dict | list | None) -> dict[str, str]:
    return sent.value if sent is not None else dict(held or {})


def text_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(doc_id, text)


def redact(text: str | None, kinds: dict[str, str]) -> str | None:
    """Replace every entity by its kind, generalise or remove the disclosing terms."""
    if not text:
        return text
    found = entities(text)
    terms = [(t["start"], t["end"], t["kind"]) for t in places_of_terms(text, found, kinds)]
    out, at = [], 0
    for start, end, kind in sorted(found + terms, key=lambda s: (s[0], s[2] != "removed")):
        if start >= at:
            out += [text[at:start], LABELS[kind]]
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitised(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = 8) -> DataFrame:
    """The documents with personal data taken out of their texts; other columns unchanged."""
    rows, sent = _with_terms(docs, doc_id, text, reach)

    @F.pandas_udf("string")
    def clean(texts: pd.Series, held: pd.Series) -> pd.Series:
        return pd.Series([redact(t, _kinds(sent, h)) for t, h in zip(texts, held)], dtype=object)

    return rows.select(*[(clean("text", "held") if c == text else F.col(f"row.`{c}`")).alias(c)
                         for c in docs.columns])
