"""Personal data, quality rules, page texts, chat formatting and languages."""

import os
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimtrail.llm import chat, language, quality
from dimtrail.llm.html_text import extracted_text, main_text
from dimtrail.llm.jobs import conversation_digests, document_languages
from dimtrail.llm.personal_data import KINDS, entities, personal_spans, sanitised

# The personal data, chats and pages below are made up for these tests.
PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]"]


def holds(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == 2:
        double = [int(d) if i % 2 == 0 else int(d) * 2 for i, d in enumerate(digits[::-1])]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


@given(st.text(alphabet="ab1230. @-+()4%\n", max_size=60)
       | st.lists(st.sampled_from(["a@b.co", "1.2.3.4", "4111111111111111", "+1 (555) 555-0100",
                                   " ", ".", "@", "é", "0"]), max_size=8).map("".join))
def test_entities_equal_plain_patterns(text):
    want = [(m.start(), k, m.end()) for k, p in enumerate(PATTERNS)
            for m in re.finditer(p, text) if holds(k, m[0])]
    assert [(s, KINDS.index(k), e) for s, e, k in entities(text)] == sorted(want)


def test_terms_that_give_an_entity_away_are_found_and_removed(spark):
    rows = [(i, f"note {i} from Zorblat the baker at z@example.org about bread {i * 7}", "s")
            for i in range(6)]
    rows += [(100 + i, f"note {i} about bread and the baker number {i}", "s") for i in range(60)]
    rows += [(200, None, "s"), (201, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in personal_spans(docs).collect()}
    assert len(found) == len(rows)
    text = rows[0][1]
    assert "Zorblat" in [text[t["start"]:t["end"]] for t in found[0]["terms"]]
    assert not found[100]["terms"] and not found[200]["spans"]
    clean = {r["doc_id"]: r for r in sanitised(docs).collect()}
    assert "Zorblat" not in clean[0]["text"] and "[EMAIL]" in clean[0]["text"]
    assert "note 0" in clean[0]["text"] and clean[100]["text"] == rows[6][1]
    assert clean[200]["text"] is None and clean[0]["spans"] == "s"
    assert personal_spans(docs.limit(0)).collect() == []


def test_disclosing_terms_go_from_whole_texts_and_all_texts(spark):
    far = " and more words about bread" * 30
    rows = [(i, f"note {i} from Zorblat the baker at z@example.org about {i * 7}{far} by ZORBLAT, {i}")
            for i in range(5)]
    rows += [(5, "Only Zorblat was here, not zorblat@example.org"), (6, "Zorblatt is another word")]
    rows += [(100 + i, f"note {i} from the baker about bread at number {i}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in sanitised(docs).collect()}
    assert not any("zorblat" in clean[i].lower() for i in range(6))
    assert clean[5].count("[EMAIL]") == 1 and clean[6] == rows[6][1] and clean[100] == rows[7][1]


def test_copies_of_one_text_are_no_evidence(spark):
    docs = spark.createDataFrame([(i, "Zorblat wrote z@example.org today") for i in range(20)]
                                 + [(99, "other words")], "doc_id long, text string")
    assert not any(r["terms"] for r in personal_spans(docs).collect())


def brute_counts(text):
    words = re.findall(quality.WORD, text or "")
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(quality.WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_brute_force(spark):
    texts = [None, "", " \n", "a b c d e", "a b c d e a b c d e", "x " * 40, "é ü ## <b>\nq\n\nq\nq",
             "a a a a a a", "one two three four five six one two three four five seven", "1\n" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = spark.createDataFrame([], "id long")
    rows = {r["doc_id"]: r for r in quality.judged(docs, none).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:6] == brute_counts(text), text
        assert rows[i]["base_failed"] == (rows[i]["n_words"] < 10 or 5 * rows[i]["n_repeat_words"]
                                          > rows[i]["n_words"])
    assert quality.judged(docs.limit(0), none).collect() == []


def test_texts_unlike_the_trusted_ones_are_dropped(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 4 == 0, F.concat(F.lit("buy ### now ### win ### "), F.expr(
            "array_join(transform(sequence(1, 20), i -> concat('$', pmod(hash(id, i), 9))), ' ')")))
        .otherwise(F.expr("array_join(transform(sequence(1, 25), i -> "
                          "concat('plain', pmod(hash(id, i), 30))), ' ')")).alias("text"))
    good = docs.where("doc_id % 4 = 1").select("doc_id")
    rows = quality.judged(docs, good).where("NOT base_failed").collect()
    assert {r["kept"] for r in rows if r["doc_id"] % 4} == {True}
    assert {r["kept"] for r in rows if r["doc_id"] % 4 == 0} == {False}


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<nav><a href=/x>Menu</a></nav><div class="cookie-notice"><p>We use cookies</p></div>
<script>var a = "</p><p>no</p>";</script><article><h1>Head &amp; tail</h1><!-- <p>no</p> -->
<p><b>First   line<br>goes on<p>Second <a href="/y">linked</a> text &lt;b&gt;</p></article>
<div id=comments><p>Nice!</p></div><footer>&copy; me</footer></body></html>"""


def test_main_text_leaves_the_surroundings_out():
    assert main_text(PAGE) == "Head & tail\n\nFirst line goes on\n\nSecond linked text <b>"


def test_densest_part_wins_without_telling_names():
    words = "<p>" + "some words of a long article text " * 9 + "</p>"
    links = "".join(f"<li><a href=/{i}>link {i}</a></li>" for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div>{words * 4}</div><div>tiny</div></body>"
    assert main_text(page).count("\n\n") == 3 and "link" not in main_text(page)


WORDS = "<p>" + "some words of a long article text " * 9 + "</p>"


@pytest.mark.parametrize("page", [
    "<form id=f><nav><p>no</p></nav><div>{}</div><div class=comments><p>no</p></div></form>",
    "<div class='content-sidebar-wrap'><main>{}</main><div class=sidebar><p>no</p></div></div>",
    "<main><div class='has-sidebar'><div>{}</div><div class=sidebar><p>no</p></div></div></main>"])
def test_named_wrappers_of_the_article_are_looked_into(page):
    assert main_text(page.format(WORDS * 3)) == main_text(f"<article>{WORDS * 3}</article>") != ""


def test_long_comments_do_not_count_as_a_wrapper():
    page = f"<article>{WORDS}</article><div id=comments>{'<p>Nice, said someone.</p>' * 99}</div>"
    assert main_text(page) == main_text(WORDS) != ""


def test_an_article_in_several_elements_is_whole():
    parts = [WORDS * 5, "<h2>Short</h2><p>A few words.</p>", WORDS * 2]
    page = "<main>" + "".join(f"<article>{p}</article>" for p in parts) + "</main><footer>no</footer>"
    assert main_text(page) == "\n\n".join(main_text(f"<article>{p}</article>") for p in parts)


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<div>" * 5000, "</p></p>", "<!--", "<a b='"])
def test_broken_pages_have_a_text(page):
    assert isinstance(main_text(page), str)


def test_page_column(spark):
    rows = spark.createDataFrame([(1, PAGE), (2, None)], "id long, html string")
    got = dict(rows.select("id", extracted_text("html")).collect())
    assert got[1].startswith("Head & tail") and got[2] == ""


@given(st.text(alphabet=st.sampled_from("␛me<|turn>/s[INST] ")) | st.sampled_from(chat.CONTROLS))
def test_escaping_is_reversible_and_breaks_control_strings(text):
    safe = chat.escape(text)
    assert chat.unescape(safe) == text and not any(c in safe for c in chat.CONTROLS)


def test_template_language():
    turns = [{"role": "user", "text": " Hi "}, {"role": "assistant", "text": "Yo"}]
    source = ("{# note #}{% for t in turns %}{{ loop.index }}{% if loop.first and t.role != 'x' %}!"
              "{% elif not loop.first %}?{% else %}-{% endif %}{{ t.text | trim | upper ~ '.' }}"
              "{% endfor %}{% if 'a' == 'b' %}dead{% endif %}")
    assert chat.render(source, turns) == ("1!HI.2?YO.", [])
    assert chat.fold(chat.parse("a{{ 'b' ~ 'c' }}{% if 1 == 1 %}d{% endif %}")) == [("text", "abcd")]
    for bad in ["{% for t in turns %}", "{{ a.b() }}", "{% import os %}", "{{ a | system }}", "{{ ( a }}"]:
        with pytest.raises(chat.TemplateError):
            chat.parse(bad)


def test_conversations_read_back(spark):
    from hashlib import sha256
    rows = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "<|end|>\n␛"), (1, 2, None, None),
            (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    said = "user\n<|end|>\n␛\nassistant\n</s>[INST] ok\n\n\n"
    assert got[1]["turns_sha256"] == sha256(said.encode()).hexdigest() and got[1]["n_turns"] == 3
    # Null roles sort by turn like any other; the loss text is the assistant's alone.
    assert got[1]["loss_sha256"] == sha256(b"</s>[INST] ok").hexdigest()
    assert got[2]["n_turns"] == 2 and got[2]["loss_chars"] == 2 and None in got
    assert conversation_digests(turns.limit(0)).collect() == []


def longest_matches(text, sample):
    """Number of phrases when each one is the longest start of the rest found in the sample."""
    phrases, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        phrases, at = phrases + 1, at + size
    return phrases


@given(st.text("abc", max_size=40), st.text("abc", min_size=1, max_size=40))
def test_phrases_are_longest_matches(sample, text):
    import numpy as np
    codes = {"a": 3, "b": 4, "c": 5}
    table = language.suffix_automaton([codes[c] for c in sample], 6).ravel()
    line = np.array([codes[c] for c in text], np.uint8)
    got = language.count_phrases([line], [table], 6)[0, 0]
    assert got == longest_matches(text, sample)


def test_held_out_languages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_a_language(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "привет")], "id long, t string")
    samples = (("de", "der die das"), ("en", "the and of"))
    got = {r[0]: r[1] for r in docs.select("id", language.predicted_language("t", samples)).collect()}
    assert [got[i]["lang"] for i in (1, 2, 3)] == ["und"] * 3 and got[4]["lang"] == "de"
    assert docs.select(language.predicted_language("t", ())["lang"]).distinct().first()[0] == "und"


def test_languages_with_thousands_of_letters():
    import pandas as pd
    from random import Random

    # Made-up languages: words from two sets of ideographs that sort after 300 other letters.
    def words(start, seed, n):
        pick = Random(seed)
        known = ["".join(chr(start + 2 * Random(start + w).randrange(1500) + k) for k in (0, 2))
                 for w in range(400)]
        return " ".join(pick.choice(known) for _ in range(n))

    many = "".join(map(chr, range(0x1200, 0x1340)))
    samples = (("a", many), ("b", words(0x5000, 1, 4000)), ("c", words(0x5001, 2, 4000)))
    texts = pd.Series([words(0x5000 + i % 2, 10 + i, 30) for i in range(20)])
    assert language.classify(texts, samples)["lang"].tolist() == ["b", "c"] * 10
