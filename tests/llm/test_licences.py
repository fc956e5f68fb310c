from dimtrail.llm.licences import Matcher, known_templates, licence_notices


def test_notices_in_whole_texts(spark):
    rows = [(1, "words here\nreleased under the mit   license\nAll rights reserved"), (2, None), (3, ""),
            (4, "Released under the bridge of the town."), (5, "x " * 9000 + "\nLicensed under CC BY-NC 4.0.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: [(n["line"], n["licence"]) for n in r[1]] for r in licence_notices(docs).collect()}
    assert got == {1: [(2, "MIT"), (3, "all-rights-reserved")], 2: [], 3: [], 4: [],
                   5: [(2, "CC-BY-NC-4.0")]}
    assert licence_notices(docs.limit(0)).collect() == []


def test_full_texts_headers_and_wrapped_notices():
    known = known_templates()
    matcher = Matcher(known, 0.8)
    for name, texts in known.items():
        for t in texts:
            found = matcher.notices(f"some words before\n{t.strip()}\nand some more words after it")
            assert (2, name) in [(n["line"], n["licence"]) for n in found], (name, t[:60])
    text = "first line\nThis page, as all others here, is released under\nthe MIT License. More words"
    assert [(n["line"], n["licence"]) for n in matcher.notices(text)] == [(2, "MIT")]
    assert matcher.notices("Licensed under the Apache License, Version 1.1") == []
