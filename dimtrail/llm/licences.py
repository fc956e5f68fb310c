"""Find licence notices: windows of words that are like a template.

Alike means a high Dice coefficient over word bigrams.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtrail.llm.batches import bounded_batches

#: Notices and standard headers by licence name; full texts are files in ``licence_texts``.
NOTICES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the "
        "terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation; either version 3 of the License, or (at your option) any later "
        "version."],
    "all-rights-reserved": [
        "All rights reserved."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
        "this file except in compliance with the License. You may obtain a copy of the "
        "License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in "
        "the LICENSE file."],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International "
        "License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License."],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons "
        "Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons "
        "Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
        "International License."],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related "
        "or neighboring rights to this work."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of "
        "the Eclipse Public License 2.0 which is available at "
        "https://www.eclipse.org/legal/epl-2.0/"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License, or (at your option) any later "
        "version."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 3 of the License, or (at your option) any later "
        "version."],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This program is free software; you can redistribute it and/or modify it under the "
        "terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation; either version 2.1 of the License, or (at your option) any later "
        "version."],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the "
        "terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation; either version 3 of the License, or (at your option) any later "
        "version."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. "
        "2.0. If a copy of the MPL was not distributed with this file, You can obtain one "
        "at https://mozilla.org/MPL/2.0/."],
}
WORD = re.compile(r"[^\W_]+")


def bigrams(text: str) -> Counter:
    """Pairs of neighbouring words of the normalised text: lower case, no punctuation."""
    words = WORD.findall(text.lower())
    return Counter(zip(words, words[1:]))


def known_templates() -> dict[str, list[str]]:
    """Notices, standard headers and full texts by licence name."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted(files("dimtrail.llm").joinpath("licence_texts").iterdir(), key=str):
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return found


class Matcher:
    """Finds the places of a text that are like a template."""

    def __init__(self, templates: dict[str, str | list[str]], least: float):
        known = [(name, pairs) for name, texts in sorted(templates.items())
                 for t in ([texts] if isinstance(texts, str) else texts) if (pairs := bigrams(t))]
        self.least, self.names = least, [name for name, _ in known]
        self.number: dict[tuple[str, str], int] = {}
        for _, pairs in known:
            for pair in pairs:
                self.number.setdefault(pair, len(self.number))
        self.counts = np.zeros((len(self.number), len(known)), np.int32)
        for k, (_, pairs) in enumerate(known):
            for pair, n in pairs.items():
                self.counts[self.number[pair], k] = n
        self.sizes = self.counts.sum(axis=0)

    def notices(self, text: str) -> list[dict]:
        """Line, licence and Dice coefficient of each notice, by line.

        With a and b bigrams the coefficient is at most 2 min(a, b) / (a + b), so a similar
        window has at least least / (2 - least) of the template's bigrams.  Templates of which
        the whole text has fewer are not compared.  Where notices overlap, the one that shares
        most with its template counts.
        """
        words = WORD.findall(text.lower())
        codes = [self.number.get(pair, -1) for pair in zip(words, words[1:])]
        codes = np.array(codes, np.int64)
        at = np.flatnonzero(codes >= 0)
        if not len(at):
            return []
        there, n = np.unique(codes[at], return_counts=True)
        shared = np.minimum(self.counts[there], n[:, None]).sum(axis=0)
        likely = np.flatnonzero(shared * (2 - self.least) >= self.least * self.sizes - 1e-9)
        if not len(likely):
            return []
        ends = np.cumsum([len(WORD.findall(line.lower())) for line in text.split("\n")])
        found = [hit for k in likely for hit in self._windows(codes, at, ends, int(k))]
        found.sort(key=lambda hit: (-hit[0], hit[1], hit[4]))
        taken, chosen = np.zeros(len(codes), bool), []
        for _, start, end, dice, k in found:
            if not taken[start:end].any():
                taken[start:end] = True
                line = int(np.searchsorted(ends, start, "right")) + 1
                chosen.append({"line": line, "licence": self.names[k], "dice": dice})
        return sorted(chosen, key=lambda hit: hit["line"])

    def _windows(self, codes: np.ndarray, at: np.ndarray, ends: np.ndarray, k: int
                 ) -> Iterator[tuple[float, int, int, float, int]]:
        """Similar windows of at least the template's size, and similar shorter lines."""
        size, least = int(self.sizes[k]), self.least
        at = at[self.counts[codes[at], k] > 0]
        # A bigram counts in windows that hold fewer earlier ones than the template has.
        order = np.argsort(codes[at], kind="stable")
        own, place = codes[at][order], at[order]
        nth = np.arange(len(own)) - np.searchsorted(own, own)
        most = self.counts[own, k]
        before = np.where(nth >= most, place[np.maximum(np.arange(len(own)) - most, 0)], -1)

        def shared(width: int) -> np.ndarray:
            change = np.zeros(len(codes) + 1, np.int64)
            first = np.maximum(np.maximum(before, place - width) + 1, 0)
            np.add.at(change, first, 1)
            np.add.at(change, place + 1, -1)
            return np.cumsum(change)[at]

        widest = int(size * (2 - least) / least + 1e-9)
        for width in range(size, widest + 1, max(1, size // 16)):
            both = shared(width)
            dice = 2 * both / (np.minimum(width, len(codes) - at) + size)
            for i in np.flatnonzero(dice >= least):
                last = at[np.searchsorted(at, at[i] + width) - 1]
                yield both[i] * dice[i], int(at[i]), int(last) + 1, float(dice[i]), k
        starts = np.concatenate(([0], ends[:-1]))
        length = ends - starts - 1
        for i in np.flatnonzero((length < size) & (length * (2 - least) >= least * size - 1e-9)):
            line, n = np.unique(codes[starts[i]:ends[i] - 1], return_counts=True)
            n, line = n[line >= 0], line[line >= 0]
            both = int(np.minimum(self.counts[line, k], n).sum())
            dice = 2 * both / (int(length[i]) + size)
            if dice >= least:
                yield both * dice, int(starts[i]), int(ends[i]) - 1, dice, k


def licence_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    templates: dict[str, str | list[str]] | None = None, least: float = 0.8
                    ) -> DataFrame:
    """One row per input row: the id and ``notices``, an array of (line, licence, dice).

    Whole texts are compared in windows of about the size of each template, which may begin
    inside a line and span many; ``line`` is where the notice begins, counted from 1.  Null and
    empty texts have no notices, repeated rows have the same ones, an empty table gives an
    empty result.
    """
    matcher = Matcher(known_templates() if templates is None else templates, least)

    @F.pandas_udf("array<struct<line:long,licence:string,dice:double>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([matcher.notices(t or "") for t in batch], dtype=object)
    return bounded_batches(docs).select(F.col(doc_id), scan(F.col(text)).alias("notices"))
