"""Bound the memory of Python tasks that read whole texts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
MOST_BYTES = 4 << 20


def bounded_batches(texts: DataFrame) -> DataFrame:
    """The same rows, in a session that hands texts to Python a few megabytes at a time.

    Texts run from a word to whole books, so a fixed number of rows says little about their
    size.  A smaller bound that the session already has stays.
    """
    conf = texts.sparkSession.conf
    size = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", (conf.get(BATCH) or "-1").strip().lower())
    bound = int(size[1]) << 10 * " kmgtp".index(size[2] or " ")
    if not 0 < bound <= MOST_BYTES:
        conf.set(BATCH, f"{MOST_BYTES}b")
    return texts
