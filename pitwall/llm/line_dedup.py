"""Removing lines that occurred earlier, by winnowing line hashes.

Lines are compared in windows: every run of three lines, every line or shorter run
that holds fifty words, and a text of fewer lines as a whole. A window's fingerprint is
the smallest hash of the line pairs in it, so equal windows share it at the same
place. Only windows whose fingerprint occurs more than once are compared as a
whole. Overlapping windows put together extend each match as far as it goes in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.hashing import gram_hashes, window_minima
from pitwall.llm.rows import KEYS, texts
from pitwall.session import checkpoint_dir

RUN, WORDS = 3, 50
_MARKS = "doc_key long, text_key long, marks array<struct<mark:long,span:long,hash:long>>"
_KEPT = "doc_id long, n_lines long, n_removed long, kept string"
# A span is one number: the first line above these bits, the number of lines in them.
_SIZE_BITS = 32


def _windows(lines: list[str], run: int, words: int) -> list[tuple[int, int, int]]:
    """Fingerprint, span and hash of every window of a text.

    A window whose lines but the last and lines but the first are windows too is left
    out: they match wherever it does.
    """
    hashes = np.array([xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass")) for line in lines], np.uint64)
    before = np.cumsum([0] + [len(line.split()) for line in lines])
    longest, found = min(run, len(lines)), []
    shorter = np.zeros(len(lines) + 1, bool)
    for size in range(1, longest + 1):
        enough = (before[size:] - before[:-size] >= words) | (size == longest)
        wanted, shorter = enough & ~(shorter[:-1] & shorter[1:]), enough
        if not wanted.any():
            continue
        gram = min(size, max(1, run - 1))
        grams, windows = gram_hashes(hashes, gram), gram_hashes(hashes, size).view(np.int64)
        for at in window_minima(grams, size - gram + 1).tolist():
            for first in range(max(0, at - size + gram), min(at + 1, len(windows))):
                if wanted[first]:
                    place = np.uint64(size * (run + 1) + at - first)
                    found.append((int((grams[at] ^ place).view(np.int64)), first << _SIZE_BITS | size,
                                  int(windows[first])))
    return found


def _marks(frames: Iterator[pd.DataFrame], run: int, words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.assign(marks=[_windows(text.split("\n"), run, words) for text in frame.pop("text")])


def _drop(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text, later in zip(frame["text"], frame["later"]):
            lines = text.split("\n")
            keep = np.ones(len(lines), bool)
            for span in later if later is not None else ():
                first, size = divmod(int(span), 1 << _SIZE_BITS)
                keep[first:first + size] = False
            rows.append((len(lines), int((~keep).sum()), "\n".join(x for x, k in zip(lines, keep) if k)))
        out = pd.DataFrame(rows, columns=["n_lines", "n_removed", "kept"])
        yield out.assign(doc_id=frame["doc_id"].astype("Int64").to_numpy())


def drop_repeated_lines(docs: DataFrame, run: int = RUN, words: int = WORDS) -> DataFrame:
    """Every text without the lines that stand earlier in the corpus.

    Lines go in runs of ``run`` or more, in runs of any length that hold ``words``
    words or more (split at white space), and as whole texts of fewer than ``run`` lines that equal an
    earlier one. Earlier means a smaller ``doc_id``, or further up in the same text without
    overlap; the first occurrence stays. Returns ``doc_id``, ``n_lines``, ``n_removed`` and ``kept``. A null text is one
    empty line. Rows that repeat id and text are one text: both are treated
    alike. An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    rows = texts(docs)
    marks = (rows.select(*KEYS, "text").mapInPandas(partial(_marks, run=run, words=words), _MARKS)
             .select(*KEYS, F.explode("marks").alias("m")).select(*KEYS, "m.*").checkpoint())
    # repeated rows have equal places and so don't make a fingerprint shared
    at = F.xxhash64(*KEYS, "span")
    shared = marks.groupBy("mark").agg(F.min(at).alias("a"), F.max(at).alias("b")).filter("a != b").select("mark")
    windows = marks.join(shared, "mark").select(*KEYS, "span", "hash").distinct()
    place = F.struct(*KEYS, "span")
    earliest = windows.groupBy("hash").agg(F.min(place).alias("origin"), F.max(place).alias("last")).filter(
        "origin != last").select("hash", "origin")
    same_text = (F.col("origin.doc_key") == F.col("doc_key")) & (F.col("origin.text_key") == F.col("text_key"))
    # equal windows have equal sizes, so the difference of their spans is that of their first lines
    apart = F.shiftright(F.col("span") - F.col("origin.span"), _SIZE_BITS)
    size = F.col("span").bitwiseAND(F.lit((1 << _SIZE_BITS) - 1))
    later = (windows.join(earliest, "hash").filter(~same_text | (apart >= size))
             .groupBy(*KEYS).agg(F.collect_set("span").alias("later")))
    return (rows.join(later, KEYS, "left").select("doc_id", "text", "later")
            .mapInPandas(_drop, _KEPT))
