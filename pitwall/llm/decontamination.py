"""Finding benchmark text inside training documents.

Of every run of windows, only the smallest hash of a few words (a fingerprint)
is kept, on both sides. A document and a benchmark item that share a window
always share its fingerprint, so documents are looked up by fingerprint first;
around each hit the full windows are then compared, which extends the hit to
all that is shared. Items shorter than a window are looked up whole.

The look-up uses a table of bits of fixed size built from the benchmark, so what
is broadcast does not grow with it; the exact join on window hashes follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.hashing import gram_hashes, window_minima, word_hashes
from pitwall.llm.rows import KEYS, keep_rows, texts
from pitwall.session import checkpoint_dir

WINDOW, GRAM = 10, 5
_SLOT_BITS = 22
_WINDOWS = "item_id string, size int, hash long, slots array<int>"
_SCANNED = ("doc_id long, doc_key long, text_key long, n_words long, "
            "hits array<struct<size:int,start:int,hash:long>>")


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _item_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each item's windows, and the slots of its fingerprints beside the first one."""
    for frame in frames:
        rows = []
        for item_id, text in zip(frame["item_id"], frame["text"]):
            words = word_hashes(text)
            size = min(WINDOW, len(words))
            if not size:
                continue
            windows = gram_hashes(words, size)
            grams = gram_hashes(words, GRAM)[window_minima(
                gram_hashes(words, GRAM), WINDOW - GRAM + 1)] if size == WINDOW else windows
            slots = np.unique(_slots(grams))
            rows += [(item_id, size, h, slots if i == 0 else None)
                     for i, h in enumerate(windows.view(np.int64).tolist())]
        yield pd.DataFrame(rows, columns=["item_id", "size", "hash", "slots"])


def _scan(frames: Iterator[pd.DataFrame], table, short: list[int]) -> Iterator[pd.DataFrame]:
    """Count words, and list the windows around fingerprints that the benchmark may hold."""
    known = np.unpackbits(table.value).view(bool)
    for frame in frames:
        counts, hits = [], []
        for text in frame.pop("text"):
            words = word_hashes(text)
            counts.append(len(words))
            found = []
            if len(words) >= WINDOW:
                grams = gram_hashes(words, GRAM)
                at = window_minima(grams, WINDOW - GRAM + 1)
                at = at[known[_slots(grams[at])]]
                if len(at):
                    windows = gram_hashes(words, WINDOW).view(np.int64)
                    starts = np.unique(at[:, None] - np.arange(WINDOW - GRAM + 1))
                    starts = starts[(starts >= 0) & (starts < len(windows))]
                    found += [(WINDOW, s, h) for s, h in zip(starts.tolist(), windows[starts].tolist())]
            for size in short:
                grams = gram_hashes(words, size)
                starts = np.flatnonzero(known[_slots(grams)])
                found += [(size, s, h) for s, h in zip(
                    starts.tolist(), grams[starts].view(np.int64).tolist())]
            hits.append(found)
        yield frame.assign(n_words=counts, hits=hits)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What every document shares with the items of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, the key columns, ``n_words``, ``n_hit`` (words inside any shared window),
    ``item_ids`` (the items, sorted as strings), ``spans`` (start and length in words) and
    ``contaminated``. Null texts have no words; items without words or without
    an id match nothing; repeated items count once. Empty tables give no hits.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    items = (benchmark.filter("item_id is not null and text is not null")
             .select(F.col("item_id").cast("string").alias("item_id"), "text")
             .mapInPandas(_item_windows, _WINDOWS).checkpoint())
    table = np.zeros(1 << _SLOT_BITS, bool)
    slots = items.select(F.explode("slots").alias("slot")).distinct()  # at most 2**22 small numbers
    table[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    short = sorted(row[0] for row in items.select("size").distinct().collect() if row[0] < WINDOW)
    shared = spark.sparkContext.broadcast(np.packbits(table))
    scanned = texts(docs).mapInPandas(partial(_scan, table=shared, short=short), _SCANNED).checkpoint()
    windows = items.select("size", "hash", "item_id").distinct()
    found = (scanned.filter(F.size("hits") > 0).select(*KEYS, F.explode("hits").alias("hit"))
             .select(*KEYS, "hit.*").distinct().join(windows, ["size", "hash"])
             .groupBy(*KEYS).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                                 F.sort_array(F.collect_set(F.struct("start", "size"))).alias("spans")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["start"] + span["size"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), span["start"] + span["size"]
                                    - F.greatest(seen["end"], span["start"]))).alias("n")),
        lambda seen: seen["n"].cast("long"))
    empty = F.array().cast("array<string>")
    return scanned.drop("hits").join(found, KEYS, "left").select(
        "doc_id", *KEYS, "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", empty).alias("item_ids"), "spans",
        F.col("spans").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, with all their columns."""
    clean = benchmark_hits(docs, benchmark).filter("not contaminated").select(*KEYS).distinct()
    return keep_rows(docs, clean)
