"""Packing token sequences into training windows with little padding and few cuts.

Documents are cut into full windows and a remainder. Remainders are counted by
length in steps of a few tokens, every way to fill a window with up to three of
them, or with any number of one length and one other, is listed, and non-negative least
squares says how often to use each way so that the counts come out right. The rounded solution, topped up greedily, fixes
the place of nearly every remainder; what is left over is laid end to end and
cut at the window edges.

Only counts by length reach the driver, at most one row per length step. Tasks
number the pieces of each length themselves, and those numbers plus the counts of the
partitions before give every piece its window without sorting the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.joins import bounded_broadcast
from pitwall.llm.rows import texts
from pitwall.llm.tokens import encoder
from pitwall.session import scratch_path

_PIECES = ("doc_id long, start long, length long, doc_tokens long, ids binary, "
           "step int, part int, number long")
_PLACES = "step int, lo long, hi long, first_sequence long, slot int, each int"


def _pieces(frames: Iterator[pd.DataFrame], tokenizer: str, end_id: int, window: int,
            unit: int) -> Iterator[pd.DataFrame]:
    """Encode texts, cut them at full windows and number the pieces of each length step."""
    encode, part, seen = encoder(tokenizer, end_id).encode, TaskContext.get().partitionId(), Counter()
    for frame in frames:
        for first in range(0, len(frame), 512):
            rows = []
            some = frame.iloc[first:first + 512]
            for doc_id, ids in zip(some["doc_id"], encode(list(some["text"]))):
                total = len(ids) // 4
                for start in range(0, total, window):
                    length = min(window, total - start)
                    step = -(-length // unit)
                    rows.append((doc_id, start, length, total, ids[4 * start:4 * (start + length)],
                                 step, part, seen[step]))
                    seen[step] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids",
                                              "step", "part", "number"])
            yield out.astype({"doc_id": "Int64"})


def fillings(steps: int) -> np.ndarray:
    """Ways to make ``steps`` from positive step counts: how often each (1 to ``steps``) is used, a row for each way.

    Up to three pieces in all, or any number of one length beside at most one of another.
    """
    ways = {(a, b, steps - a - b) for a in range(1, steps) for b in range(a, steps) if steps - a - b >= b}
    ways |= {(a,) * n + (steps - n * a,) for a in range(1, steps + 1) for n in range(1, steps // a + 1)}
    matrix = np.zeros((len(ways), steps + 1), np.int64)
    for row, way in zip(matrix, sorted(ways)):
        np.add.at(row, list(way), 1)
    return np.unique(matrix[:, 1:], axis=0)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by adding one active column at a time."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= tolerance:
            break
        active[np.argmax(gain)] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            bad = active & (trial <= tolerance)
            if not bad.any():
                x = trial
                break
            ratio = x[bad] / np.maximum(x[bad] - trial[bad], 1e-300)
            x = x + min(1.0, ratio.min()) * (trial - x)
            active &= x > tolerance
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_windows(counts: np.ndarray) -> tuple[pd.DataFrame, np.ndarray, int]:
    """Places for pieces, given how many there are of each length step (1 to the full window).

    Returns ranges of piece numbers with the first window and slot they go to and how many of them
    each window takes, how many pieces of each step are placed, and the number of windows used.
    """
    ways = fillings(len(counts))
    wanted = np.floor(nonnegative_least_squares(ways.T.astype(float), counts.astype(float)) + 1e-6)
    left, taken, used, places = counts.copy(), np.zeros(len(counts), np.int64), 0, []
    order = np.argsort(-wanted, kind="stable")
    for limit in (wanted, np.full(len(ways), np.inf)):
        for way in order:
            need = ways[way]
            held = np.flatnonzero(need)
            times = int(min(limit[way], (left[held] // need[held]).min()))
            if times <= 0:
                continue
            slot = 0
            for at in held:
                each = int(need[at])
                places.append((int(at) + 1, int(taken[at]), int(taken[at]) + times * each, used, slot, each))
                slot += each
            taken += need * times
            left -= need * times
            used += times
    return pd.DataFrame(places, columns=["step", "lo", "hi", "first_sequence", "slot", "each"]), taken, used


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048,
                   unit: int = 16) -> DataFrame:
    """Every document's pieces with the window (``sequence_id``) and ``offset`` they go to.

    Also returns each piece's ``start`` in its document, ``length``, ``ids``
    (unsigned 32-bit, little-endian) and the document's ``doc_tokens``. Windows hold at
    most ``window`` tokens, without gaps. A null or empty text is one closing
    id; repeated rows are packed each; an empty table gives no pieces.
    """
    if window % unit:
        raise ValueError("window must be a multiple of unit")
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    (texts(docs).select("doc_id", "text")
     .mapInPandas(partial(_pieces, tokenizer=tokenizer, end_id=end_id, window=window, unit=unit), _PIECES)
     .write.option("compression", "zstd").parquet(path))
    pieces = spark.read.schema(_PIECES).parquet(path)

    by_part = pieces.groupBy("step", "part").agg(F.count(F.lit(1)).alias("n"))
    before = by_part.select("step", "part", (F.sum("n").over(
        Window.partitionBy("step").orderBy("part")) - F.col("n")).alias("before"))
    counts = np.zeros(window // unit, np.int64)
    for step, n in by_part.groupBy("step").agg(F.sum("n")).collect():
        counts[step - 1] = n
    places, taken, used = plan_windows(counts)
    # one row per use of a length step, bounded by the number of fillings
    table = F.broadcast(spark.createDataFrame(places, _PLACES)) if len(places) else \
        spark.createDataFrame([], _PLACES)
    numbered = pieces.join(bounded_broadcast(before), ["step", "part"]).withColumn(
        "number", F.col("number") + F.col("before"))
    columns = ["doc_id", "start", "length", "doc_tokens", "ids"]
    placed = numbered.alias("p").join(table.alias("t"), (F.col("p.step") == F.col("t.step"))
                                      & (F.col("number") >= F.col("lo")) & (F.col("number") < F.col("hi")))
    ahead = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("slot")) - F.col("length")
    nth = F.col("number") - F.col("lo")
    placed = placed.select(*columns, (F.col("slot") + nth % F.col("each")).alias("slot"),
                           (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id")).withColumn("offset", ahead).drop("slot")

    limits = F.array(*[F.lit(int(n)) for n in taken])
    rest = numbered.filter(F.col("number") >= F.element_at(limits, F.col("step")))
    sums = rest.groupBy("part").agg(F.sum("length").alias("n"))
    bases = sums.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    at = F.col("base") + F.sum("length").over(
        Window.partitionBy("part").orderBy("step", "number")) - F.col("length")
    laid = rest.join(F.broadcast(bases), "part").withColumn("at", at)
    w = F.lit(window)
    cut = laid.select("*", F.explode(F.sequence(F.floor(F.col("at") / w), F.floor(
        (F.col("at") + F.col("length") - 1) / w))).alias("k"))
    low = F.greatest(F.col("at"), F.col("k") * w)
    high = F.least(F.col("at") + F.col("length"), (F.col("k") + 1) * w)
    skip = (low - F.col("at")).cast("int")
    size = high - low
    cut = cut.select("doc_id", (F.col("start") + skip).alias("start"), size.alias("length"), "doc_tokens",
                     F.expr("ids").substr(4 * skip + 1, (4 * size).cast("int")).alias("ids"),
                     (F.col("k") + used).alias("sequence_id"), (low - F.col("k") * w).alias("offset"))
    return placed.unionByName(cut)
