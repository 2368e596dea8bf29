"""Exact deduplication by sorting texts.

Texts are range-partitioned by splitters that Spark samples from their first
bytes, their hash and their id, then each partition is sorted externally, so
equal texts stand next to each other and one comparison with the neighbour
finds every copy. The splitters include the id, so a text with very many
copies is spread over several partitions. Only the runs at a partition's ends
can continue elsewhere; they are summed by text hash, at most two per
partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import KEYS, keep_rows, texts
from pitwall.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RUNS = ("doc_id long, doc_key long, text_key long, text_sha256 string, "
         "keep_id long, group_size long, first boolean, open boolean, part int")


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare sorted neighbours; a run of equal texts gets the id of its first row and its length."""
    held: list[pd.DataFrame] = []
    text, at_start, part = None, True, TaskContext.get().partitionId()

    def closed(last: bool) -> pd.DataFrame:
        run = pd.concat(held, ignore_index=True)
        return run.assign(keep_id=run["doc_id"].iloc[0], group_size=len(run),
                          first=np.arange(len(run)) == 0, open=at_start or last, part=part)

    for frame in frames:
        if not len(frame):
            continue
        norm = frame.pop("norm").to_numpy()
        new = np.append(text is None or norm[0] != text, norm[1:] != norm[:-1])
        text = norm[-1]
        starts = np.flatnonzero(new)
        if not len(starts):
            held.append(frame)
            continue
        if starts[0]:
            held.append(frame.iloc[:starts[0]])
        if held:
            yield closed(False)
            at_start = False
        run = np.cumsum(new[starts[0]:]) - 1
        inner = frame.iloc[starts[0]:starts[-1]]
        if len(inner):
            sizes = np.diff(starts)
            run = run[:len(inner)]
            yield inner.assign(
                keep_id=frame["doc_id"].iloc[starts[:-1]].to_numpy()[run], group_size=sizes[run],
                first=new[starts[0]:starts[-1]], open=(run == 0) & at_start, part=part)
            at_start = False
        held = [frame.iloc[starts[-1]:]]
    if held:
        yield closed(True)


def duplicate_groups(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every row's group of equal texts, ignoring the case of A-Z only.

    Returns ``doc_id``, the key columns, ``keep_id`` (the largest doc_id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text. A null text counts as empty. Rows without an id sort last, so one
    stays only in a group without any id (``keep_id`` is then null). Of rows
    repeating both id and text one is kept. An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    norm = F.translate("text", UPPER, LOWER)
    newest = F.col("doc_id").desc_nulls_last()
    rows = texts(docs).select("doc_id", *KEYS, norm.alias("norm"))
    order = [F.substring("norm", 1, 16), F.xxhash64("norm")]
    runs = (rows.repartitionByRange(count, *order, newest)
            .sortWithinPartitions(*order, "norm", newest)
            .select("doc_id", *KEYS, "norm", F.sha2("norm", 256).alias("text_sha256"))
            .mapInPandas(_runs, _RUNS).checkpoint())
    ends = (runs.filter("open").groupBy("text_sha256")
            .agg(F.max("keep_id").alias("end_id"), F.count(F.lit(1)).alias("end_size"),
                 F.max(F.struct(F.col("keep_id").isNotNull().alias("has"), "keep_id", "part"))
                 .alias("winner")))
    # at most two runs per partition are open, so this side is bounded by the partition count
    joined = runs.join(F.broadcast(ends), "text_sha256", "left")
    merged = F.col("open") & F.col("end_size").isNotNull()
    return joined.select(
        "doc_id", *KEYS,
        F.when(merged, F.col("end_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(merged, F.col("end_size")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("first") & (~merged | (F.col("keep_id").eqNullSafe(F.col("end_id"))
                                      & (F.col("part") == F.col("winner.part"))))).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of equal texts, with all their columns."""
    return keep_rows(docs, duplicate_groups(docs).filter("kept"), once=True)
