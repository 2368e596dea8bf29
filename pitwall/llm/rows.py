"""Row identity and whole-group batches shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The pair that identifies a text: its id (null becomes the smallest long) and its hash.
KEYS = ["doc_key", "text_key"]


def key_columns() -> list[Column]:
    """The identity of a row of a table with ``doc_id`` and ``text``; safe for null and repeated ids."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_key"),
            F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key")]


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` ('' for null) and the key columns of every row; other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"), *key_columns())


def keep_rows(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose key is in ``kept``.

    ``kept`` holds each key once. With ``once``, one row stays of rows that
    repeat both id and text.
    """
    packed = docs.select(F.struct("*").alias("row"), *key_columns())
    chosen = packed.join(kept.select(*KEYS), KEYS, "left_semi")
    if once:
        chosen = chosen.dropDuplicates(KEYS)
    return chosen.select("row.*")


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``key`` so that no group spans two batches."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        values = frame[key].to_numpy()
        last = int(np.searchsorted(values, values[-1], side="left"))
        if held and held[-1][key].iloc[-1] == values[-1]:
            held.append(frame)
            continue
        if last or held:
            yield pd.concat([*held, frame.iloc[:last]], ignore_index=True)
        held = [frame.iloc[last:]]
    if held:
        yield pd.concat(held, ignore_index=True)
