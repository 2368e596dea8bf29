"""Removing long passages that also stand elsewhere, by a sparse suffix array.

Only anchors are sorted: positions with the smallest hash of some window, about
one in 100 bytes. Every repeated string of the full length holds an anchor at the
same place in all its copies. Anchors whose first bytes occur once are dropped, and
those with equal surroundings are copies at once, so one of them stands for all. What
is left, with the text around it, is sorted by what follows, which
gives a suffix array with the common prefixes of neighbours. A stack scan over
those prefixes visits the interval tree: every interval is a group of all places that share
a stretch to the right. Within each, how far the places also agree to the left
tells which of them are copies of one long enough string.

An anchor group too large for one task is settled by counting the hashes of
its windows instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pitwall.llm.hashing import byte_values, gram_hashes, mix, slice_hashes, window_minima
from pitwall.llm.rows import KEYS, texts, whole_groups
from pitwall.session import scratch_path

LENGTH, GRAM = 400, 200
LARGEST_GROUP = 20_000
_ANCHORS = "doc_key long, text_key long, at array<int>, span array<long>, hash array<long>, around array<long>"
_CONTEXTS = "doc_key long, text_key long, at int, hash long, before binary, after binary"
_SPANS = "doc_key long, text_key long, span long"
_SPAN_SHIFT = 32
_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _span(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """First byte and end of a stretch in one number, which is far smaller in a shuffle than a pair."""
    return first.astype(np.int64) << _SPAN_SHIFT | last


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    """Texts compressed for a shuffle."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda text: pack(_bytes(text)))


def _unpacked(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _anchors(frames: Iterator[pd.DataFrame], length: int, gram: int) -> Iterator[pd.DataFrame]:
    """Each text's anchors, with a hash of their first bytes and one of all that full strings can reach."""
    for frame in frames:
        rows = []
        for text in frame.pop("text"):
            values = byte_values(_bytes(text))
            grams = gram_hashes(values, gram)
            at = window_minima(grams, length - gram + 1)
            before, after = np.minimum(at, length - gram), np.minimum(len(values) - at, length)
            around = slice_hashes(values, at - before, at + after) ^ mix(before.astype(np.uint64))
            rows.append((at, _span(at - before, at + after), grams[at].view(np.int64), around.view(np.int64)))
        columns = ["at", "span", "hash", "around"]
        yield pd.concat([frame, pd.DataFrame(rows, columns=columns, index=frame.index)], axis=1)


def _contexts(frames: Iterator[pd.DataFrame], length: int, gram: int) -> Iterator[pd.DataFrame]:
    """The text on both sides of every listed anchor, the side before it reversed."""
    reach = length - gram
    for frame in frames:
        rows = []
        for doc_key, text_key, packed, marks in frame.itertuples(index=False):
            data = _unpacked(packed)
            rows += [(doc_key, text_key, a, h, data[max(0, a - reach):a][::-1], data[a:a + length])
                     for a, h in ((mark["at"], mark["hash"]) for mark in marks)]
        yield pd.DataFrame(rows, columns=["doc_key", "text_key", "at", "hash", "before", "after"])


def _common(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of two byte matrices, at most ``most``."""
    differ = a != b
    first = np.where(differ.any(1), differ.argmax(1), a.shape[1])
    return np.minimum(first, most)


def _matrix(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    padded = b"".join(s.ljust(width, b"\0") for s in strings)
    return (np.frombuffer(padded, np.uint8).reshape(-1, width),
            np.fromiter(map(len, strings), np.int64, len(strings)))


def _intervals(shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The interval tree of an array of common prefixes: (first row, last row, common length)."""
    stack = [(0, 0)]
    for row, length in enumerate([*shared.tolist(), 0]):
        first = row
        while stack and stack[-1][1] > length:
            first, common = stack.pop()
            yield first, row, common
        if not stack or stack[-1][1] < length:
            stack.append((first, length))


def _text_order(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}")[:, 0]


def repeated_spans(before: list[bytes], after: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """What repeats around anchors: row, bytes before the anchor and bytes after it, for every interval.

    ``before`` is reversed. All anchors that share their first ``gram`` bytes
    must be given together.
    """
    left, left_size = _matrix(before, max(1, max(map(len, before))))
    right, right_size = _matrix(after, length)
    order = np.lexsort((left_size, _text_order(left), right_size, _text_order(right)))
    left, right, left_size, right_size = left[order], right[order], left_size[order], right_size[order]

    def agree(side: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _common(side[a], side[b], np.minimum(size[a], size[b]))

    # anchors with equal surroundings: all of that is repeated, and one row stands for them
    row = np.arange(len(order))
    same = ((agree(right, right_size, row[1:], row[:-1]) == np.maximum(right_size[1:], right_size[:-1]))
            & (agree(left, left_size, row[1:], row[:-1]) == np.maximum(left_size[1:], left_size[:-1])))
    copied = np.append(same, False) | np.append(False, same)
    found = [(row[copied], left_size[copied], right_size[copied])]
    row = row[np.append(True, ~same)]
    ahead = agree(right, right_size, row[1:], row[:-1])
    edges = np.append(np.flatnonzero(np.append(True, ahead < gram)), len(row))

    pairs = edges[:-1][np.diff(edges) == 2]
    back = agree(left, left_size, row[pairs], row[np.minimum(pairs + 1, len(row) - 1)])
    found += [(row[pairs + side], back, ahead[pairs]) for side in (0, 1)]
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a < 3:
            continue
        group = row[a:b]
        by_left = np.lexsort((left_size[group], _text_order(left[group])))
        ranked, rank = group[by_left], np.argsort(by_left)
        back = agree(left, left_size, ranked[1:], ranked[:-1])
        for first, last, common in _intervals(ahead[a:b - 1]):
            places = np.sort(rank[first:last + 1])
            step = np.minimum.reduceat(back, places[:-1])
            step[-1] = back[places[-2]:places[-1]].min()
            best = np.maximum(np.append(0, step), np.append(step, 0))
            enough = best + common >= length
            found.append((ranked[places[enough]], best[enough], np.full(int(enough.sum()), common)))
    rows, back, ahead = (np.concatenate(column) for column in zip(*found))
    enough = back + ahead >= length
    return order[rows[enough]], back[enough], ahead[enough]


def _scan(frames: Iterator[pd.DataFrame], length: int, gram: int) -> Iterator[pd.DataFrame]:
    for frame in whole_groups(frames, "hash"):
        row, back, ahead = repeated_spans(frame["before"].tolist(), frame["after"].tolist(), length, gram)
        at = frame["at"].to_numpy()[row]
        yield frame[["doc_key", "text_key"]].iloc[row].assign(span=_span(at - back, at + ahead))


def _windows(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Two hashes of every full-length string that holds the anchor."""
    for frame in frames:
        for doc_key, text_key, at, before, after in frame.itertuples(index=False):
            data = byte_values(before[::-1] + after)
            hashes = gram_hashes(data, length)
            yield pd.DataFrame({
                "doc_key": doc_key, "text_key": text_key,
                "first": at - len(before) + np.arange(len(hashes)),
                "h": hashes.view(np.int64), "g": gram_hashes(data * data, length).view(np.int64)})


def repeated_text(docs: DataFrame, length: int = LENGTH, gram: int = GRAM,
                  largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Byte spans of strings of ``length`` bytes or more that also start at another place.

    Returns the key columns and ``span`` (the first byte times 2**32, plus the byte after
    the end) of every occurrence of every group; spans may overlap. Copies within one text
    count, and so do repeated rows. Texts shorter than ``length``, null texts
    and empty tables have no spans.
    """
    spark = docs.sparkSession
    rows = texts(docs).select(*KEYS, "text")
    path = scratch_path(spark, "anchors")
    (rows.mapInPandas(partial(_anchors, length=length, gram=gram), _ANCHORS)
     .filter(F.size("at") > 0).write.option("compression", "zstd").parquet(path))
    anchors = spark.read.schema(_ANCHORS).parquet(path).select(
        *KEYS, F.explode(F.arrays_zip("at", "span", "hash", "around")).alias("a")).select(*KEYS, "a.*")

    # windows keep a group on disk when it is large, and only numbers are in them
    group = Window.partitionBy("hash")
    nearest = group.orderBy("around")
    judged = anchors.select(
        "*", F.lag("around").over(nearest).alias("previous"), F.lead("around").over(nearest).alias("next"),
        F.min("around").over(group).alias("low"), F.max("around").over(group).alias("high"))
    again = F.col("previous").eqNullSafe(F.col("around"))
    copies = judged.filter(again | F.col("next").eqNullSafe(F.col("around"))).select(
        *KEYS, "span")
    varied = judged.filter(~again & (F.col("low") != F.col("high"))).select(
        *KEYS, "at", "hash", F.count(F.lit(1)).over(group).alias("n"))
    packed = rows.select(*KEYS, _packed("text").alias("packed"))

    def around(anchors: DataFrame) -> DataFrame:
        marks = anchors.groupBy(*KEYS).agg(F.collect_set(F.struct("at", "hash")).alias("marks"))
        return packed.join(marks, KEYS).mapInPandas(partial(_contexts, length=length, gram=gram), _CONTEXTS)

    found = (around(varied.filter(F.col("n") <= largest_group))
             .repartition("hash").sortWithinPartitions("hash")
             .mapInPandas(partial(_scan, length=length, gram=gram), _SPANS)).unionByName(copies)
    windows = (around(varied.filter(F.col("n") > largest_group)).select(*KEYS, "at", "before", "after")
               .mapInPandas(partial(_windows, length=length),
                            "doc_key long, text_key long, first int, h long, g long"))
    place = F.struct(*KEYS, "first")
    shared = windows.groupBy("h", "g").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a != b")
    first = F.col("first").cast("long")
    return found.unionByName(windows.join(shared, ["h", "g"]).select(
        *KEYS, (F.shiftleft(first, _SPAN_SHIFT) + first + length).alias("span")))


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for packed, spans in zip(frame["packed"], frame["spans"]):
            data, kept, end, removed, runs = _unpacked(packed), [], 0, 0, 0
            for span in spans if spans is not None else ():
                first, last = int(span) >> _SPAN_SHIFT, int(span) & ((1 << _SPAN_SHIFT) - 1)
                if first > end or not runs:
                    kept.append(data[end:first])
                    runs += 1
                    end = first
                removed += max(0, last - end)
                end = max(end, last)
            rows.append((len(data), removed, runs, b"".join(kept) + data[end:]))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        yield out.assign(doc_id=frame["doc_id"].astype("Int64").to_numpy())


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM,
                   largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Every text without what :func:`repeated_text` finds in it.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes; a cut may fall inside a character.
    """
    spans = repeated_text(docs, length, gram, largest_group).groupBy(*KEYS).agg(
        F.sort_array(F.collect_set("span")).alias("spans")).checkpoint()
    rows = texts(docs).select("doc_id", *KEYS, _packed("text").alias("packed"))
    return rows.join(spans, KEYS, "left").select("doc_id", "packed", "spans").mapInPandas(_cut, _KEPT)
