"""Hard negatives for contrastive training, by exact integer scores from look-up tables.

Every component becomes a small whole number, and every vector its bits, plane by plane: one
byte holds the same bit of eight neighbouring dimensions. For an anchor and eight dimensions, a table lists the
sum of the anchor's numbers for each of the 256 choices of dimensions. An inner product is then a
sum of table entries found by a candidate's bytes, doubled from plane to plane.

Anchors and candidates are dealt to groups of bounded size, and every task scores one group of anchors
against one of candidates. It returns each anchor's best few, of which Spark keeps the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir

SCALE = 256
# Larger whole numbers count as this one, so that sums over hundreds of dimensions fit 64 bits.
LIMIT = 2**27
ANCHORS_PER_GROUP, CANDIDATES_PER_GROUP, CANDIDATES_PER_TASK = 65_536, 262_144, 4_096
_ANCHORS_AT_ONCE, _CANDIDATES_AT_ONCE = 64, 1024

_POSITIVES = "anchor_id long, id long, score long"
_NEGATIVES = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _pack(frames: Iterator[pd.DataFrame], dims: int, planes: int) -> Iterator[pd.DataFrame]:
    """Each vector's bytes: for every plane, one for each eight dimensions. Short vectors end in zeros."""
    for frame in frames:
        vectors = frame.pop("embedding")
        sizes = vectors.map(len).to_numpy(np.int64)
        whole = np.zeros((len(frame), dims))
        ends = np.cumsum(sizes)
        if len(frame) and ends[-1]:
            whole[np.repeat(np.arange(len(frame)), sizes),
                  np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)] = np.concatenate(vectors.to_list())
        whole = np.clip(np.floor(SCALE * whole), -LIMIT, LIMIT).astype(np.int64)
        bits = (whole[:, None, :] >> np.arange(planes)[:, None]) & 1
        packed = np.packbits(bits.astype(np.uint8), axis=-1, bitorder="little")
        yield frame.assign(bits=[row.tobytes() for row in packed])


def _bytes(bits: pd.Series, planes: int) -> np.ndarray:
    """Bytes by vector, plane and eight dimensions."""
    return np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), planes, -1)


def _tables(packed: np.ndarray) -> np.ndarray:
    """By eight dimensions, choice of them and anchor: the sum of the anchor's chosen numbers."""
    planes = packed.shape[1]
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    numbers = np.tensordot(np.unpackbits(packed, axis=-1, bitorder="little"), weights, (1, 0)).T
    eights = numbers.reshape(-1, 8, len(packed))
    small = 2 * planes + len(numbers).bit_length() < 31
    sums = np.zeros((len(eights), 256, len(packed)), np.int32 if small else np.int64)
    for i in range(8):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + eights[:, i:i + 1]
    return sums


def _scores(tables: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner products by candidate and anchor."""
    total = np.zeros((len(packed), tables.shape[-1]), tables.dtype)
    for plane in reversed(range(packed.shape[1])):
        found = np.zeros_like(total)
        for table, choice in zip(tables, packed[:, plane].T):
            found += table.take(choice, axis=0)
        total = -found if plane == packed.shape[1] - 1 else 2 * total + found
    return total.astype(np.int64)


def _first(rows: np.ndarray, count: int) -> np.ndarray:
    """Of columns (group, id, score), the first ``count`` of each group: highest scores, then smallest ids."""
    rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    starts = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - starts < count]


def _blocks(size: int, at_once: int) -> Iterator[slice]:
    return (slice(at, at + at_once) for at in range(0, size, at_once))


def _positives(anchors: pd.DataFrame, candidates: pd.DataFrame, planes: int, count: int) -> pd.DataFrame:
    """The best rows of each anchor's own label, the anchor itself left out."""
    found = [np.empty((3, 0), np.int64)]
    others = dict(iter(candidates.groupby("label")))
    for label, group in anchors.groupby("label"):
        if label not in others:
            continue
        ids, packed = others[label]["vec_id"].to_numpy(), _bytes(others[label]["bits"], planes)
        for some in _blocks(len(group), _ANCHORS_AT_ONCE):
            own = group["vec_id"].to_numpy()[some]
            tables, best = _tables(_bytes(group["bits"].iloc[some], planes)), []
            for block in _blocks(len(ids), _CANDIDATES_AT_ONCE):
                scores = _scores(tables, packed[block])
                other = ids[block][:, None] != own
                # one more than wanted, as the anchor itself may be among them
                last = np.partition(scores, -count - 1, axis=0)[-count - 1] if len(scores) > count else -2**62
                row, anchor = np.nonzero(other & (scores >= last))
                best.append(_first(np.stack([own[anchor], ids[block][row], scores[row, anchor]]), count))
            found.append(_first(np.concatenate(best, axis=1), count))
    return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["anchor_id", "id", "score"])


def _below(scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray, low: int, count: int) -> np.ndarray:
    """The first ``count`` candidates at or below each wanted score, and at least ``low`` percent of it.

    ``wanted`` has columns (anchor, positive, score); so has the result, with an id and a score added.
    """
    anchor, score = wanted[0], wanted[2]
    most, least = (np.full(scores.shape[1], end) for end in (-2**62, 2**62))
    np.maximum.at(most, anchor, score)
    np.minimum.at(least, anchor, -(-low * score // 100))
    row, column = np.nonzero((scores <= most) & (scores >= least))
    values = scores[row, column]
    order = np.lexsort((ids[row], -values, column))
    row, column, values = row[order], column[order], values[order]
    merged = np.lexsort((np.repeat([0, 1], [len(anchor), len(row)]), -np.append(score, values), np.append(anchor, column)))
    is_wanted = merged < len(anchor)
    start = np.empty(len(anchor), np.int64)
    start[merged[is_wanted]] = np.cumsum(~is_wanted)[is_wanted]
    at = start[:, None] + np.arange(count)
    inside = at < len(row)
    at = np.where(inside, at, 0)
    if not len(row):
        return np.empty((5, 0), np.int64)
    which, nth = np.nonzero(inside & (column[at] == anchor[:, None]) & (100 * values[at] >= low * score[:, None]))
    return np.concatenate([wanted[:, which], [ids[row[at[which, nth]]], values[at[which, nth]]]])


def _negatives(anchors: pd.DataFrame, candidates: pd.DataFrame, planes: int, low: int, count: int) -> pd.DataFrame:
    """For each anchor and positive, the best rows of other labels that score no more than the positive."""
    found = [np.empty((5, 0), np.int64)]
    ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    packed = _bytes(candidates["bits"], planes) if len(ids) else None
    for some in _blocks(len(anchors) if len(ids) else 0, _ANCHORS_AT_ONCE):
        part = anchors.iloc[some]
        tables = _tables(_bytes(part["bits"], planes))
        wanted = np.array([(anchor, p["id"], p["score"]) for anchor, group in enumerate(part["positives"])
                           for p in group], np.int64).T
        best = []
        for block in _blocks(len(ids), _CANDIDATES_AT_ONCE):
            scores = _scores(tables, packed[block])
            scores[labels[block][:, None] == part["label"].to_numpy()] = -2**63
            best.append(_below(scores, ids[block], wanted, low, count))
        best = np.concatenate(best, axis=1)
        pairs = np.unique(best[:3], axis=1, return_inverse=True)
        kept = _first(np.stack([pairs[1].reshape(-1), best[3], best[4]]), count)
        groups = pairs[0][:, kept[0]]
        found.append(np.stack([part["vec_id"].to_numpy()[groups[0]], *groups[1:], *kept[1:]]))
    return pd.DataFrame(np.concatenate(found, axis=1).T,
                        columns=["anchor_id", "positive_id", "positive_score", "id", "score"])


def _ranked(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   low: int = 80) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as its positives do.

    ``vectors`` has ``vec_id`` (integer), ``label`` (integer) and ``embedding`` (numbers). A score is the inner
    product of two vectors whose components x have become floor(256 * x). An anchor's positives are its ``positives``
    best other rows of its label. Each comes with the ``negatives`` best rows of other labels that
    score no more than it does and at least ``low`` percent of that; equal scores are taken by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows take no part if their id, label, vector or any component is null or not finite.
    Short vectors end in zeros. Rows that repeat an id all count as candidates; of anchors with one
    id, the one with the smallest label and vector counts. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"), is_anchor.alias("is_anchor")).filter(
            F.col("vec_id").isNotNull() & F.col("label").isNotNull()
            & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    extent = F.greatest(F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding")))
    size, anchors, dims, most = usable.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding")),
                                           F.max(extent)).first()
    planes = int(min(LIMIT, SCALE * (most or 0) + 1)).bit_length() + 1
    packed = usable.mapInPandas(partial(_pack, dims=max(1, dims or 0), planes=planes),
                                "vec_id long, label long, is_anchor boolean, bits binary").checkpoint()

    groups = 1 + anchors // ANCHORS_PER_GROUP
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = 1 + max(size // CANDIDATES_PER_GROUP, min(tasks // groups, size // CANDIDATES_PER_TASK))
    cells = ["anchor_group", "candidate_group"]

    def dealt(rows: DataFrame, own: int, count: int, other: int, other_count: int):
        """Rows sent to one group of their own kind, beside every group of the other kind."""
        # new columns, as both sides of a pair come from the same table
        return (rows.select(*[F.col(c).alias(c) for c in rows.columns])
                .withColumn(cells[own], F.pmod(F.xxhash64("vec_id"), F.lit(count)))
                .withColumn(cells[other], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))))
                .repartition(groups * slices, *cells).groupBy(*cells))

    chosen = (packed.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "bits")).alias("least"))
              .select("vec_id", "least.*"))
    candidates = packed.drop("is_anchor")
    best = _ranked(dealt(chosen, 0, groups, 1, slices).cogroup(dealt(candidates, 1, slices, 0, groups)).applyInPandas(
        lambda a, c: _positives(a, c, planes, positives), _POSITIVES), ["anchor_id"], positives)
    known = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    near = dealt(chosen.join(known, "vec_id"), 0, groups, 1, slices).cogroup(
        dealt(candidates, 1, slices, 0, groups)).applyInPandas(
            lambda a, c: _negatives(a, c, planes, low, negatives), _NEGATIVES)
    return _ranked(near, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
