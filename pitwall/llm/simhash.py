"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Close fingerprints are found by a ring of segments. If two 64-bit values differ
in at most ``d`` bits, then somewhere on the ring a chain of segments starts
whose first segments stay within their share of ``d`` for every length of the
chain. With 2d + 1 segments the first two of that chain must be equal, which
gives the key that candidates are joined on; the longer chains are then tested
in turn, and only what passes them all is compared in full.

Equal fingerprints are collapsed first. A bucket that still holds very many
different ones is not compared at once. For a distance of two, each fingerprint is linked to the
values one bit away from it, which joins exactly those at most two bits apart.
For other distances the bucket is dealt into blocks, and every two blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.components import connected_components
from pitwall.llm.rows import KEYS, keep_rows, texts, whole_groups
from pitwall.session import checkpoint_dir

SEED, BITS = 42, 64
COMPARED_BUCKET = 1024


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles (repeats count); 0 for a text without words.

    Only A-Z are lower-cased, words end at ASCII white space, and a text with fewer
    words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
        starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 14):
        part = hashes[first:first + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(frames: Iterator[pd.DataFrame], shingle: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        prints = np.array([fingerprint(text, shingle) for text in frame.pop("text")], np.uint64)
        yield frame.assign(print=prints.view(np.int64))


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each of the 2 * distance + 1 segments."""
    edges = np.linspace(0, BITS, 2 * distance + 2).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges[:-1], edges[1:])]


def _mask(segments: list[tuple[int, int]]) -> int:
    return sum(((1 << width) - 1) << first for first, width in segments)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _chain_links(frames: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Within each bucket, test growing chains and link what is close to the smallest it reaches."""
    segments = _segments(distance)
    count = len(segments)
    chains = [[(np.uint64(_mask([segments[(start + i) % count] for i in range(length)])),
                length * distance // count) for length in range(3, count + 1)] for start in range(count)]
    for frame in whole_groups(frames, "bucket"):
        prints = frame["print"].to_numpy().view(np.uint64)
        buckets, starts = frame["bucket"].to_numpy(), frame["chain"].to_numpy()
        edges = np.append(np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])), len(frame))
        left, right = [], []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            group = prints[a:b]
            differ = group[:, None] ^ group[None, :]
            near = np.ones(differ.shape, bool)
            for mask, budget in chains[starts[a]]:
                near &= np.bitwise_count(differ & mask) <= budget
            label = np.arange(b - a)
            while True:
                lower = np.where(near, label[None, :], b - a).min(1)
                if (lower == label).all():
                    break
                label = lower
            moved = np.flatnonzero(label != np.arange(b - a))
            left.append(group[moved])
            right.append(group[label[moved]])
        if left:
            yield pd.DataFrame({"a": np.concatenate(left).view(np.int64),
                                "b": np.concatenate(right).view(np.int64)})


def close_links(prints: DataFrame, distance: int, compared: int = COMPARED_BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the fingerprints reachable in steps of ``distance`` bits.

    ``prints`` holds each fingerprint once in ``print``. Buckets above
    ``compared`` fingerprints take the way without comparisons if the distance is 2,
    and are compared in blocks of about that size otherwise.
    """
    segments = _segments(distance)
    keys = []
    for start in range(len(segments)):
        chain = _mask([segments[start], segments[(start + 1) % len(segments)]])
        keys.append(F.struct(F.lit(start).alias("chain"), F.xxhash64(
            F.lit(start), F.col("print").bitwiseAND(F.lit(_signed(chain)))).alias("bucket")))
    rows = prints.select("print", F.explode(F.array(*keys)).alias("k")).select("print", "k.*")
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = rows.join(sizes, "bucket").checkpoint()

    def compare(buckets: DataFrame) -> DataFrame:
        return (buckets.select("bucket", "chain", "print")
                .repartition("bucket").sortWithinPartitions("bucket", "print")
                .mapInPandas(partial(_chain_links, distance=distance), "a long, b long"))

    links = compare(shared.filter(F.col("n") <= compared))
    if distance != 2:
        blocks = F.ceil(F.col("n") / compared)
        pairs = (shared.filter(F.col("n") > compared)
                 .withColumn("own", F.pmod(F.xxhash64(F.lit("block"), "print"), blocks))
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).filter("own != other"))
        return links.unionByName(compare(pairs.withColumn(
            "bucket", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))))
    crowded = shared.filter(F.col("n") > compared).select("print").distinct()
    if crowded.isEmpty():
        return links
    flips = F.array(F.lit(0), *[F.lit(_signed(1 << bit)) for bit in range(BITS)])
    around = crowded.select("print", F.explode(F.transform(
        flips, lambda bit: F.col("print").bitwiseXOR(bit))).alias("near"))
    firsts = around.groupBy("near").agg(F.min("print").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return links.unionByName(around.join(firsts, "near").filter(F.col("print") != F.col("b"))
                             .select(F.col("print").alias("a"), "b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Every row's fingerprint and group of near duplicates.

    Two documents are linked when their fingerprints differ in at most
    ``distance`` bits. Returns ``doc_id``, the key columns, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest doc_id reachable over links; null if none
    has an id) and ``kept``, true for the row with the smallest key of its
    group. Null and empty texts have fingerprint 0. An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    rows = (texts(docs).mapInPandas(partial(_fingerprints, shingle=shingle),
                                    "doc_id long, doc_key long, text_key long, print long").checkpoint())
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"),
                                       F.min(F.struct(*KEYS)).alias("first_key")).checkpoint()
    parts = connected_components(close_links(prints.select("print"), distance), "a", "b")
    grouped = (prints.join(parts, prints["print"] == parts["node"], "left")
               .select("print", "first_id", "first_key", F.coalesce("component", "print").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"),
                                                F.min("first_key").alias("kept_key"))
    groups = grouped.join(smallest, "component").select("print", "component_id", "kept_key")
    return rows.join(groups, "print").select(
        "doc_id", *KEYS, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id",
        (F.struct(*KEYS) == F.col("kept_key")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all its columns."""
    return keep_rows(docs, near_duplicate_groups(docs, shingle, distance).filter("kept"), once=True)
