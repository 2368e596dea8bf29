"""Writing web pages as WARC archives and reading the records back.

Archives are split among tasks at the version line that opens a record. That line may
also stand inside a page, so a split only proposes records: each one tells how
long it is and so where its successor must start. From the start of the file,
pointers to successors are followed in doubling jumps, and only records on that chain are
real; what lies between them is put back together as payload.

Both directions use Spark's own text files, so archives can be on any file
system that Spark reaches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.joins import bounded_broadcast
from pitwall.session import checkpoint_dir

VERSION, END, BLANK = "WARC/1.0\r\n", "\r\n\r\n", "\r\n\r\n"
RECORDS_PER_FILE = 20_000
_FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_CHAIN = f"file string, block long, row long, head long, parts int, {_FIELDS}"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in base 32, five hex digits to four characters at a time."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of equal payloads of at least ``revisit_bytes``, the page with the smallest id is a
    response that holds the payload; the others are revisits that refer to it. A
    null page is an empty payload, rows that repeat the smallest id are all
    responses, and a row without an id revisits one that has an id. Other columns are left out.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                        payload_digest(html).alias("digest"), F.octet_length(html).alias("size"))
    first = (rows.filter(F.col("size") >= revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    "size", F.lit(BLANK))
    body = F.when(revisit, http).otherwise(F.concat(http, "html"))
    address = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]+", "%20")
    record = F.concat(
        F.lit(VERSION + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"), F.lit("\r\nWARC-Target-URI: "), address,
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), name("first"), F.lit(
            "\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))
        .otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(body), F.lit(BLANK), body)
    (rows.join(bounded_broadcast(first), "digest", "left").select(record.alias("value"))
     .write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _header(head: Column, field: str) -> Column:
    return F.regexp_extract(head, rf"(?im)^{field}: *([^\r\n]*)", 1)


def _number(value: Column) -> Column:
    return F.regexp_extract(value, r"(\d+)", 1).try_cast("long")


def _page(value: Column) -> Column:
    return F.regexp_extract(value, r"<urn:page:(-?\d+)>", 1).try_cast("long")


def _record(value: Column) -> list[Column]:
    """The fields of a complete record, given without its version line."""
    head = F.substring_index(value, BLANK, 1)
    block = F.substring(value, F.length(head) + 5, F.length(value) - F.length(head) - 8)
    http = F.substring_index(block, BLANK, 1)
    payload = F.substring(block, F.length(http) + 5, F.length(block))
    revisit = _header(head, "WARC-Type") == "revisit"
    return [_page(_header(head, "WARC-Record-ID")).alias("page_id"),
            F.when(revisit, _number(_header(http, "Content-Length"))).otherwise(
                F.octet_length(payload).cast("long")).alias("payload_bytes"),
            F.when(revisit, F.replace(_header(head, "WARC-Payload-Digest"), F.lit("sha1:"), F.lit("")))
            .otherwise(payload_digest(payload)).alias("payload_digest"),
            _header(head, "WARC-Type").alias("record_type"),
            _page(_header(head, "WARC-Refers-To")).alias("refers_to")]


def follow_chain(sizes: np.ndarray, claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which candidates of one file are records, and the candidate after each of them.

    ``sizes`` are the bytes from one version line to the next, starting with
    what is before the first; ``claims`` the bytes each candidate says it has, -1 if
    it doesn't say.
    """
    step = len(VERSION)
    starts = np.append(0, np.cumsum(sizes + step))
    count = len(sizes)
    target = starts[:-1] + claims + step
    after = np.searchsorted(starts, target)
    after = np.where((claims >= 0) & (starts[np.minimum(after, count)] == target), after, count + 1)
    jump = np.append(after, [count, count + 1])
    real = np.zeros(count + 2, bool)
    real[1 if count and sizes[0] == 0 else count] = True
    while True:
        known = real.sum()
        real[jump[real]] = True
        if real.sum() == known:
            break
        jump = jump[jump]
    real = real[:count] & (after <= count)
    return np.flatnonzero(real), after[real]


def _chain(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["block", "row"], ignore_index=True)
    first, after = follow_chain(frame["size"].to_numpy(np.int64), frame["claim"].fillna(-1).to_numpy(np.int64))
    parts = after - first
    rows = np.repeat(first, parts) + np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    out = frame.iloc[rows].drop(columns=["size", "claim"])
    return out.assign(head=np.repeat(first, parts), parts=np.repeat(parts, parts))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (recomputed from the payload where the
    record holds it), ``record_type`` and ``refers_to``. A record cut off by
    the end of its file is left out, with everything behind it. An archive without records gives no rows.
    """
    checkpoint_dir(spark)
    value = F.col("value")
    lines = (spark.read.option("lineSep", VERSION).text(path)
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row")))
    head = F.substring_index(value, BLANK, 1)
    claim = F.octet_length(head) + 8 + _number(_header(head, "Content-Length"))
    whole = F.octet_length(value) == claim
    proposed = lines.select("file", "block", "row", F.octet_length(value).alias("size"), claim.alias("claim"),
                            F.when(whole, F.struct(*_record(value))).alias("r"))
    # a file's candidates are a few numbers each, and the writer bounds the records of a file
    chain = (proposed.select("file", "block", "row", "size", "claim", "r.*")
             .groupBy("file").applyInPandas(_chain, _CHAIN).checkpoint())
    fields = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    records = chain.filter("parts = 1").select(*fields)
    broken = chain.filter("parts > 1").select("file", "block", "row", "head")
    if broken.isEmpty():
        return records
    joined = (lines.join(bounded_broadcast(broken), ["file", "block", "row"]).groupBy("file", "head")
              .agg(F.sort_array(F.collect_list(F.struct("block", "row", "value"))).alias("parts"))
              .select(F.array_join("parts.value", VERSION).alias("value")))
    return records.unionByName(joined.select(*_record(value)))
