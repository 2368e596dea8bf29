"""The jobs over stored tables, and what each stage of the pipeline drops. All texts are made up."""

import base64
import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from pitwall.llm import queries
from pitwall.llm.tokens import Encoder


@pytest.fixture(scope="module")
def base(spark, table, corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text) for i, text in corpus if i is not None and i != 305]
    table(rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, f"https://example.org/{i}", text) for i, text in rows],
                          "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([("item", " ".join(f"question{i}" for i in range(12)))],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: text or "" for i, text in rows}


def lower(text):
    return text.encode().lower()


def test_copies(spark, base):
    folder, texts = base
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(lower(text), []).append(doc_id)
    expected = {(i, max(groups[lower(text)]), len(groups[lower(text)]), i == max(groups[lower(text)]),
                 hashlib.sha256(lower(text)).hexdigest()) for i, text in texts.items()}
    assert set(map(tuple, queries.exact_duplicates(spark, folder).collect())) == expected


def test_archives(spark, base):
    folder, texts = base
    first = {}
    for page_id, text in sorted(texts.items()):
        first.setdefault(text, page_id)
    expected = {(i, len(text.encode()), base64.b32encode(hashlib.sha1(text.encode()).digest()).decode(),
                 "response" if first[text] == i else "revisit", None if first[text] == i else first[text])
                for i, text in texts.items()}
    found = queries.web_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert set(map(tuple, found.collect())) == expected


def test_token_files_and_windows(spark, base):
    folder, texts = base
    start, expected = 0, set()
    encode = Encoder(queries.tokenizer("byte_bpe_50k.json"), 0).encode
    for doc_id, text in sorted(texts.items()):
        ids = encode([text])[0]
        expected.add((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert set(map(tuple, queries.token_files(spark, folder).collect())) == expected
    encode = Encoder(queries.tokenizer("word_bpe_49k.json"), 1).encode
    ids = {doc_id: np.frombuffer(encode([text])[0], "<u4") for doc_id, text in texts.items()}
    for piece in queries.packed_windows(spark, folder).collect():
        own = ids[piece.doc_id][piece.start:piece.start + piece.length]
        assert (piece.ids_crc32, piece.doc_tokens) == (zlib.crc32(own.tobytes()), len(ids[piece.doc_id]))


def test_a_fifth_is_held_out(spark):
    rows = spark.range(500).withColumnRenamed("id", "doc_id").select("doc_id", queries.held_out().alias("held")).collect()
    assert all(row.held == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows)


def test_pipeline_stages_drop_what_they_should(spark, base, table):
    folder, _ = base
    text = " ".join(f"word{i}" for i in range(400))
    leak = text[:300] + " " + " ".join(f"question{i}" for i in range(11)) + " " + " ".join(f"other{i}" for i in range(50))
    docs = table([(1, text), (2, text.upper()), (3, text + " end"), (4, leak), (5, "Something else altogether."), (6, None)])
    stages = dict(corpus_pipeline.STAGES)
    left = {name: {row.doc_id for row in stages[name](spark, docs, folder).collect()}
            for name in ("exact_dedup", "near_dedup", "decontamination")}
    assert left["exact_dedup"] == {2, 3, 4, 5, 6}
    assert len(left["near_dedup"] & {1, 2, 3}) == 1 and left["near_dedup"] >= {4, 5, 6}
    assert left["decontamination"] == {1, 2, 3, 5, 6}
