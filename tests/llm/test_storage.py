"""Archives, token files and packed windows, by exact round trips."""

import base64
import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from pitwall.llm import packing, token_store, warc
from pitwall.llm.tokens import Encoder
from pitwall.session import scratch_path


@pytest.fixture
def folder(spark):
    return os.environ["TOKENIZER_DIR"]


def archived(spark, rows, **options):
    path = scratch_path(spark, "test-archives")
    pages = spark.createDataFrame([(*row, "extra") for row in rows],
                                  "page_id long, url string, html string, digest string")
    warc.write_archives(pages.repartition(3), path, **options)
    return warc.read_archives(spark, path).collect()


def test_archives_round_trip(spark, corpus):
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(i, f"http://site/{i} x\n", text) for i, text in corpus if i is not None and i != 305]
    rows += [(900, None, fake), (901, "u", f"before {fake}{fake} after"), (902, "u", "WARC/1.0\r\n"),
             (903, "u", fake), (904, "u", "é\r\n\r\n"), (None, "u", fake), (None, "u", "no id")]
    first = defaultdict(list)
    for i, _, html in rows:
        first[html or ""].append(i)
    expected = Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        low = min((j for j in first[html or ""] if j is not None), default=None)
        expected[(i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                  "response" if i == low else "revisit", None if i == low else low)] += 1
    assert Counter(map(tuple, archived(spark, rows))) == expected
    assert all(r.record_type == "response" for r in archived(spark, rows, revisit_bytes=10**6))
    assert archived(spark, []) == []


def test_archives_split_anywhere(spark):
    rows = [(i, "u", f"{i} WARC/1.0\r\n " * (i % 5) + "x" * i) for i in range(200)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1009")
    try:
        found = archived(spark, rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.page_id: r.payload_bytes for r in found} == {i: len(html) for i, _, html in rows}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_tokenizer(folder, corpus, name):
    path = os.path.join(folder, name)
    odd = ["", " ", "  ", " a", "a ", "a  b", "a \n b", "a\n\nb", "\ta\t b", "a b   c", "x\x1c y\x1dz", "a\0b c",
           "don't  we'll 12 345", "é ́e ́", "日本 語\r\n\r\n次", "a　 b", "!\x1f! !", "<|endoftext|> a <|endoftext|>",
           "ΑΣ ΑΣΑ İ", "a   b", "tail \n", "᠎ a​ b"]
    texts = odd + [text or "" for _, text in corpus]
    plain = Tokenizer.from_file(path)
    found = Encoder(path, 7).encode(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids + [7], text


def test_token_files_round_trip(spark, table, corpus, folder):
    tokenizer = os.path.join(folder, "byte_bpe_50k.json")
    files = token_store.write_token_files(table(corpus), scratch_path(spark, "test-tokens"), tokenizer, 0)
    found = sorted(token_store.read_token_files(files).collect(), key=lambda r: r.start)
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(-1 if i is None else i for i, _ in corpus)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    encoded = Counter(zip((i for i, _ in corpus), Encoder(tokenizer, 0).encode([t or "" for _, t in corpus])))
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == encoded

    one = max(files.collect(), key=lambda r: r.documents)
    source = token_store.SeekableFile(one.file)
    wanted = int(source.doc_ids[-1])
    (doc_id, tokens), *_ = source.documents([wanted])
    assert doc_id == wanted and (wanted, tokens.tobytes()) in encoded
    path = one.file.removeprefix("file:")
    with open(path, "rb") as raw:  # any zstandard reader decodes the whole file
        whole = zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read()
    assert whole.startswith(source.frame(0) + source.frame(1))
    empty = token_store.write_token_files(table([]), scratch_path(spark, "test-tokens"), tokenizer, 0)
    assert token_store.read_token_files(empty).count() == 0


@pytest.mark.parametrize("window, unit", [(2048, 16), (64, 4)])
def test_packed_windows_hold_every_token_once(table, corpus, folder, window, unit):
    tokenizer = os.path.join(folder, "word_bpe_49k.json")
    rows = [r for r in corpus if r[0] is not None and r[0] != 305]
    found = packing.pack_documents(table(rows), tokenizer, 1, window, unit).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length * 4 == len(r.ids) > 0
        pieces[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    expected = dict(zip((i for i, _ in rows), Encoder(tokenizer, 1).encode([t or "" for _, t in rows])))
    assert {i: b"".join(ids for _, ids, _ in sorted(parts)) for i, parts in pieces.items()} == expected
    assert all(total * 4 == len(expected[i]) for i, parts in pieces.items() for _, _, total in parts)
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
    assert sorted(windows) == list(range(len(windows)))
    total = sum(len(ids) // 4 for ids in expected.values())
    assert total / (len(windows) * window) > (0.95 if window == 64 else 0.8)
    assert packing.pack_documents(table([]), tokenizer, 1).count() == 0


def test_plan_recovers_a_histogram_made_of_full_windows():
    ways = packing.fillings(128)
    assert (ways @ np.arange(1, 129) == 128).all() and len(np.unique(ways, axis=0)) == len(ways)
    draw = np.random.default_rng(2)
    counts = draw.integers(0, 50, len(ways)) @ ways
    places, taken, used = packing.plan_windows(counts)
    assert (taken <= counts).all() and taken.sum() > 0.97 * counts.sum()
    assert (places.hi - places.lo).sum() == taken.sum()
    assert used * 128 == (taken * np.arange(1, 129)).sum()


def test_plan_places_short_documents():
    counts = np.zeros(128, np.int64)
    counts[:40] = np.random.default_rng(3).integers(1000, 3000, 40)
    places, taken, used = packing.plan_windows(counts)
    assert taken.sum() > 0.99 * counts.sum()
    assert used * 128 == (taken * np.arange(1, 129)).sum()
