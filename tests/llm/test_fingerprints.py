import regex
import xxhash
from pyspark.sql import functions as F

from pitwall.llm import fingerprints as fp

WORD = regex.compile(r"[\u0E00-\u0E7F\u3040-\u9FFF]"
                     r"|[^\x00-\x2F\x3A-\x60\x7B-\x7F\u2000-\u206F\u3000-\u303F\u0E00-\u0E7F\u3040-\u9FFF]+")


def brute_force(text, gram, window):
    """Every run hashed and every window searched, one by one."""
    words = WORD.findall((text or "").lower())
    hashes = []
    for i in range(max(1, len(words) - gram + 1) if words else 0):
        seed = 42
        for word in words[i:i + gram]:
            seed = xxhash.xxh64_intdigest(word.encode(), seed)
        hashes.append(seed - 2**64 if seed >= 2**63 else seed)
    kept = []
    for i in range(max(1, len(hashes) - window + 1) if hashes else 0):
        at = min(range(i, min(i + window, len(hashes))), key=lambda j: (hashes[j] >> 31, -j))
        if at not in kept:
            kept.append(at)
    return [(hashes[at], at) for at in kept]


def test_fingerprints_equal_a_search_of_every_window(table, corpus):
    rows = corpus + [(400, "漢字かな交じり文 and words"), (401, "one two"), (402, "a b c d e"), (403, "same " * 50)]
    for gram, window in ((fp.GRAM, fp.WINDOW), (2, 1), (3, 9)):
        got = fp.fingerprints(table(rows), gram, window).select("doc_id", "text", "fingerprint", "text_key").collect()
        assert len(got) == len(rows)
        for row in got:
            assert list(zip(*row["fingerprint"])) == brute_force(row["text"], gram, window)


def test_shared_runs_always_share_a_fingerprint(table):
    words = [f"w{i}" for i in range(400)]
    run = [f"shared{i}" for i in range(fp.GRAM + fp.WINDOW - 1)]
    rows = [(i, " ".join(words[7 * i:7 * i + i] + run + words[200 + 3 * i:203 + 4 * i])) for i in range(40)]
    prints = [set(row[0]["hashes"]) for row in fp.fingerprints(table(rows)).select("fingerprint").collect()]
    assert all(one & other for one in prints for other in prints)


def test_likeness(table):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(1, text), (2, text.upper()), (3, text[:len(text) // 2]), (4, ""), (5, None), (6, "nothing in common at all")]
    docs = fp.fingerprints(table(rows)).select("doc_id", F.col("fingerprint").alias("p"))
    pairs = docs.crossJoin(docs.select(F.col("doc_id").alias("other"), F.col("p").alias("q")))
    near = {(r[0], r[1]): r[2] for r in pairs.select("doc_id", "other", fp.likeness(F.col("p"), F.col("q"))).collect()}
    assert near[1, 2] == near[4, 5] == near[6, 6] == 1.0
    assert near[1, 6] == near[1, 4] == 0.0
    assert 0.4 < near[1, 3] < 0.6 and near[1, 3] == near[3, 1]
    assert fp.fingerprints(table([])).count() == 0
