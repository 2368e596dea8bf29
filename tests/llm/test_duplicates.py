"""Exact and near duplicates against brute-force versions."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from pitwall.llm.exact_dedup import LOWER, UPPER, drop_copies, duplicate_groups
from pitwall.llm.simhash import close_links, drop_near_duplicates, near_duplicate_groups
from pitwall.functions.components import connected_components

LOWERED = str.maketrans(UPPER, LOWER)


@pytest.mark.parametrize("partitions", [1, 4, 60])
def test_exact_groups_match_brute_force(table, corpus, partitions):
    groups = defaultdict(list)
    for i, text in corpus:
        groups[(text or "").translate(LOWERED)].append(i)
    found = duplicate_groups(table(corpus), partitions).collect()
    assert len(found) == len(corpus)
    sizes = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in found:
        ids = sizes[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
    kept = Counter(r.text_sha256 for r in found if r.kept)
    assert kept == Counter(sizes.keys())
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_copies_keeps_columns_and_one_row_per_text(table, corpus):
    docs = table(corpus)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [(r.text or "").translate(LOWERED) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({(t or "").translate(LOWERED) for _, t in corpus})
    assert drop_copies(table([])).count() == 0


def simhash(text):
    words = (text or "").translate(LOWERED).encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(prints, distance):
    values = sorted(set(prints))
    label = {v: v for v in values}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= distance:
                label[root(a)] = root(b)
    return {v: root(v) for v in values}


def test_near_groups_match_brute_force(table, corpus):
    rows = corpus + [(500 + i, corpus[-9][1] + f" tail{i}") for i in range(30)]
    prints = {(i, text): simhash(text) for i, text in rows}
    label = reachable(prints.values(), 2)
    members = defaultdict(list)
    for (i, _), value in prints.items():
        members[label[value]].append(i)
    expected = Counter((i, f"{simhash(text):016x}", min(
        (j for j in members[label[simhash(text)]] if j is not None), default=None)) for i, text in rows)
    found = near_duplicate_groups(table(rows)).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected
    docs = table(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(members)
    assert near_duplicate_groups(table([])).count() == 0


@pytest.mark.parametrize("compared, distance", [(1000, 2), (4, 2), (1000, 3), (4, 3), (4, 1)])
def test_links_connect_what_is_reachable(spark, compared, distance):
    draw = np.random.default_rng(3)
    values = {int(x) for x in draw.integers(0, 2**63, 40)}
    for _ in range(400):
        value = draw.choice(np.array(sorted(values), np.uint64))
        for bit in draw.integers(0, 64, draw.integers(1, 4)):
            value ^= np.uint64(1) << np.uint64(bit)
        values.add(int(value))
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "print long")
    parts = connected_components(close_links(prints, distance, compared), "a", "b").collect()
    found = defaultdict(set)
    for r in parts:
        if r.node in set(signed):
            found[r.component].add(r.node)
    expected = defaultdict(set)
    for value, label in reachable(values, distance).items():
        expected[label].add(int(np.uint64(value).view(np.int64)))
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)
