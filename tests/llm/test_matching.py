"""Benchmark leaks, licence notices and toxicity."""

import re
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import licences, toxicity
from pitwall.llm.decontamination import benchmark_hits, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWERED = str.maketrans(licences.UPPER, licences.LOWER)


def words(text):
    return WORD.findall((text or "").translate(LOWERED))


@pytest.fixture(scope="module")
def items(corpus):
    some = [words(corpus[i][1]) for i in (5, 9, 14, 60)]
    return [(1, " ".join(some[0][:30])), (2, ", ".join(some[1][3:18]).upper()), (30, " ".join(some[2][-4:])),
            (4, " ".join(some[3][20:50])), (4, " ".join(some[3][20:50])), (5, "."), (6, None), (None, "a b"),
            (7, "nothing of this stands in any of the made up texts at all")]


def test_leaks_match_brute_force(spark, table, corpus, items):
    found = benchmark_hits(table(corpus), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = []
    for i, text in corpus:
        have, hit, names = words(text), set(), set()
        for item, phrase in items:
            wanted = words(phrase)
            size = min(10, len(wanted))
            if item is None or not size:
                continue
            windows = {tuple(wanted[p:p + size]) for p in range(len(wanted) - size + 1)}
            for p in range(len(have) - size + 1):
                if tuple(have[p:p + size]) in windows:
                    hit.update(range(p, p + size))
                    names.add(str(item))
        expected.append((i, len(have), len(hit), tuple(sorted(names)), bool(hit)))
    assert sum(row[4] for row in expected) > 10
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
                   for r in found) == Counter(expected)


def test_dropping_contaminated_documents(spark, table, corpus, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = table(corpus)
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == benchmark_hits(docs, benchmark).filter("not contaminated").count()
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(corpus)
    assert benchmark_hits(table([]), benchmark).count() == 0


def licence_rows(corpus):
    notice = licences.NOTICES["mit-notice"].split()
    reworded = " ".join(notice[:9] + ["kind"] + notice[11:])
    return corpus + [
        (700, "x MIT License, mit-license! MIT\nlicense"), (701, "Apache License CC BY 4.0"), (702, "mit licenses"),
        (703, "foo " * 33 + reworded + " bar" * 50), (704, " ".join(notice[:6])),
        (705, "GNU General Public License"), (706, licences.NOTICES["bsd"].upper())]


def test_licences_match_brute_force(table, corpus):
    rows = licence_rows(corpus)
    expected = []
    for i, text in rows:
        have = words(text)
        places = [(p, label) for label, phrase in licences.PHRASES.items() for p in range(len(have))
                  if have[p:p + len(phrase.split())] == phrase.split()]
        starts, labels = [p for p, _ in places], sorted({label for _, label in places})
        more = set(labels)
        for label, notice in licences.NOTICES.items():
            wanted, width = set(notice.split()), len(notice.split())
            blocks = [have[at:at + 2 * width] for at in range(0, max(1, len(have)), width)]
            if any(len(wanted & set(block)) >= 0.8 * len(wanted) for block in blocks):
                more.add(label)
        expected.append((i, len(have), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(labels), ",".join(sorted(more))))
    found = licences.licence_scan(table(rows)).collect()
    assert Counter(tuple(r)[:7] for r in found) == Counter(expected)
    scores = {r.doc_id: r.score for r in found}
    assert scores[700] == 1 and 0.8 <= scores[703] < 1 and scores[704] == 0 and scores[302] == 0
    assert licences.licence_scan(table([])).count() == 0


def test_classifier_on_held_out_texts(spark, table):
    """Made-up insults ("grobnik", "plonkard") mark the toxic texts."""
    draw = np.random.default_rng(1)
    vocabulary = ["".join(draw.choice(list("aeioulmnrst"), 6)) for _ in range(500)]
    rows, labels = [], []
    for i in range(600):
        text = list(draw.choice(vocabulary, 80))
        toxic = int(i % 4 == 0)
        if toxic:
            text[int(draw.integers(80))] = ["grobnik", "plonkard"][i // 4 % 2]
        rows.append((i, " ".join(text)))
        labels.append((i, toxic))
    labels += [(None, 1), (7, None), (10**6, 1)]
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(table(rows), marked.filter("doc_id % 5 != 0"))
    held = [(text, i % 4 == 0) for i, text in rows if i % 5 == 0]
    assert np.mean([(model.score(text) >= 0.5) == toxic for text, toxic in held]) > 0.95
    plain = rows[1][1]
    assert model.score(plain + " grobnikk") > 0.5 > model.score(plain)
    docs = table(rows + [(601, None), (None, ""), (602, plain * 300)])
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and 440 < kept.count() < 465
    unlabelled = toxicity.train(table(rows), marked.limit(0))
    assert 0 <= unlabelled.score("") == unlabelled.score(plain) < 0.5
