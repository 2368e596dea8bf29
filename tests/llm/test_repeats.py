"""Repeated passages and lines against brute-force versions."""

import hashlib
from collections import Counter, defaultdict

import pytest

from pitwall.llm.line_dedup import drop_repeated_lines
from pitwall.llm.repeats import remove_repeats


def expected_cut(rows, length):
    texts = [(i, (text or "").encode()) for i, text in rows]
    seen = Counter(t[p:p + length] for _, t in texts for p in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        runs = sum(1 for p in range(len(t)) if gone[p] and (p == 0 or not gone[p - 1]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return Counter(out)


def cut(df):
    return Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
                   for r in df.collect())


@pytest.mark.parametrize("length, gram, largest", [(400, 64, 20_000), (60, 16, 20_000), (60, 16, 3)])
def test_repeated_passages_match_brute_force(table, corpus, length, gram, largest):
    expected = expected_cut(corpus, length)
    assert sum(n for (_, _, removed, _, _), n in expected.items() if removed) > 20
    assert cut(remove_repeats(table(corpus), length, gram, largest)) == expected


def test_repeats_of_an_empty_table(table):
    assert remove_repeats(table([])).count() == 0
    assert drop_repeated_lines(table([])).count() == 0


@pytest.mark.parametrize("words", [50, 6])
def test_repeated_lines_match_brute_force(table, corpus, words):
    block = "one\ntwo\nthree\nfour"
    rows = [r for r in corpus if r[0] is not None and r[0] != 305] + [
        (400, f"x\n{block}\ny"), (401, f"{block}\nz"), (402, "q\n" + "same\n" * 8), (403, "two\nthree\nfour")]
    texts = {i: (text or "").split("\n") for i, text in rows}
    places = defaultdict(list)
    for i in sorted(texts):
        for size in (1, 2, 3):
            for at in range(len(texts[i]) - size + 1):
                window = tuple(texts[i][at:at + size])
                if size == min(3, len(texts[i])) or sum(len(line.split()) for line in window) >= words:
                    places[window].append((i, at))
    keep = {i: [True] * len(lines) for i, lines in texts.items()}
    for window, ((first, start), *later) in places.items():
        for i, at in later:
            if i != first or at >= start + len(window):
                keep[i][at:at + len(window)] = [False] * len(window)
    expected = {i: "\n".join(x for x, k in zip(texts[i], keep[i]) if k) for i in texts}
    found = {r.doc_id: r.kept for r in drop_repeated_lines(table(rows), words=words).collect()}
    assert found == expected
    assert found[401] == "z" and found[403] == ""


def test_long_passages_of_one_or_two_lines_and_short_copies_are_removed(table):
    """Made-up lines: one of 60 words, two that hold 50 together, and a text of two short lines."""
    one, half, rest = (" ".join(f"{w}{i}" for i in range(n)) for w, n in (("a", 60), ("b", 30), ("c", 20)))
    rows = [(1, f"x\n{one}\ny"), (2, one), (3, f"p\n{one}\nq\nr"), (4, f"s\n{half}\n{rest}\nt"),
            (5, f"{half}\n{rest}"), (6, f"{half}\nu\n{rest}"), (7, "short\ncopy"), (8, "short\ncopy"), (9, "short\nv")]
    found = {r.doc_id: (r.n_removed, r.kept) for r in drop_repeated_lines(table(rows)).collect()}
    changed = {2: (1, ""), 3: (1, "p\nq\nr"), 5: (2, ""), 8: (2, "")}
    assert found == {i: changed.get(i, (0, text)) for i, text in rows}
