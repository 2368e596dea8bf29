import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import negatives as neg

SCHEMA = "vec_id long, embedding array<float>, label int, bits string, id int, score long"


def brute_force(rows, low, positives, negatives):
    """Every anchor scored against every row, one by one."""
    whole = []
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector is not None and all(
                x is not None and np.isfinite(x) for x in vector):
            whole.append((vec_id, label, [int(np.floor(256 * float(np.float32(x)))) for x in vector]))
    found = []
    for anchor, label, vector in whole:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), vec_id, same == label)
                        for vec_id, same, other in whole if vec_id != anchor)
        for top, positive, _ in [s for s in scored if s[2]][:positives]:
            near = [(-s, i) for s, i, same in scored if not same and low * -top <= -100 * s <= -100 * top]
            found += [(anchor, positive, n, i, -top, s) for n, (s, i) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.fixture
def rows():
    draw = random.Random(4)
    centres = [[draw.gauss(0, 1) for _ in range(21)] for _ in range(3)]
    rows = [(i, [c + draw.gauss(0, 0.7) for c in centres[draw.randrange(3)]], draw.randrange(4)) for i in range(300)]
    rows += [(300 + i, rows[10][1], i % 4) for i in range(40)]
    rows += [(400, None, 1), (None, rows[0][1], 1), (410, rows[0][1], None), (420, [1.0, None], 1), (440, [], 2),
             (430, [float("nan")] * 21, 2), (431, [float("inf")] * 21, 2), (450, rows[3][1][:5], 1), (460, [0.0] * 21, 9)]
    return rows


def test_negatives_equal_a_search_of_every_pair(spark, rows, monkeypatch):
    table = spark.createDataFrame([(*row, "extra", 1, 2) for row in rows], SCHEMA).repartition(4)
    for sizes in ((65_536, 262_144, 4096, 1024), (9, 50, 20, 16)):
        for name, size in zip(("ANCHORS_PER_GROUP", "CANDIDATES_PER_GROUP", "CANDIDATES_PER_TASK",
                               "_CANDIDATES_AT_ONCE"), sizes):
            monkeypatch.setattr(neg, name, size)
        for low, positives, negatives in ((80, 5, 5), (0, 2, 7)):
            found = neg.mine_negatives(table, F.col("vec_id") % 10 == 0, positives, negatives, low)
            assert sorted(map(tuple, found.collect())) == brute_force(rows, low, positives, negatives)


def test_an_empty_table(spark):
    assert neg.mine_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
