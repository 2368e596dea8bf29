import os
import random
import sys

import pytest
from pyspark.sql import types as T

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
sys.path.insert(0, ROOT)

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("text_key", T.StringType()), T.StructField("row", T.IntegerType())])


@pytest.fixture(scope="session")
def table(spark):
    """Build a documents table with two extra columns whose names the operators use themselves."""
    def build(rows):
        return spark.createDataFrame([(i, text, "extra", 0) for i, text in rows], SCHEMA).repartition(3)
    return build


@pytest.fixture(scope="session")
def corpus():
    """Made-up texts: random words, copies, shared passages, a long text, repeated rows, nulls."""
    draw = random.Random(5)
    words = [" ".join(draw.choice("abcdeé") * draw.randint(1, 3) for _ in range(2)).replace(" ", "") + str(i)
             for i in range(400)]

    def text(n):
        return "".join(draw.choice(words) + draw.choice([" ", " ", " ", ".\n", ", "]) for _ in range(n))

    rows = [(i, text(draw.randint(1, 120))) for i in range(60)]
    shared = text(70)
    rows += [(100 + i, text(draw.randint(0, 40)) + shared[i:] + text(draw.randint(0, 40))) for i in range(12)]
    rows += [(200 + i, rows[i % 7][1].upper()) for i in range(20)]
    rows += [(230 + i, rows[3][1] * (i + 1)) for i in range(3)]
    rows += [(300, None), (301, ""), (302, "  \n\n  "), (303, "a" * 1500), (304, text(6000)),
             (None, text(90)), (None, None), (305, rows[2][1]), (305, rows[2][1]), (305, "other"), (306, "\n" * 9)]
    return rows
