"""Hand-worked driver features on a small set of rows built here.

The rows cover a result before 2001, grid 0, a NULL position, half a point,
a retirement, a mode other than Race or Sprint and two sessions on one day.
"""

import datetime as dt

import pytest

from pitwall.operators import features as feat

ROWS = [
    ("d1", "Race", "2000-10-22 14:00:00", 1.0, 1.0, 10.0, "Finished"),
    ("d1", "Sprint", "2021-07-17 15:30:00", 1.0, 3.0, 3.0, "Finished"),
    ("d1", "Race", "2021-07-18 14:00:00", 4.0, 0.0, 12.0, "Finished"),
    ("d1", "Race", "2021-08-29 13:00:00", 2.0, 5.0, 9.0, "Finished"),
    ("d2", "Race", "2021-07-18 14:00:00", None, 2.0, 0.0, "Retired"),
    ("d2", "Race", "2021-08-29 13:00:00", 10.0, 3.0, 0.5, "Lapped"),
    ("d3", "Sprint", "2021-07-17 15:30:00", 2.0, 1.0, 2.0, "Finished"),
    ("d3", "Sprint", "2022-04-23 09:00:00", 5.0, None, None, "Retired"),
    ("d3", "Other", "2022-04-23 15:00:00", 3.0, 4.0, 0.0, "Finished"),
]

N = None
EXPECTED = {
    "d1": [4, 3, 1, 3, 1, 2, 1, 1, 34.0, 31.0, 3.0, 3, 1, 3, 1, 2, 3, 1, 1, 1, 1, 0, 3, 1,
           2.0, 2.0, 3.0, 2.0, 2.0, 1.0, 1, 2, 1, 1, 0, 2, 1, 1, 0.25, -0.33, 2.0, 2],
    "d2": [2, 2, 0, 0, 0, 0, 0, 0, 0.5, 0.5, N, 0, 0, 0, 0, 0, 2, 2, 0, 0, 0, 0, 2, 0,
           3.0, 3.0, N, 10.0, 10.0, N, 0, 0, 1, 1, 0, 0, 0, 0, -7.0, -7.0, N, 1],
    "d3": [3, 0, 2, 0, 1, 0, 0, 0, 2.0, N, 2.0, 0, 1, 2, 1, 0, 1, 0, 1, 1, 0, 1, 0, 1,
           3.0, N, 1.0, 3.0, N, 4.0, 0, 0, 1, 0, 1, 1, 0, 0, 0.0, N, -1.0, 2],
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(d, m, dt.datetime.fromisoformat(t), dt.datetime.fromisoformat(t).year, p, g, pts, s)
            for d, m, t, p, g, pts, s in ROWS]
    return spark.createDataFrame(
        rows, "driverid string, mode string, date timestamp, year int, position double,"
              " gridposition double, points double, status string")


def test_all_time_features(golden):
    got = {r.driverid: list(r)[1:] for r in feat.driver_features(golden).collect()}
    assert got == EXPECTED


def test_rounding_is_exact_on_halves(spark):
    # 23 places gained over 40 sessions: 0.575 rounds to 0.58 on the exact ratio
    rows = [("x", "Race", dt.datetime(2021, 1, 1), 2021, 1.0, 2.0 if i < 23 else 1.0, 0.0, "Finished")
            for i in range(40)]
    df = spark.createDataFrame(rows, "driverid string, mode string, date timestamp, year int,"
                                     " position double, gridposition double, points double, status string")
    r = feat.driver_features(df).first()
    assert r.avg_overtakes == 0.58
    neg = df.withColumn("gridposition", 2 - df.gridposition)
    assert feat.driver_features(neg).first().avg_overtakes == -0.58
