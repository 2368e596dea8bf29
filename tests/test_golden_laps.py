"""Lap jobs worked out by hand over one made-up race of three cars and four laps."""

import datetime

import pytest

from pitwall import schemas
from pitwall.operators import battles, laps, summaries

START = datetime.datetime(2024, 5, 5, 14)
# car, lap, place, lap time, pit entry, pit exit, track status, start of the lap in seconds
LAPS = [
    ("1", 1, 1.0, 95_000, None, None, "1", 0), ("2", 1, 2.0, 96_000, None, None, "1", 0),
    ("3", 1, 3.0, 97_000, None, None, "1", 1),
    ("1", 2, 1.0, 90_000, None, None, "1", 95), ("2", 2, 3.0, 91_000, None, None, "1", 96),
    ("3", 2, 2.0, 90_500, None, None, "12", 98),
    ("1", 3, 3.0, 92_000, 280_000, None, "1", 185), ("2", 3, 2.0, 91_500, None, None, "1", 187),
    ("3", 3, 1.0, 89_900, None, None, "1", 188),
    ("1", 4, 3.0, 110_000, None, 305_000, "14", 277), ("2", 4, None, None, None, None, "4", 279),
    ("3", 4, 1.0, 90_100, None, None, "4", 278),
]


@pytest.fixture(scope="module")
def race(spark):
    names = schemas.ENRICHED_LAPS.fieldNames()
    rows = [dict(series="s", season=2024, roundnumber=1, mode_code="R", drivernumber=car, driver=f"D{car}", team="t",
                 lapnumber=lap, position=place, laptime_ms=time, pitintime_ms=entry, pitouttime_ms=out, trackstatus=status,
                 lapstartdate=START + datetime.timedelta(seconds=begun), delivery_id=1)
            for car, lap, place, time, entry, out, status, begun in LAPS]
    # every row arrives twice
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows * 2], schemas.ENRICHED_LAPS)


@pytest.mark.parametrize("job,columns,expected", [
    (laps.fastest_laps, "rank drivernumber lapnumber laptime_ms",
     {(1, "3", 3, 89_900), (2, "1", 2, 90_000), (3, "3", 4, 90_100)}),
    (laps.pit_stops, "drivernumber stops timed_stops pit_ms", {("1", 1, 1, 25_000), ("2", 0, 0, None), ("3", 0, 0, None)}),
    (laps.lap_position_changes, "drivernumber first_position last_position gained lost",
     {("1", 1.0, 3.0, 0.0, 2.0), ("2", 2.0, None, 1.0, 1.0), ("3", 3.0, 1.0, 2.0, 0.0)}),
    (laps.track_status_laps, "car_laps green yellow safety_car virtual_sc laps", {(12, 8, 1, 3, 0, 4)}),
    (lambda rows: laps.lap_gap_to_leader(rows).filter("lapnumber = 3"), "drivernumber gap_ms cars",
     {("1", 0, 3), ("2", 2000, 3), ("3", 3000, 3)}),
    (battles.overtakes, "lapnumber drivernumber passed pit", {(2, "3", "2", False), (3, "3", "1", True), (3, "2", "1", True)}),
])
def test_lap_jobs(race, job, columns, expected):
    found = [tuple(row) for row in job(race).select(*columns.split()).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_race_summary(spark, race):
    names = schemas.ENRICHED_RESULTS.fieldNames()
    rows = [dict(series="s", season=2024, roundnumber=round_, mode_code="R", driverid=driver, position=place, gridposition=grid,
                 classifiedposition=final, eventname="Event", date=START)
            for round_, driver, place, grid, final in [(1, "a", 1.0, 3.0, "1"), (1, "b", 2.0, 1.0, "R"), (2, "a", 2.0, None, "2")]]
    results = spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schemas.ENRICHED_RESULTS)
    found = {row.roundnumber: tuple(row)[5:] for row in summaries.race_summaries(results, race).collect()}
    # two drivers, one retired; then fastest car, stops, safety car laps, passes on track, leaders and changes
    assert found[1] == (2, 1, "a", "b", "3", 1, 1, 1, 2, 1)
    assert found[2] == (1, 0, None, None, None, None, None, None, None, None)
