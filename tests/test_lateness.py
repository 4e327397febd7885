import datetime as dt

import pytest

from rivulet.plans import lateness
from tests.compare import assert_same, rows_of


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(lateness.lateness_bounds(spark, folder), folder, lateness.LATENESS_BOUNDS_SQL)


def test_rows_of_one_instant_are_not_late(spark):
    # Made-up arrivals for the test: (minute received, minute of the event).
    at = lambda minute: dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)
    rows = [("a", at(received), at(event)) for received, event in [(10, 9), (10, 2), (10, 2), (11, 8), (30, 1), (30, 29)]]
    arrivals = spark.createDataFrame(rows, "feed string, received_at timestamp, event timestamp")
    got = [row[:4] for row in rows_of(lateness.lost_rows(arrivals, [0, 60, 479, 480]))]
    assert sorted(got) == [("a", 0, 6, 2), ("a", 60, 6, 1), ("a", 479, 6, 1), ("a", 480, 6, 0)]
    assert lateness.lost_rows(arrivals.limit(0), [0]).collect() == []
