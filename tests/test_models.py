"""Jobs without SQL against plain-Python readings of the same tables."""

import datetime as dt
import math
from collections import defaultdict

import duckdb
import pytest

from rivulet.plans import sensors, tweets
from tests.compare import _norm, rows_of


def fetch(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("tweets", "sensor_readings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tweet_tokens_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for tid, body in fetch(folder, "SELECT DISTINCT tweet_id, body FROM tweets"):
        if body is None:
            continue
        tokens = body.split(" ")
        while body and tokens and tokens[-1] == "":
            tokens.pop()
        want += [(tid, i, t, t.startswith("#")) for i, t in enumerate(tokens)]
    assert sorted(rows_of(tweets.tweet_tokens(spark, folder))) == sorted(want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_release_schedule_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    per_author = defaultdict(list)
    for tid, aid, created in fetch(folder, "SELECT DISTINCT tweet_id, author_id, created_at FROM tweets"):
        per_author[aid].append((naive(created), tid))
    want = []
    second = dt.timedelta(seconds=1)
    for aid, posts in per_author.items():
        release = None
        for pos, (created, tid) in enumerate(sorted(posts)):
            release = created if release is None else max(created, release + second)
            want.append((aid, tid, pos, created, release, (release - created) // dt.timedelta(microseconds=1)))
    assert sorted(rows_of(tweets.post_release_schedule(spark, folder))) == sorted(want)


def test_unordered_enrichment_answers_every_post(spark, small):
    bodies = dict(fetch(small, "SELECT DISTINCT tweet_id, body FROM tweets"))
    got = dict(rows_of(tweets.enrich_posts_unordered(spark, small)))
    assert got == {k: (None if v is None else v.upper()) for k, v in bodies.items()}


def test_reach_estimate_is_close(spark, small):
    exact = {r[0]: (r[1], r[2]) for r in rows_of(tweets.hashtag_usage(spark, small))}
    est = {r[0]: (r[1], r[2]) for r in rows_of(tweets.tag_reach_estimate(spark, small))}
    assert set(est) == set(exact)
    for tag, (posts, authors) in exact.items():
        assert est[tag][0] == posts
        assert abs(est[tag][1][1] - authors) <= max(1.0, 0.05 * authors)


def readings_by_sensor(folder):
    rows = fetch(folder, "SELECT DISTINCT sensor_key, seq, ts, value, status FROM sensor_readings")
    out = defaultdict(list)
    for key, seq, ts, value, status in rows:
        out[key].append((naive(ts), seq, value, status))
    return {k: sorted(v) for k, v in out.items()}


def number(v):
    return v is not None and not math.isnan(v)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_scan_restart_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for key, rows in readings_by_sensor(folder).items():
        want.append((key, 0, None, 0.0))
        s = 0.0
        for step, (_, seq, value, status) in enumerate(rows, start=1):
            s = 0.0 if status == "error" or not number(value) else s + value
            want.append((key, step, seq, s))
    got = rows_of(sensors.sensor_scan_restart(spark, folder))
    assert sorted(got, key=repr) == sorted([tuple(_norm(x) for x in w) for w in want], key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_chunks_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for key, rows in readings_by_sensor(folder).items():
        for no in range(0, len(rows), 10):
            part = rows[no : no + 10]
            want.append((key, no // 10, len(part), tuple(r[1] for r in part), tuple(r[2] for r in part)))
    got = rows_of(sensors.sensor_chunks(spark, folder))
    assert sorted(got, key=repr) == sorted([tuple(_norm(x) for x in w) for w in want], key=repr)


def test_hour_series_by_hand(spark, small):
    want = defaultdict(list)
    for key, rows in readings_by_sensor(small).items():
        for ts, seq, value, _ in rows:
            want[(key, ts.replace(minute=0, second=0, microsecond=0))].append((seq, ts))
    got = {(r[0], r[1]): [(p[0], p[1]) for p in r[2]] for r in rows_of(sensors.sensor_hour_series(spark, small))}
    assert got == dict(want)


def test_hour_series_fails_over_the_bound(spark, small):
    with pytest.raises(ValueError, match="over the limit"):
        sensors.sensor_hour_series(spark, small, limit=1)


def test_window_sample_keeps_firsts_and_about_one_percent(spark, medium):
    out = rows_of(sensors.sensor_window_sample(spark, medium))
    assert len(out) == len({(r[0], r[1]) for r in out})
    firsts = {
        (k, s)
        for k, s in fetch(
            medium,
            "SELECT sensor_key, arg_min(seq, (ts, seq)) FROM (SELECT DISTINCT sensor_key, seq, ts FROM sensor_readings) "
            "GROUP BY sensor_key, date_trunc('minute', ts)",
        )
    }
    kept_first = {(r[0], r[1]) for r in out if r[4]}
    assert kept_first == firsts
    total = fetch(medium, "SELECT count(*) FROM (SELECT DISTINCT sensor_key, seq FROM sensor_readings)")[0][0]
    m = total - len(firsts)
    others = sum(1 for r in out if not r[4])
    assert abs(others - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 10
    again = rows_of(sensors.sensor_window_sample(spark, medium))
    assert sorted(again, key=repr) == sorted(out, key=repr)
