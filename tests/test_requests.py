"""Request-log jobs against DuckDB SQL or a plain-Python reading of the same requests."""

import base64
import gzip
import json
import re
import zlib
from urllib.parse import unquote_plus

import duckdb
import pytest
from pyspark.sql import functions as F

from rivulet.functions import http
from rivulet.plans import requests as rq
from tests.compare import assert_same, rows_of

ORACLE = [
    ("route_labels", rq.ROUTE_LABELS_SQL),
    ("path_fields", rq.PATH_FIELDS_SQL),
    ("client_request_quota", rq.CLIENT_REQUEST_QUOTA_SQL),
    ("route_latency", rq.ROUTE_LATENCY_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE, ids=[n for n, _ in ORACLE])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(rq, name)(spark, folder), folder, sql)


def distinct_requests(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(
        f"SELECT DISTINCT request_id, method, url, headers, body FROM read_parquet('{folder}/request_log.parquet')"
    )
    return [dict(zip(["request_id", "method", "url", "headers", "body"], r)) for r in cur.fetchall()]


def path_of(url):
    return re.match(r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", url).group(1)


def decode(text):
    if re.search(r"%(?![0-9A-Fa-f]{2})", text):
        return None
    return unquote_plus(text, errors="replace")


def param(url, name):
    m = re.match(r"^[^?#]*\?([^#]*)", url)
    if not m:
        return None
    for pair in m.group(1).split("&"):
        key, _, value = pair.partition("=")
        if decode(key) == name:
            return decode(value)
    return None


def as_int(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def first_header(headers, name):
    for h in headers:
        if h["name"].lower() == name:
            return h["value"]
    return None


def color_model(r):
    path = path_of(r["url"])
    m = re.fullmatch(r"/color/([^/]+)", path)
    if not m:
        return None
    name = decode(m.group(1).replace("+", "%2B"))
    comps = [as_int(param(r["url"], k)) for k in "rgb"]
    error = None
    for value, letter in zip(comps, "rgb"):
        if value is None:
            error = error or f"malformed parameter {letter}"
    if error is None and not name:
        error = "color name must not be empty"
    for value, full in zip(comps, ["red", "green", "blue"]):
        if error is None and not 0 <= value <= 255:
            error = f"{full} color component must be between 0 and 255"
    return (r["request_id"], name, *comps, error is None, error)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_color_validation_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = [c for c in (color_model(r) for r in distinct_requests(folder)) if c]
    assert sorted(rows_of(rq.color_validation(spark, folder)), key=repr) == sorted(want, key=repr)


ROUTES = [
    ("root", "GET", r"/"),
    ("ping", "GET", r"/ping"),
    ("order", "POST", r"/order"),
    ("color", "GET", r"/color/[^/]+"),
    ("metadata", "POST", r"/metadata/[0-9]+"),
    ("foo_bar", "GET", r"/foo/bar/X[0-9]*/(edit|create)"),
]


def status_model(r):
    path = path_of(r["url"])
    route = next((n for n, v, p in ROUTES if v == r["method"] and re.fullmatch(p, path)), None)
    allowed = sorted({v for _, v, p in ROUTES if re.fullmatch(p, path)})
    if route == "color" and not color_model(r)[5]:
        return (r["request_id"], 500, "validation", None)
    if route:
        return (r["request_id"], 200, None, None)
    if allowed:
        return (r["request_id"], 405, "method", ", ".join(allowed))
    return (r["request_id"], 404, "not_found", None)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rejection_reasons_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = [status_model(r) for r in distinct_requests(folder)]
    assert sorted(rows_of(rq.rejection_reasons(spark, folder)), key=repr) == sorted(want, key=repr)


def test_status_report_totals(spark, small):
    report = rq.request_status_report(spark, small)
    want = {}
    for r in distinct_requests(small):
        s = status_model(r)[1]
        want[s] = want.get(s, 0) + 1
    got = {}
    for row in report.collect():
        got[row["status"]] = got.get(row["status"], 0) + row["requests"]
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_params_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for r in distinct_requests(folder):
        if path_of(r["url"]) != "/":
            continue
        text, a_raw, b_raw = (param(r["url"], k) for k in ("text", "a", "b"))
        if text is None and a_raw is None:
            continue
        a, b = as_int(a_raw), as_int(b_raw)
        ab = a + b if a is not None and b is not None and -(2**31) <= a + b < 2**31 else None
        doubled = 2 * a if a is not None and a > 0 and 2 * a < 2**31 else None
        want.append((r["request_id"], None if text is None else len(text), ab, doubled, a is not None and a <= 0))
    assert sorted(rows_of(rq.query_param_results(spark, folder)), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_coerce_flags_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for r in distinct_requests(folder):
        flag, n = param(r["url"], "flag"), param(r["url"], "n")
        if flag is None and n is None:
            continue
        word = None if flag is None else flag.lower()
        as_bool = True if word in rq.TRUE_WORDS else False if word in rq.FALSE_WORDS else None
        n_int = as_int(n)
        n_double = None
        if n_int is None and n is not None:
            try:
                n_double = float(n)
            except ValueError:
                n_double = None
        want.append((r["request_id"], as_bool, n_int, n_double))
    got = rows_of(rq.coerce_flag_params(spark, folder))
    assert sorted(got, key=repr) == sorted([tuple(rows_of_value(x) for x in w) for w in want], key=repr)


def rows_of_value(x):
    return ("f", round(x, 6)) if isinstance(x, float) else x


@pytest.mark.parametrize("which", ["small", "odd"])
def test_credentials_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for r in distinct_requests(folder):
        hs = r["headers"]
        key = first_header(hs, "apikey")
        user = None
        basic = next(
            (h["value"] for h in hs if h["name"].lower() == "authorization" and h["value"].startswith("Basic ")), None
        )
        if basic is not None:
            try:
                user = base64.b64decode(basic[6:], validate=True).decode("utf-8").split(":", 1)[0]
            except (ValueError, UnicodeDecodeError):
                user = None
        fwd = tuple(h["value"] for h in hs if h["name"].lower() == "x-forwarded-for")
        if key is not None or user is not None:
            want.append((r["request_id"], key, user, fwd))
    assert sorted(rows_of(rq.request_credentials(spark, folder)), key=repr) == sorted(want, key=repr)


def body_model(r):
    enc = first_header(r["headers"], "content-encoding")
    enc = None if enc is None else enc.lower()
    body = None if r["body"] is None else bytes(r["body"])
    if enc is None:
        return enc, body, None
    if enc != "gzip":
        return enc, None, "unsupported_encoding"
    try:
        return enc, gzip.decompress(body), None
    except (OSError, EOFError, zlib.error):
        return enc, None, "corrupt_gzip"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_bodies_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = [(r["request_id"], *body_model(r)) for r in distinct_requests(folder) if r["body"] is not None]
    assert sorted(rows_of(rq.decode_request_bodies(spark, folder)), key=repr) == sorted(want, key=repr)


def order_model(r):
    if r["body"] is None:
        return "malformed_json", None
    _, body, err = body_model(r)
    if err:
        return "bad_encoding", None
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None
    try:
        doc = json.loads(text)
    except ValueError:
        return "malformed_json", None
    items = doc.get("items") if isinstance(doc, dict) else None
    if not isinstance(items, list):
        return "missing_field", None
    for e in items:
        if not (isinstance(e, dict) and isinstance(e.get("name"), str) and type(e.get("id")) is int):
            return "missing_field", None
    return None, items


@pytest.mark.parametrize("which", ["small", "odd"])
def test_orders_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for r in distinct_requests(folder):
        if r["method"] != "POST" or path_of(r["url"]) != "/order":
            continue
        err, items = order_model(r)
        if err:
            want.append((r["request_id"], None, None, None, err))
        else:
            names = ", ".join(e["name"] for e in items)
            want.append((r["request_id"], len(items), names, f"Ordered {len(items)} items: {names}", None))
    assert sorted(rows_of(rq.order_summaries(spark, folder)), key=repr) == sorted(want, key=repr)


def test_exported_items_parse_back(spark, small):
    rows = rq.export_order_items_json(spark, small).collect()
    items = {(r["request_id"], r["pos"]): r for r in rq.order_items(spark, small).collect()}
    assert len(rows) == len(items)
    for r in rows:
        doc = json.loads(r["json"])
        assert list(doc) == ["name", "id"]
        item = items[(r["request_id"], r["pos"])]
        assert (doc["name"], doc["id"]) == (item["name"], item["id"])


def flaky_fetcher(url, timeout, folder):
    """A stand-in server, made up for the test: '/ping' fails every other call, '/order' always fails."""
    from rivulet.operators.fetch import Transient

    if url.endswith("/order"):
        raise Transient("HTTP 503")
    if url.endswith("/ping"):
        import fcntl
        import hashlib
        import os

        marker = os.path.join(folder, "flaky-" + hashlib.md5(url.encode()).hexdigest())
        with open(marker, "a+") as fh:
            fcntl.flock(fh, fcntl.LOCK_EX)
            fh.seek(0)
            count = len(fh.read())
            fh.write("x")
        if count % 2 == 0:
            raise Transient("connection reset")
    return 200, len(url)


def test_fetch_requests_retries_and_reports(spark, small):
    import functools
    import tempfile

    fetcher = functools.partial(flaky_fetcher, folder=tempfile.mkdtemp(prefix="flaky-server-"))
    out = rq.fetch_requests(spark, small, fetcher=fetcher, backoff_seconds=0.0, retries=5)
    rows = out.collect()
    ids = [r["request_id"] for r in rows]
    assert len(ids) == len(set(ids)) == len({r["request_id"] for r in distinct_requests(small)})
    ping_attempts = [r["attempts"] for r in rows if r["url"].endswith("/ping")]
    assert ping_attempts and max(ping_attempts) > 1
    for r in rows:
        if r["host"] == "":
            assert r["attempts"] == 0 and r["error"] == "no host in URL"
        elif r["url"].endswith("/order"):
            assert r["attempts"] == 6 and r["error"].startswith("gave up")
        else:
            assert r["error"] is None and r["status"] == 200 and r["length"] == len(r["url"])
            assert 1 <= r["attempts"] <= 6


def test_route_rejection_share_by_hand(spark, small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    extra = dict(
        ((rid), (ts, ip))
        for rid, ts, ip in con.execute(
            f"SELECT DISTINCT request_id, ts, client_ip FROM read_parquet('{small}/request_log.parquet')"
        ).fetchall()
    )
    groups = {}
    for r in distinct_requests(small):
        path = path_of(r["url"])
        route = next((n for n, v, p in ROUTES if v == r["method"] and re.fullmatch(p, path)), None)
        route = route or next((n for n, _, p in ROUTES if re.fullmatch(p, path)), "(none)")
        ts, ip = extra[r["request_id"]]
        hour = ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        rejected = status_model(r)[1] != 200
        g = groups.setdefault((hour, route), {"n": 0, "rej": 0, "by": {}})
        g["n"] += 1
        g["rej"] += rejected
        g["by"][ip] = g["by"].get(ip, 0) + rejected
    want = []
    for (hour, route), g in groups.items():
        ranked = sorted((-n, ip is not None, ip or "") for ip, n in g["by"].items() if n > 0)
        top = None if not ranked else (ranked[0][2] if ranked[0][1] else None)
        want.append((hour, route, g["n"], g["rej"], ("f", round(g["rej"] / g["n"], 6)), top))
    got = rows_of(rq.route_rejection_share(spark, small))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_only_decimal_text_is_a_number_and_ids_are_longs(spark, tmp_path):
    """Invented requests with numbers that a plain cast would take or refuse wrongly."""
    urls = {1: "/?n=1.5", 2: "/?n=12d", 3: "/?n=NaN", 4: "/?n=-2e3", 5: "/?n=99999999999"}
    rows = [(i, "GET", url, [], None) for i, url in urls.items()]
    rows.append((9, "POST", "/order", [], bytearray(b'{"items":[{"name":"a","id":5000000000}]}')))
    schema = "request_id long, method string, url string, headers array<struct<name:string,value:string>>, body binary"
    log = spark.createDataFrame(rows, schema).selectExpr("request_id", "timestamp'2025-03-01' ts", "'' client_ip", "method", "url", "headers", "body")
    log.write.parquet(f"{tmp_path}/request_log.parquet")
    numbers = {r.request_id: r.n_double for r in rq.coerce_flag_params(spark, str(tmp_path)).collect()}
    assert numbers == {1: 1.5, 2: None, 3: None, 4: -2000.0, 5: 99999999999.0}
    assert [(r["items"], r.error) for r in rq.order_summaries(spark, str(tmp_path)).collect()] == [(1, None)]


def test_a_parameter_may_hold_line_separators(spark):
    df = spark.createDataFrame([("/?text=a\u2028b\nc&x=1",), ("/?text",), ("/?text=a=b",)], "url string")
    assert [r[0] for r in df.select(http.query_param(F.col("url"), "text")).collect()] == ["a\u2028b\nc", "", "a=b"]
