"""Jobs over the HTTP request log (``request_log``).

A request is one distinct ``request_id``.  The routing rules of a small web
service are plain data here (method, path pattern, answer), turned into one
``when`` chain; nothing is served.  Every per-request label is a row-local
expression, so route, status and reason come from one pass with no join.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import http
from rivulet.functions.timegrid import utc_date
from rivulet.operators import fetch, policy, rate
from rivulet.operators.sinks import materialize
from rivulet.session import new_folder
from rivulet.sources.tables import read_records

# Routes of the service, tried in order: name, method, path pattern, fixed answer.
ROUTES = [
    ("root", "GET", "^/\\z", "Captain on the bridge!"),
    ("ping", "GET", "^/ping\\z", "PONG!"),
    ("order", "POST", "^/order\\z", None),
    ("color", "GET", "^/color/[^/]+\\z", None),
    ("metadata", "POST", "^/metadata/[0-9]+\\z", None),
    ("foo_bar", "GET", "^/foo/bar/X[0-9]*/(edit|create)\\z", None),
]

# Color records: component names and the messages of the rules checked in order.
COLOR_PARAMS = [("red", "r"), ("green", "g"), ("blue", "b")]
EMPTY_NAME = "color name must not be empty"

# Words accepted as booleans, compared case-insensitively and untrimmed.
TRUE_WORDS = ["true", "on", "yes", "1"]
FALSE_WORDS = ["false", "off", "no", "0"]

# Value map of the color-code paths.
COLOR_CODES = {"red": 1, "green": 2, "blue": 3}


def requests(spark: SparkSession, folder: str, *columns: str, where=None) -> DataFrame:
    """One row per distinct request: ``request_id``, ``url``, ``columns`` and the path.

    ``where`` may use ``path``; it is applied before repeats are dropped.
    """
    path = http.url_path(F.col("url"))
    cond = None
    if where is not None:
        cond = where(path) if callable(where) else where
    df = read_records(spark, folder, "request_log", cond, ["url", *columns])
    return df.withColumn("path", path)


def route_of(method: Column, path: Column) -> Column:
    """Name of the first route matching method and path, else null."""
    out = F.lit(None).cast("string")
    for name, verb, pattern, _ in reversed(ROUTES):
        out = F.when((method == verb) & path.rlike(pattern), F.lit(name)).otherwise(out)
    return out


def answer_of(route: Column) -> Column:
    """The fixed answer of a route, where it has one."""
    out = F.lit(None).cast("string")
    for name, _, _, answer in ROUTES:
        if answer is not None:
            out = F.when(route == name, F.lit(answer)).otherwise(out)
    return out


def allowed_methods(path: Column) -> Column:
    """Distinct methods of the routes whose path matches, sorted and joined with ', '."""
    methods = F.array(*[F.when(path.rlike(pattern), F.lit(verb)) for _, verb, pattern, _ in ROUTES])
    return F.array_join(F.array_sort(F.array_distinct(F.filter(methods, lambda m: m.isNotNull()))), ", ")


ROUTE_LABELS_SQL = f"""
SELECT request_id, method, path,
       CASE {" ".join(f"WHEN method = '{v}' AND regexp_full_match(path, '{p[1:-2]}') THEN '{n}'" for n, v, p, _ in ROUTES)}
       END AS route,
       CASE WHEN method = 'GET' AND path = '/' THEN 'Captain on the bridge!'
            WHEN method = 'GET' AND path = '/ping' THEN 'PONG!' END AS answer
FROM (SELECT DISTINCT request_id, method,
             regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1) AS path
      FROM request_log)
"""


def route_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each request labelled with the first route matching its method and path."""
    r = requests(spark, folder, "method")
    route = route_of(F.col("method"), F.col("path"))
    return r.select("request_id", "method", "path", route.alias("route"), answer_of(route).alias("answer"))


def color_record(url: Column, path: Column) -> dict[str, Column]:
    """Name, components and the first failed rule of a ``/color/<name>`` request."""
    segment = F.regexp_extract(path, "^/color/([^/]+)\\z", 1)
    name = F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
    comps = {full: http.parse_int(http.query_param(url, letter)) for full, letter in COLOR_PARAMS}
    checks = [F.when(comps[full].isNull(), F.lit(f"malformed parameter {letter}")) for full, letter in COLOR_PARAMS]
    checks.append(F.when(F.coalesce(name, F.lit("")) == "", F.lit(EMPTY_NAME)))
    checks += [
        F.when(~comps[full].between(0, 255), F.lit(f"{full} color component must be between 0 and 255"))
        for full, _ in COLOR_PARAMS
    ]
    return {"name": name, **comps, "error": F.coalesce(*checks)}


def is_color_path(path: Column) -> Column:
    return path.rlike("^/color/[^/]+\\z")


def color_validation(spark: SparkSession, folder: str) -> DataFrame:
    """A color record per ``/color/<name>`` request; the first failed rule gives the message."""
    r = requests(spark, folder, where=is_color_path)
    rec = color_record(F.col("url"), F.col("path"))
    return r.select(
        "request_id",
        rec["name"].alias("name"),
        rec["red"].alias("red"),
        rec["green"].alias("green"),
        rec["blue"].alias("blue"),
        rec["error"].isNull().alias("valid"),
        rec["error"].alias("error"),
    )


def with_status(df: DataFrame) -> DataFrame:
    """Add ``route``, ``status``, ``reason`` and ``allowed`` to requests with a ``path``.

    200 when a route matches (and, for color, the record is valid); 500
    ``validation`` for an invalid color; 405 ``method`` when only the path
    matches, with the allowed methods; 404 ``not_found`` otherwise.
    """
    route = route_of(F.col("method"), F.col("path"))
    color_error = color_record(F.col("url"), F.col("path"))["error"]
    allowed = allowed_methods(F.col("path"))
    status = (
        F.when((route == "color") & color_error.isNotNull(), F.lit(500))
        .when(route.isNotNull(), F.lit(200))
        .when(allowed != "", F.lit(405))
        .otherwise(F.lit(404))
    )
    reason = (
        F.when(status == 500, F.lit("validation"))
        .when(status == 405, F.lit("method"))
        .when(status == 404, F.lit("not_found"))
    )
    return df.withColumns(
        {
            "route": route,
            "status": status,
            "reason": reason,
            "allowed": F.when(status == 405, allowed),
        }
    )


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why each request failed: 405 with the allowed methods, 500 validation, 404 not found; 200 otherwise."""
    return with_status(requests(spark, folder, "method")).select("request_id", "status", "reason", "allowed")


def request_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of requests and distinct clients per route and status.

    Counted with a partial-then-final aggregate; distinct clients are exact.
    """
    labelled = with_status(requests(spark, folder, "method", "ts", "client_ip"))
    return labelled.groupBy(
        rate.window_start("ts", "hour").alias("hour"),
        F.coalesce(F.col("route"), F.lit("(none)")).alias("route"),
        "status",
    ).agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("client_ip").alias("clients"))


def _small_int(digits: Column) -> Column:
    """Digits as an int32, null when empty or out of range."""
    return F.when(digits != "", digits.try_cast("int"))


PATH_FIELDS_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1) AS path
  FROM request_log
), m AS (
  SELECT request_id,
    CASE
      WHEN regexp_full_match(path, '/foo/bar/X([0-9]*)/(edit|create)')
           AND (regexp_extract(path, '^/foo/bar/X([0-9]*)', 1) = ''
                OR TRY_CAST(regexp_extract(path, '^/foo/bar/X([0-9]*)', 1) AS INTEGER) IS NOT NULL) THEN 'foo_bar_x'
      WHEN regexp_full_match(path, '/foo/bar[0-9]+') THEN 'foo_bar'
      WHEN regexp_full_match(path, '/i[0-9]+') AND TRY_CAST(substr(path, 3) AS INTEGER) IS NOT NULL THEN 'int'
      WHEN regexp_full_match(path, '/h[0-9A-Fa-f]+') AND length(ltrim(substr(path, 3), '0')) <= 8
           AND ('0x' || coalesce(nullif(ltrim(substr(path, 3), '0'), ''), '0'))::BIGINT <= 2147483647 THEN 'hex'
      WHEN path IN ('/red', '/green', '/blue') THEN 'color_code'
    END AS rule, path
  FROM r
)
SELECT request_id, rule,
  CASE rule
    WHEN 'foo_bar_x' THEN TRY_CAST(nullif(regexp_extract(path, '^/foo/bar/X([0-9]*)', 1), '') AS INTEGER)
    WHEN 'int' THEN CAST(substr(path, 3) AS INTEGER)
    WHEN 'hex' THEN ('0x' || coalesce(nullif(ltrim(substr(path, 3), '0'), ''), '0'))::INTEGER
    WHEN 'color_code' THEN CASE path WHEN '/red' THEN 1 WHEN '/green' THEN 2 ELSE 3 END
  END AS int_value,
  CASE rule WHEN 'foo_bar' THEN substr(path, 9) END AS text_value
FROM m WHERE rule IS NOT NULL
"""


def path_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields from request paths by the first matching rule; paths matching none are dropped."""
    return typed_path_fields(requests(spark, folder))


def typed_path_fields(df: DataFrame) -> DataFrame:
    """``request_id, rule, int_value, text_value`` for rows whose ``path`` matches a rule.

    Rules: ``/foo/bar/X[n]/edit|create`` (optional int), ``/foo/bar<digits>``
    (text), ``/i<n>`` (int), ``/h<hex>`` (int) and ``/red|green|blue`` (1, 2,
    3).  Numbers beyond int32 do not match.
    """
    p = F.col("path")
    x_digits = F.regexp_extract(p, "^/foo/bar/X([0-9]*)/(edit|create)\\z", 1)
    x_match = p.rlike("^/foo/bar/X[0-9]*/(edit|create)\\z") & ((x_digits == "") | _small_int(x_digits).isNotNull())
    bar_digits = F.regexp_extract(p, "^/foo/bar([0-9]+)\\z", 1)
    i_value = _small_int(F.regexp_extract(p, "^/i([0-9]+)\\z", 1))
    hex_digits = F.ltrim(F.regexp_extract(p, "^/h([0-9A-Fa-f]+)\\z", 1), F.lit("0"))
    hex_value = F.when(
        p.rlike("^/h[0-9A-Fa-f]+\\z") & (F.length(hex_digits) <= 8),
        F.conv(F.when(hex_digits == "", F.lit("0")).otherwise(hex_digits), 16, 10).cast("long"),
    )
    hex_ok = hex_value <= 2147483647
    code = F.try_element_at(F.create_map(*[x for k, v in COLOR_CODES.items() for x in (F.lit(f"/{k}"), F.lit(v))]), p)
    rule = (
        F.when(x_match, F.lit("foo_bar_x"))
        .when(bar_digits != "", F.lit("foo_bar"))
        .when(i_value.isNotNull(), F.lit("int"))
        .when(hex_ok, F.lit("hex"))
        .when(code.isNotNull(), F.lit("color_code"))
    )
    int_value = (
        F.when(rule == "foo_bar_x", _small_int(x_digits))
        .when(rule == "int", i_value)
        .when(rule == "hex", hex_value.cast("int"))
        .when(rule == "color_code", code.cast("int"))
    )
    text_value = F.when(rule == "foo_bar", bar_digits)
    out = df.select(
        "request_id", rule.alias("rule"), int_value.alias("int_value"), text_value.alias("text_value")
    )
    return out.where(F.col("rule").isNotNull())


def query_param_results(spark: SparkSession, folder: str) -> DataFrame:
    """Typed parameters of ``/`` requests (text, a, b), values derived from them, and rejection of a <= 0."""
    r = requests(spark, folder, where=lambda path: path == "/")
    url = F.col("url")
    text, a_raw, b_raw = (http.query_param(url, k) for k in ("text", "a", "b"))
    a, b = http.parse_int(a_raw), http.parse_int(b_raw)
    out = r.select(
        "request_id",
        text.alias("_text"),
        a_raw.alias("_a_raw"),
        F.length(text).alias("text_length"),
        F.try_add(a, b).alias("ab_sum"),
        F.when(a > 0, F.try_multiply(a, F.lit(2))).alias("a_doubled"),
        F.coalesce(a <= 0, F.lit(False)).alias("a_rejected"),
    )
    return out.where(F.col("_text").isNotNull() | F.col("_a_raw").isNotNull()).drop("_text", "_a_raw")


# A decimal number, white space around it allowed; casts also take type suffixes and names such as NaN.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def coerce_flag_params(spark: SparkSession, folder: str) -> DataFrame:
    """``flag`` and ``n`` parameters coerced to typed values; the first parser that succeeds wins."""
    r = requests(spark, folder)
    flag, n = http.query_param(F.col("url"), "flag"), http.query_param(F.col("url"), "n")
    word = F.lower(flag)
    as_bool = F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))
    n_int = http.parse_int(n)
    n_double = F.when(n_int.isNull() & n.rlike(DECIMAL), n.try_cast("double"))
    out = r.select(
        "request_id",
        flag.alias("_flag"),
        n.alias("_n"),
        as_bool.alias("flag"),
        n_int.alias("n_int"),
        n_double.alias("n_double"),
    )
    return out.where(F.col("_flag").isNotNull() | F.col("_n").isNotNull()).drop("_flag", "_n")


def request_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """API keys, Basic user names and forwarded-for chains from headers matched case-insensitively."""
    h = F.col("headers")
    out = requests(spark, folder, "headers").select(
        "request_id",
        http.header(h, "apikey").alias("api_key"),
        http.basic_user(h).alias("user"),
        http.header_values(h, "x-forwarded-for").alias("forwarded_for"),
    )
    return out.where(F.col("api_key").isNotNull() | F.col("user").isNotNull())


def _gunzip(data: bytes | None) -> bytes | None:
    if data is None:
        return None
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None


@F.pandas_udf(T.BinaryType())
def gunzip(bodies: pd.Series) -> pd.Series:
    """Inflate gzip bodies; null for corrupt or truncated input."""
    return bodies.map(_gunzip)


def decoded_bodies(df: DataFrame, with_body_only: bool = True) -> DataFrame:
    """``encoding``, the inflated ``body`` and ``error`` for requests (by default, those with a body).

    Only gzip bodies reach Python, one Arrow batch at a time.
    """
    encoding = F.lower(http.header(F.col("headers"), "content-encoding"))
    if with_body_only:
        df = df.where(F.col("body").isNotNull())
    with_enc = df.withColumn("encoding", encoding)
    # The UDF sees only gzip bodies; every other row passes it a null, so only
    # compressed bytes cross to Python.
    inflated = gunzip(F.when(F.col("encoding") == "gzip", F.col("body")))
    body = F.when(F.col("encoding").isNull(), F.col("body")).otherwise(inflated)
    out = with_enc.withColumn("_decoded", body)
    error = (
        F.when(F.col("encoding").isNull(), F.lit(None))
        .when(F.col("encoding") != "gzip", F.lit("unsupported_encoding"))
        .when(F.col("_decoded").isNull(), F.lit("corrupt_gzip"))
    )
    return out.withColumn("error", error).withColumn("body", F.col("_decoded")).drop("_decoded")


def decode_request_bodies(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Bodies inflated from gzip; other encodings rejected; rows with errors written to a quarantine table.

    One write, partitioned by ``quarantined``.  Returns every row read back.
    """
    target = quarantine_path or new_folder(spark, "request-bodies")
    with_body = requests(spark, folder, "headers", "body", where=F.col("body").isNotNull())
    out = decoded_bodies(with_body).select("request_id", "encoding", "body", "error")
    out.withColumn("quarantined", F.col("error").isNotNull()).write.mode("error").partitionBy("quarantined").parquet(
        target
    )
    return spark.read.parquet(target).select("request_id", "encoding", "body", "error")


def order_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded POST ``/order`` requests; ``_no_body`` tells those without a body."""
    r = requests(spark, folder, "headers", "body", where=lambda path: (F.col("method") == "POST") & (path == "/order"))
    return decoded_bodies(r.withColumn("_no_body", F.col("body").isNull()), with_body_only=False)


def order_of(text: Column) -> tuple[Column, Column]:
    """Why ``text`` isn't an order, else null, and its items.

    An order is JSON whose ``items`` array holds objects with a string ``name``
    and an integer ``id``.  Text that is missing or can't be parsed is
    ``malformed_json``; a wrong shape is ``missing_field``.
    """
    v = F.try_parse_json(text)
    items = F.try_variant_get(v, "$.items", "array<variant>")
    typed = F.forall(
        items,
        lambda e: (F.schema_of_variant(F.try_variant_get(e, "$.name", "variant")) == "STRING")
        & F.schema_of_variant(F.try_variant_get(e, "$.id", "variant")).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        & F.try_variant_get(e, "$.id", "bigint").isNotNull(),
    )
    error = F.when(v.isNull(), F.lit("malformed_json")).when(
        items.isNull() | ~F.coalesce(typed, F.lit(False)), F.lit("missing_field")
    )
    parsed = F.transform(
        items,
        lambda e: F.struct(
            F.variant_get(e, "$.name", "string").alias("name"), F.variant_get(e, "$.id", "bigint").alias("id")
        ),
    )
    return error, parsed


def parsed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """POST ``/order`` requests with their parsed item list or an error.

    The errors are those of :func:`order_of`, and ``bad_encoding`` for a body
    that fails to inflate or is not UTF-8.
    """
    text = F.col("body").cast("string")
    wrong, items = order_of(text)
    error = (
        F.when(F.col("_no_body"), F.lit("malformed_json"))
        .when(F.col("error").isNotNull() | ~F.is_valid_utf8(text), F.lit("bad_encoding"))
        .otherwise(wrong)
    )
    d = order_bodies(spark, folder)
    return d.select("request_id", error.alias("error"), F.when(error.isNull(), items).alias("items"))


def order_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Item count, joined names and a summary line for each order, or why the body is not one."""
    o = parsed_orders(spark, folder)
    names = F.array_join(F.transform("items", lambda e: e["name"]), ", ")
    count = F.size("items")
    return o.select(
        "request_id",
        F.when(F.col("error").isNull(), count).alias("items"),
        F.when(F.col("error").isNull(), names).alias("names"),
        F.when(
            F.col("error").isNull(), F.concat(F.lit("Ordered "), count.cast("string"), F.lit(" items: "), names)
        ).alias("summary"),
        "error",
    )


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of each valid order, with its position."""
    o = parsed_orders(spark, folder).where(F.col("error").isNull())
    return o.select("request_id", F.posexplode("items").alias("pos", "item")).select(
        "request_id", F.col("pos").cast("int").alias("pos"), "item.name", "item.id"
    )


def export_order_items_json(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Each ordered item rendered as compact JSON (name, then id) and written as JSON lines."""
    items = order_items(spark, folder)
    rendered = items.select("request_id", "pos", F.to_json(F.struct("name", "id")).alias("json"))
    target = out_path or new_folder(spark, "order-items-json")
    items.select("request_id", "pos", "name", "id").write.mode("error").json(target)
    return rendered


CLIENT_REQUEST_QUOTA_SQL = """
SELECT request_id, client_ip, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       row_number() OVER (PARTITION BY client_ip, time_bucket(INTERVAL 1 MINUTE, ts) ORDER BY ts, request_id)::INTEGER AS rank,
       row_number() OVER (PARTITION BY client_ip, time_bucket(INTERVAL 1 MINUTE, ts) ORDER BY ts, request_id) <= 5 AS admitted
FROM (SELECT DISTINCT request_id, client_ip, ts FROM request_log WHERE client_ip IS NOT NULL)
"""


def client_request_quota(spark: SparkSession, folder: str, c: int = 5) -> DataFrame:
    """Admit at most ``c`` requests per client per UTC minute, dropping arrivals once full."""
    r = requests(spark, folder, "client_ip", "ts", where=F.col("client_ip").isNotNull()).select("request_id", "client_ip", "ts")
    r = r.withColumn("window_start", rate.window_start("ts"))
    ranked = rate.rank_in_window(
        r, ["client_ip"], "window_start", ["ts", "request_id"], bucket=rate.window_start("ts", "second")
    )
    return ranked.select(
        "request_id",
        "client_ip",
        "window_start",
        F.col("r").cast("int").alias("rank"),
        (F.col("r") <= c).alias("admitted"),
    )


def fetch_requests(spark: SparkSession, folder: str, fetcher=fetch.http_get, **options) -> DataFrame:
    """Fetch every logged URL again over HTTP, with per-host pools and retries.

    One row per request: attempts, status and body length, or the error.
    Bare paths have no host and are reported without a call.
    """
    r = requests(spark, folder).select("request_id", "url")
    return fetch.fetch_urls(r, fetcher=fetcher, **options)


def route_rejection_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour and route: requests, rejected ones (404, 405, 500), their share, and the client
    with the most rejections (ties to the smallest address; null when nothing was rejected).

    Route is the first route matching the path whatever the method, so wrong
    methods count against the route they aimed at; '(none)' when no route's
    path matches.  Every step is an aggregate with a partial step.
    """
    labelled = with_status(requests(spark, folder, "method", "ts", "client_ip"))
    aimed = F.coalesce(
        F.col("route"),
        *[F.when(F.col("path").rlike(pattern), F.lit(name)) for name, _, pattern, _ in ROUTES],
        F.lit("(none)"),
    )
    rows = labelled.select(
        rate.window_start("ts", "hour").alias("hour"),
        aimed.alias("route"),
        "client_ip",
        (F.col("status") != 200).alias("rejected"),
    )
    per_client = rows.groupBy("hour", "route", "client_ip").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("rejected").alias("_rej")
    )
    # Most rejections first, then the smallest address (null sorts first).
    top = F.min_by(F.col("client_ip"), F.when(F.col("_rej") > 0, F.struct(-F.col("_rej"), F.col("client_ip"))))
    return per_client.groupBy("hour", "route").agg(
        F.sum("_n").alias("requests"),
        F.sum("_rej").alias("rejected"),
        (F.sum("_rej") / F.sum("_n")).alias("share"),
        top.alias("top_rejected_client"),
    )


# Errors of order bodies that can be skipped, by step.
ORDER_ERRORS = {"decode": ["unsupported_encoding", "corrupt_gzip"], "parse": ["malformed_json", "missing_field"]}


def item_demand(spark: SparkSession, folder: str, skip=ORDER_ERRORS, out_path: str | None = None) -> DataFrame:
    """How many logged orders hold each item, and how many units they ask for.

    ``skip`` lists, for the steps ``decode`` and ``parse``, the kinds of errors
    that drop an order; any other stops the run.  The accepted orders are
    written at ``out_path``, where :func:`rivulet.operators.policy.skipped`
    counts the others by step and kind; a run that stops leaves nothing there.
    """
    text = F.col("body").cast("string")
    wrong, items = order_of(F.when(F.is_valid_utf8(text), text))
    bodies = order_bodies(spark, folder).withColumnRenamed("error", "undecodable").withColumns({"wrong": wrong})
    undecodable = F.when(~F.col("_no_body"), F.col("undecodable"))
    orders = policy.run_steps(bodies, [
        policy.Step("decode", [(kind, undecodable == kind) for kind in ORDER_ERRORS["decode"]]),
        policy.Step("parse", [(kind, F.col("wrong") == kind) for kind in ORDER_ERRORS["parse"]], add={"items": items}),
    ]).select("request_id", "items", *policy.FAILED)
    accepted = policy.publish(orders, spark, out_path or new_folder(spark, "accepted-orders"), skip)
    held = accepted.select("request_id", F.inline("items")).groupBy("request_id", "id").agg(
        F.count("*").alias("units"), F.min("name").alias("name")
    )
    return held.groupBy(F.col("id").alias("item_id")).agg(
        F.min("name").alias("name"), F.count("*").alias("orders"), F.sum("units").alias("units")
    )


def guarded(df: DataFrame, cookie: str = "session") -> DataFrame:
    """``request_id``, ``status`` and ``message`` of requests to routes that ask for a cookie and credentials.

    The guards stand behind the routes: an unknown path or method is answered
    first, then a missing cookie, missing credentials, and the route's own answer.
    """
    judged = with_status(df)
    headers = F.col("headers")
    known = http.header(headers, "apikey").isNotNull() | http.basic_user(headers).isNotNull()
    status = (
        F.when(F.col("route").isNull(), F.col("status"))
        .when(~http.has_cookie(headers, cookie), F.lit(400))
        .when(~known, F.lit(403))
        .otherwise(F.col("status"))
    )
    invalid = color_record(F.col("url"), F.col("path"))["error"]
    message = (
        F.when(status == 400, F.lit("No cookies, no service!!!"))
        .when(status == 403, F.lit("You're out of your depth!"))
        .when(status == 404, F.lit("Not here!"))
        .when(status == 405, F.concat(F.lit("Can't do that! Supported: "), F.replace("allowed", F.lit(", "), F.lit(" or ")), F.lit("!")))
        .when(status == 500, F.concat(F.lit("That wasn't valid! "), invalid))
    )
    return judged.select("request_id", status.cast("int").alias("status"), message.alias("message"))


def guarded_responses(spark: SparkSession, folder: str, cookie: str = "session") -> DataFrame:
    """The status and message each logged request would get from the guarded routes."""
    return guarded(requests(spark, folder, "method", "headers"), cookie)


ROUTE_LATENCY_SQL = f"""
WITH q AS (
  SELECT CAST(r.ts AS DATE) AS day, coalesce(l.route, '(none)') AS route, a.request_id IS NOT NULL AS answered, a.bytes,
         epoch_us(a.responded_at) - epoch_us(r.ts) AS us
  FROM (SELECT DISTINCT request_id, ts FROM request_log) r JOIN ({ROUTE_LABELS_SQL}) l USING (request_id)
  LEFT JOIN (SELECT DISTINCT * FROM response_log) a USING (request_id)
), k AS (
  SELECT *, row_number() OVER (PARTITION BY day, route, answered ORDER BY us) AS place,
         count(*) OVER (PARTITION BY day, route, answered) AS n FROM q
)
SELECT day, route, count(*) AS requests, count(*) FILTER (NOT answered) AS unanswered,
       min(us) FILTER (answered AND 100 * place >= 50 * n) AS p50_us, min(us) FILTER (answered AND 100 * place >= 95 * n) AS p95_us,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes, max(bytes) AS max_bytes
FROM k GROUP BY day, route
"""

# Width in microseconds of the latency classes in which percentiles are looked for.
LATENCY_CLASS = 1000


def percentiles(df: DataFrame, by: list[str], value: str, shares: dict[str, int], width: int) -> DataFrame:
    """For each group the least whole ``value`` that at least so many percent of the values don't exceed.

    Values are first counted in classes of ``width``.  Running sums over a
    group's classes tell in which one each percentile lies, and only that
    class's different values are put in order, so no task holds a whole group.
    """
    rows = df.where(F.col(value).isNotNull()).withColumn("_class", F.floor(F.col(value) / width))
    in_order = Window.partitionBy(*by).orderBy("_class")
    classes = rows.groupBy(*by, "_class").agg(F.count("*").alias("_n")).withColumns(
        {"_upto": F.sum("_n").over(in_order), "_all": F.sum("_n").over(Window.partitionBy(*by))}
    )
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.expr(f"(_all * {share} + 99) div 100").alias("at")) for name, share in shares.items()]))
    places = classes.select(*by, "_class", (F.col("_upto") - F.col("_n")).alias("_before"), "_upto", wanted.alias("_p")).where(
        "_p.at > _before and _p.at <= _upto"
    )
    counted = rows.join(places.select(*by, "_class").distinct(), [*by, "_class"], "left_semi").groupBy(*by, "_class", value).agg(F.count("*").alias("_n"))
    inside = counted.withColumn("_in", F.sum("_n").over(Window.partitionBy(*by, "_class").orderBy(value)))
    found = inside.join(places, [*by, "_class"]).where("_before + _in >= _p.at")
    return found.groupBy(*by).agg(*[F.min(F.when(F.col("_p.name") == name, F.col(value))).alias(name) for name in shares])


def route_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and route: requests, those without an answer, exact median and 95th percentile latency, and bytes sent."""
    r = requests(spark, folder, "method", "ts")
    route = F.coalesce(route_of(F.col("method"), F.col("path")), F.lit("(none)"))
    asked = r.select("request_id", "ts", utc_date("ts").alias("day"), route.alias("route"))
    answers = read_records(spark, folder, "response_log", columns=["responded_at", "bytes"])
    both = asked.join(answers, "request_id", "left")
    us = F.unix_micros("responded_at") - F.unix_micros("ts")
    joined = materialize(both.select("day", "route", "bytes", us.alias("us")), spark, "request-latency")
    totals = joined.groupBy("day", "route").agg(
        F.count("*").alias("requests"), F.count_if(F.col("us").isNull()).alias("unanswered"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"), F.max("bytes").alias("max_bytes"),
    )
    found = percentiles(joined, ["day", "route"], "us", {"p50_us": 50, "p95_us": 95}, LATENCY_CLASS)
    return totals.join(found, ["day", "route"], "left").select(
        "day", "route", "requests", "unanswered", "p50_us", "p95_us", "total_bytes", "max_bytes"
    )
