"""Jobs over posts (``tweets``) and the author directory.

Every job reads the raw tables from a folder, keeps one row per ``tweet_id``
(repeats are exact copies) and returns a DataFrame.  Tags are the tokens of a
body split on the single space character that start with '#', as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import hashtags, space_tokens
from rivulet.operators import order, rate
from rivulet.operators.enrich import enrich
from rivulet.operators.sinks import deliver_once, materialize, read_if_written
from rivulet.session import lasting_folder, new_folder
from rivulet.sources.tables import read_records, read_table

# Ordering within an author, or across all posts: creation time, then id.
POST_ORDER = ["created_at", "tweet_id"]


def post_bucket():
    """Buckets of the two-pass ordered plans: creation seconds.

    One task holds one bucket of one key in a window, so a prolific author is
    spread over many.
    """
    return rate.window_start("created_at", "second")


def posts(spark: SparkSession, folder: str, *columns: str, where=None) -> DataFrame:
    """One row per distinct post: ``tweet_id`` and ``columns``; ``where`` is applied before repeats are dropped."""
    return read_records(spark, folder, "tweets", where, columns)


def post_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (post, distinct tag).

    Tags are taken from every received row before repeats are dropped: copies
    of a post are exact, so they give the same rows, and the shuffle that
    drops them moves small ``(post, tag)`` rows instead of post bodies.
    """
    raw = read_table(spark, folder, "tweets")
    tags = raw.select("tweet_id", "author_id", "created_at", F.explode(hashtags("body")).alias("tag"))
    return tags.distinct()


# ---------------------------------------------------------------- tags

HASHTAG_USAGE_SQL = """
WITH p AS (SELECT DISTINCT tweet_id, author_id, body FROM tweets),
t AS (SELECT tweet_id, author_id, unnest(string_split(body, ' ')) AS tag FROM p WHERE body IS NOT NULL)
SELECT tag, count(DISTINCT tweet_id) AS posts, count(DISTINCT author_id) AS authors
FROM t WHERE starts_with(tag, '#') GROUP BY tag
"""


def hashtag_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Which hashtags are used, in how many posts, by how many authors.

    A tag repeated in one post counts once, because a post's tags are a set.
    The aggregate combines per partition before the shuffle on ``tag``, so a
    very common tag costs one partial row per partition.
    """
    return post_tags(spark, folder).groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("author_id").alias("authors")
    )


EXTRACT_HASHTAGS_SQL = """
WITH p AS (SELECT DISTINCT tweet_id, author_id, body FROM tweets)
SELECT tweet_id, author_id,
       coalesce(list_sort(list_distinct(list_filter(string_split(body, ' '), lambda x: starts_with(x, '#')))), []) AS tags,
       CAST(len(coalesce(list_distinct(list_filter(string_split(body, ' '), lambda x: starts_with(x, '#'))), [])) AS INTEGER) AS tag_count
FROM p
"""


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted set of hashtags of every post, including posts without any."""
    raw = read_table(spark, folder, "tweets")
    p = raw.select("tweet_id", "author_id", hashtags("body").alias("tags")).distinct()
    return p.withColumn("tag_count", F.size("tags"))


def tweet_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each post flattened into its space-separated tokens, with 0-based positions."""
    p = posts(spark, folder, "body").select("tweet_id", F.posexplode(space_tokens("body")).alias("pos", "token"))
    return p.select("tweet_id", "pos", "token", F.col("token").startswith("#").alias("is_tag"))


TAG_AUTHORS_SQL = """
SELECT DISTINCT tweet_id, author_id, author_handle FROM tweets
WHERE list_contains(string_split(body, ' '), '#akka')
"""


def tag_authors(spark: SparkSession, folder: str, tag: str = "#akka") -> DataFrame:
    """The author of each post carrying ``tag`` exactly; repeat authors stay."""
    raw = read_table(spark, folder, "tweets").where(F.array_contains(hashtags("body"), tag))
    return raw.select("tweet_id", "author_id", "author_handle").distinct()


HASHTAG_DAILY_TREND_SQL = """
WITH p AS (SELECT DISTINCT tweet_id, author_id, created_at, body FROM tweets),
t AS (SELECT tweet_id, author_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
             unnest(string_split(body, ' ')) AS tag FROM p WHERE body IS NOT NULL)
SELECT day, tag, count(DISTINCT tweet_id) AS posts, count(DISTINCT author_id) AS authors
FROM t WHERE starts_with(tag, '#') GROUP BY day, tag
"""


def hashtag_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and authors per hashtag per UTC day of creation (late rows count on their day)."""
    t = post_tags(spark, folder).withColumn("day", rate.utc_date("created_at"))
    return t.groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("author_id").alias("authors")
    )


RISING_HASHTAGS_SQL = f"""
WITH d AS ({HASHTAG_DAILY_TREND_SQL}),
b AS (
  SELECT day, tag, posts, coalesce(sum(posts) OVER (
           PARTITION BY tag ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)::BIGINT AS before
  FROM d
), g AS (
  SELECT *, 7 * (posts + 1) / (before + 7) AS growth FROM b
  WHERE day >= (SELECT min(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) + 7 FROM tweets)
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY growth DESC, encode(tag)))::INTEGER AS rank, tag, posts, before, growth
FROM g QUALIFY rank <= 10
"""


def rising_hashtags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each day's ``k`` hashtags whose use grew most against the seven days before.

    The first seven dates of the input have no rows, as the week before them is
    incomplete.  Growth is worked out on one row per tag and day.
    """
    daily = post_tags(spark, folder).groupBy(rate.utc_date("created_at").alias("day"), "tag").agg(F.count("*").alias("posts"))
    start = read_table(spark, folder, "tweets").agg(F.date_add(rate.utc_date(F.min("created_at")), 7)).first()[0]
    week = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    grown = daily.withColumn("before", F.coalesce(F.sum("posts").over(week), F.lit(0))).where(F.col("day") >= F.lit(start))
    grown = grown.withColumn("growth", 7 * (F.col("posts") + 1) / (F.col("before") + 7))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("growth"), "tag"))
    return grown.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "tag", "posts", "before", "growth")


def tag_reach_estimate(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct authors per hashtag, with exact post counts.

    ``approx_count_distinct`` keeps a fixed-size HyperLogLog++ sketch per tag
    instead of the set of authors, so memory does not grow with the data.
    """
    return post_tags(spark, folder).groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("author_id", rsd).cast("double").alias("authors_est"),
    )


# ---------------------------------------------------------------- directory

AUTHOR_DIRECTORY_CURRENT_SQL = """
WITH v AS (SELECT DISTINCT * FROM author_directory),
r AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY updated_at DESC,
        CASE WHEN op = 'delete' THEN 1 ELSE 0 END DESC,
        email DESC NULLS LAST, phone DESC NULLS LAST, handle DESC NULLS LAST) AS rn FROM v)
SELECT author_id, handle, email, phone, updated_at FROM r WHERE rn = 1 AND op = 'upsert'
"""


def latest_versions(directory: DataFrame, *also: str) -> DataFrame:
    """The winning version of every author, deletes included.

    The latest version wins: greatest ``updated_at``; on a tie a delete beats
    an upsert, then the greatest email, phone and handle, nulls lowest.  The
    winner is a ``max`` over a struct that encodes this order, an aggregate
    with a partial step.
    """
    rank = F.struct(
        F.col("updated_at"),
        (F.col("op") == "delete").alias("is_delete"),
        F.col("email"),
        F.col("phone"),
        F.col("handle"),
        F.col("op"),
    )
    latest = directory.groupBy("author_id", *[F.col(c).alias(f"_{c}") for c in also]).agg(F.max(rank).alias("w"))
    return latest.select("author_id", "w.handle", "w.email", "w.phone", "w.op", "w.updated_at")


def current_authors(directory: DataFrame) -> DataFrame:
    """One current record per author; authors whose latest version is a delete have none."""
    return latest_versions(directory).where(F.col("op") == "upsert").drop("op")


def author_directory_current(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert the directory versions into the current-author table at ``table`` and return the current records.

    The table holds the winning version of every author, deletes as well, so an
    older version that comes later can't bring an author back.  Versions that
    win against the stored ones are appended, and a read takes the latest of
    each author; a rerun with the same input appends nothing.  Without ``table``
    a new one is made.
    """
    table = table or new_folder(spark, "author-directory-current")
    versions = read_table(spark, folder, "author_directory").select(
        "author_id", "handle", "email", "phone", "op", "updated_at"
    )
    stored = read_if_written(spark, table, versions.schema)
    latest_versions(stored.union(latest_versions(versions))).subtract(stored).write.mode("append").parquet(table)
    return current_authors(spark.read.schema(versions.schema).parquet(table))


TAG_AUTHOR_EMAILS_SQL = f"""
WITH cur AS ({AUTHOR_DIRECTORY_CURRENT_SQL}),
p AS ({TAG_AUTHORS_SQL})
SELECT p.tweet_id, p.author_id, cur.email FROM p JOIN cur USING (author_id) WHERE cur.email IS NOT NULL
"""


def tag_author_emails(
    spark: SparkSession, folder: str, tag: str = "#akka", send=None, ledger: str | None = None
) -> DataFrame:
    """Notify the current email of each author of a post with ``tag``.

    Unknown, deleted and email-less authors are dropped.  Each post gives one
    notification, ``tweet_id, author_id, email``, which goes through ``send``
    as :func:`rivulet.operators.sinks.deliver_once` says, with ``tweet_id`` as
    the key that tells a repeated delivery.  All runs over the same folder and
    tag share a ledger unless ``ledger`` names another.
    """
    current = current_authors(read_table(spark, folder, "author_directory")).select("author_id", "email")
    authors = tag_authors(spark, folder, tag).select("tweet_id", "author_id")
    out = authors.join(current, "author_id").where(F.col("email").isNotNull())
    ledger = ledger or lasting_folder(spark, "tag-author-emails", folder, tag)
    return deliver_once(out.select("tweet_id", "author_id", "email"), spark, ["tweet_id"], ledger, send)


# ---------------------------------------------------------------- authors

AUTHOR_FIRST_POST_SQL = """
SELECT author_id, tweet_id, created_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY created_at, tweet_id) AS rn FROM tweets)
WHERE rn = 1
"""


def author_first_post(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's first post by (created_at, tweet_id)."""
    p = read_table(spark, folder, "tweets").select("author_id", "created_at", "tweet_id", "body")
    return order.first_row(p, by=["author_id"], order_by=POST_ORDER).select(
        "author_id", "tweet_id", "created_at", "body"
    )


POST_POSITIONS_SQL = """
SELECT author_id, tweet_id, row_number() OVER (PARTITION BY author_id ORDER BY created_at, tweet_id) - 1 AS idx
FROM (SELECT DISTINCT author_id, tweet_id, created_at FROM tweets)
"""


def post_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's posts numbered from 0 in (created_at, tweet_id) order."""
    p = posts(spark, folder, "author_id", "created_at")
    out = order.with_index(p, by=["author_id"], order_by=POST_ORDER, bucket=post_bucket(), name="idx")
    return out.select("author_id", "tweet_id", "idx")


AUTHOR_RECENT_POSTS_SQL = """
SELECT author_id, CAST(pos AS INTEGER) AS pos, tweet_id, created_at FROM (
  SELECT author_id, tweet_id, created_at,
         row_number() OVER (PARTITION BY author_id ORDER BY created_at, tweet_id) - 1 AS pos
  FROM (SELECT DISTINCT author_id, tweet_id, created_at FROM tweets)) WHERE pos < 3
"""


def author_recent_posts(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first ``n`` posts of each author, with their positions."""
    p = posts(spark, folder, "author_id", "created_at")
    out = order.take_first(p, n, by=["author_id"], order_by=POST_ORDER)
    return out.select("author_id", F.col("pos").cast("int").alias("pos"), "tweet_id", "created_at")


AUTHOR_POST_COUNTS_SQL = f"""
WITH cur AS ({AUTHOR_DIRECTORY_CURRENT_SQL}),
p AS (SELECT author_id, count(DISTINCT tweet_id) AS posts, min(created_at) AS first_at, max(created_at) AS last_at
      FROM tweets GROUP BY author_id)
SELECT p.author_id, cur.handle, p.posts, p.first_at, p.last_at FROM p LEFT JOIN cur USING (author_id)
"""


def author_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per author, first and last post time, and the current handle (null without a record)."""
    p = posts(spark, folder, "author_id", "created_at").groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    current = current_authors(read_table(spark, folder, "author_directory")).select("author_id", "handle")
    return p.join(current, "author_id", "left").select("author_id", "handle", "posts", "first_at", "last_at")


def post_release_schedule(spark: SparkSession, folder: str, period_seconds: float = 1.0) -> DataFrame:
    """Pace each author's posts to at most one per period, giving each post a release time."""
    p = posts(spark, folder, "author_id", "created_at")
    period_us = int(round(period_seconds * 1_000_000))
    paced = rate.pace(p, by=["author_id"], order_by=POST_ORDER, ts_col="created_at", period_us=period_us,
                      bucket=post_bucket())
    return paced.select(
        "author_id",
        "tweet_id",
        "pos",
        "created_at",
        F.timestamp_micros("release_us").alias("release_at"),
        (F.col("release_us") - F.unix_micros("created_at")).alias("delay_us"),
    )


# ---------------------------------------------------------------- services and files


def upper_case_service(text: str) -> str:
    """Stand-in text service: upper case under Unicode full case mapping."""
    return text.upper()


def _global_post_order(spark: SparkSession, folder: str) -> DataFrame:
    p = posts(spark, folder, "created_at", "body")
    return order.with_index(p, order_by=POST_ORDER, bucket=post_bucket(), name="pos")


def enrich_posts_ordered(
    spark: SparkSession, folder: str, service=upper_case_service, concurrency: int = 4
) -> DataFrame:
    """Send each body through ``service``, at most ``concurrency`` calls in flight per task.

    ``pos`` ranks posts by (created_at, tweet_id) over the whole input; each
    task keeps its input order.  A null body is not sent and gets a null reply.
    """
    ranked = _global_post_order(spark, folder)
    out = enrich(ranked, "body", "reply", service, concurrency=concurrency, ordered=True)
    return out.select("pos", "tweet_id", "reply")


def enrich_posts_unordered(
    spark: SparkSession, folder: str, service=upper_case_service, concurrency: int = 4
) -> DataFrame:
    """As :func:`enrich_posts_ordered`, emitting answers as calls finish."""
    p = posts(spark, folder, "body")
    out = enrich(p, "body", "reply", service, concurrency=concurrency, ordered=False)
    return out.select("tweet_id", "reply")


EMAIL_LOOKUP_RESUME_SQL = f"""
WITH cur AS ({AUTHOR_DIRECTORY_CURRENT_SQL})
SELECT DISTINCT t.tweet_id, t.author_id, cur.email FROM tweets t JOIN cur USING (author_id)
"""


def email_lookup_resume(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Each post author's current email; posts whose lookup fails are skipped.

    The lookup answers from the current directory and fails for authors
    without a current record.  The number of skipped posts is gathered in the
    pass that writes the answers, and written to the table at ``report`` as its
    one row, ``skipped``.
    """
    current = current_authors(read_table(spark, folder, "author_directory")).select(
        "author_id", "email", F.lit(True).alias("_found")
    )
    looked = posts(spark, folder, "author_id").join(current, "author_id", "left")
    figures = Observation("email_lookup")
    looked = looked.observe(figures, F.count_if(F.col("_found").isNull()).alias("skipped"))
    answers = materialize(looked.where("_found").select("tweet_id", "author_id", "email"), spark, "email-lookup")
    skipped = spark.createDataFrame([(figures.get["skipped"],)], "skipped long")
    skipped.write.mode("error").parquet(report or new_folder(spark, "email-lookup-report"))
    return answers


def export_post_lines(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write post bodies as text lines in (created_at, tweet_id) order.

    Rows are numbered with the two-pass ordered plan, then range-partitioned
    on ``line_no``: part files hold consecutive, sorted ranges, so reading the
    files in name order gives the lines in order.  Posts with a null body are
    skipped.  Returns the written rows.
    """
    p = posts(spark, folder, "created_at", "body", where=F.col("body").isNotNull())
    bucket = post_bucket()
    numbered = order.with_index(p, order_by=POST_ORDER, bucket=bucket, name="line_no")
    rows = materialize(
        numbered.select("line_no", "tweet_id", F.col("body").alias("line")), spark, "post-lines-rows"
    )
    target = out_path or new_folder(spark, "post-lines")
    rows.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line").write.mode(
        "error"
    ).option("lineSep", "\n").text(target)
    return rows


# ---------------------------------------------------------------- activity sessions

# Silence that ends an author's posting session.
SESSION_GAP_MINUTES = 30

AUTHOR_ACTIVITY_SESSIONS_SQL = f"""
WITH p AS (SELECT DISTINCT tweet_id, author_id, created_at, body FROM tweets),
o AS (SELECT *, lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at, tweet_id) AS prev FROM p),
s AS (SELECT *, CAST(sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL {SESSION_GAP_MINUTES} MINUTES
                              THEN 1 ELSE 0 END)
              OVER (PARTITION BY author_id ORDER BY created_at, tweet_id ROWS UNBOUNDED PRECEDING) - 1 AS BIGINT)
              AS session_no FROM o),
t AS (SELECT DISTINCT author_id, session_no, tag FROM (
        SELECT author_id, session_no, unnest(string_split(body, ' ')) AS tag FROM s WHERE body IS NOT NULL)
      WHERE starts_with(tag, '#'))
SELECT author_id, session_no, count(*) AS posts, min(created_at) AS first_at, max(created_at) AS last_at,
       coalesce((SELECT count(*) FROM t WHERE t.author_id = s.author_id AND t.session_no = s.session_no), 0) AS tags_used
FROM s GROUP BY author_id, session_no
"""


def author_activity_sessions(spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each author's posting sessions: posts in (created_at, tweet_id) order, cut where
    more than ``gap_minutes`` pass between consecutive posts.

    The running count of cuts numbers the sessions.  Sessions report posts,
    first and last time and the number of distinct tags used, all aggregates
    with a partial step, so a hot author's long session is spread over tasks.
    """
    p = posts(spark, folder, "author_id", "created_at", "body")
    p = p.select("tweet_id", "author_id", "created_at", hashtags("body").alias("tags"))
    place = {"by": ["author_id"], "order_by": POST_ORDER, "bucket": post_bucket()}
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    cut = F.col("previous").isNull() | (F.col("created_at") > F.col("previous.value") + gap)
    previous = order.with_previous(p, F.col("created_at"), **place)
    numbered = order.running(previous, {"_session": ("sum", cut.cast("long"))}, **place)
    numbered = numbered.withColumn("session_no", F.col("_session") - 1)
    sessions = numbered.groupBy("author_id", "session_no").agg(
        F.count(F.lit(1)).alias("posts"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )
    tags = (
        numbered.select("author_id", "session_no", F.explode("tags").alias("tag"))
        .distinct()
        .groupBy("author_id", "session_no")
        .agg(F.count(F.lit(1)).alias("tags_used"))
    )
    out = sessions.join(tags, ["author_id", "session_no"], "left")
    return out.select(
        "author_id", "session_no", "posts", "first_at", "last_at", F.coalesce("tags_used", F.lit(0)).alias("tags_used")
    )


POST_AUTHOR_ASOF_SQL = """
WITH v AS (
  SELECT * FROM author_directory
  QUALIFY row_number() OVER (PARTITION BY author_id, updated_at ORDER BY op = 'delete' DESC, email DESC NULLS LAST,
                             phone DESC NULLS LAST, handle DESC NULLS LAST) = 1
), p AS (SELECT DISTINCT tweet_id, author_id, created_at FROM tweets)
SELECT p.tweet_id, p.author_id, CASE WHEN v.op = 'upsert' THEN v.handle END AS handle,
       CASE WHEN v.op = 'upsert' THEN v.email END AS email, CASE WHEN v.op = 'upsert' THEN v.updated_at END AS valid_from
FROM p ASOF LEFT JOIN v ON p.author_id = v.author_id AND p.created_at >= v.updated_at
"""


def post_author_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each post with its author's directory record as it stood when the post was written.

    Later changes of the directory don't alter the result.  The record is null
    before an author's first version, and after a delete.
    """
    versions = latest_versions(read_table(spark, folder, "author_directory"), "updated_at")
    found = order.as_of(
        posts(spark, folder, "author_id", "created_at"), versions.select("author_id", "handle", "email", "op", "updated_at"),
        by=["author_id"], time="created_at", since="updated_at", bucket=lambda at: rate.window_start(at, "minute"), name="v",
    )
    record = F.when(F.col("v.op") == "upsert", F.col("v"))
    return found.select("tweet_id", "author_id", record.handle.alias("handle"), record.email.alias("email"), record.updated_at.alias("valid_from"))


HASHTAG_PAIRS_SQL = """
WITH t AS (
  SELECT DISTINCT tweet_id, unnest(string_split(body, ' ')) AS tag FROM tweets WHERE body IS NOT NULL
), s AS (SELECT * FROM t WHERE starts_with(tag, '#')), n AS (SELECT tag, count(*) AS c FROM s GROUP BY tag)
SELECT tag_a, tag_b, posts, posts / (a.c + b.c - posts) AS overlap
FROM (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts FROM s a JOIN s b USING (tweet_id) WHERE a.tag < b.tag GROUP BY ALL)
JOIN n a ON a.tag = tag_a JOIN n b ON b.tag = tag_b
"""


def hashtag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which hashtags are used together, in how many posts, and the share of these among all posts with either.

    Pairs are made inside each post from its sorted tags, so posts aren't joined with themselves.
    """
    tagged = read_table(spark, folder, "tweets").select("tweet_id", hashtags("body").alias("tags")).where(F.size("tags") > 0).distinct()
    first = tagged.select(F.posexplode("tags").alias("at", "tag_a"), "tags")
    both = first.select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
    pairs = both.groupBy("tag_a", "tag_b").agg(F.count("*").alias("posts"))
    used = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    counted = pairs.join(used.toDF("tag_a", "n_a"), "tag_a").join(used.toDF("tag_b", "n_b"), "tag_b")
    return counted.select("tag_a", "tag_b", "posts", (F.col("posts") / (F.col("n_a") + F.col("n_b") - F.col("posts"))).alias("overlap"))
