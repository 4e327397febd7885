import pytest

from rivulet.plans import tweets
from tests.compare import assert_same

ORACLE_JOBS = [
    ("hashtag_usage", tweets.HASHTAG_USAGE_SQL),
    ("extract_hashtags", tweets.EXTRACT_HASHTAGS_SQL),
    ("tag_authors", tweets.TAG_AUTHORS_SQL),
    ("hashtag_daily_trend", tweets.HASHTAG_DAILY_TREND_SQL),
    ("author_directory_current", tweets.AUTHOR_DIRECTORY_CURRENT_SQL),
    ("tag_author_emails", tweets.TAG_AUTHOR_EMAILS_SQL),
    ("author_first_post", tweets.AUTHOR_FIRST_POST_SQL),
    ("post_positions", tweets.POST_POSITIONS_SQL),
    ("author_recent_posts", tweets.AUTHOR_RECENT_POSTS_SQL),
    ("author_post_counts", tweets.AUTHOR_POST_COUNTS_SQL),
    ("email_lookup_resume", tweets.EMAIL_LOOKUP_RESUME_SQL),
    ("author_activity_sessions", tweets.AUTHOR_ACTIVITY_SESSIONS_SQL),
    ("post_author_asof", tweets.POST_AUTHOR_ASOF_SQL),
    ("hashtag_pairs", tweets.HASHTAG_PAIRS_SQL),
    ("rising_hashtags", tweets.RISING_HASHTAGS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_JOBS, ids=[n for n, _ in ORACLE_JOBS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(tweets, name)(spark, folder), folder, sql)
