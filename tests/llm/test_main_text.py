import math
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from rivulet.llm.main_text import Page, host_of, main_text, pages_main_text
from tests.conftest import data_root

SCHEMA = "page_id long, url string, html string, host string, text string"


def blocks(source):
    return Page(source).blocks


def test_markup_as_browsers_read_it():
    assert blocks("<p>a<p>b &amp; c&nbsp;d<br>e</p>f") == ["a", "b & c d e", "f"]
    assert blocks("<p><b>One<br><p>Two</b> 1 < 2 &lt;i&gt;") == ["One", "Two 1 < 2 <i>"]
    assert blocks("<!-- <p>no</p> --><script>'</p>'<p></script><div title='a>b'>yes</div><p>cut &am") == ["yes", "cut &am"]
    assert blocks("<ul><li>x<li>y</ul><table><tr><td>1<td>2</table><p>end <a hre") == ["x", "y", "1", "2", "end"]
    assert blocks("<html><head><title>t</title><body class='has-sidebar'><header>h</header><article><header><h1>T</h1></header>"
                  "<p>w<i>or</i>d</p><div class='comments'>c</div></article><aside>s</aside><footer>f") == ["T", "word"]
    assert blocks("") == [] and blocks("<" * 3) == ["<<<"] and len(blocks("<div>" * 5000 + "deep")) == 1


def test_branches_that_a_host_repeats_are_removed(spark):
    page = "<body><div class='top'>Welcome to our site</div><div class='x'>Text {0}</div><article><p>Same words</p><div>Sign up now</div></article>"
    rows = [(i, "https://A.example/p", page.format(i)) for i in range(40)]
    rows += [(100, "https://b.example/", page.format(1)), (101, None, None), (102, "", ""), (103, "https://a.example", "<div class='top'>Only</div>"), (0, *rows[0][1:])]
    got = main_text(spark, spark.createDataFrame([(*r, "c", "c") for r in rows], SCHEMA)).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert all(texts[i] == f"Text {i}\n\nSame words" for i in range(40))
    assert texts[100] == "Welcome to our site\n\nText 1\n\nSame words\n\nSign up now"
    assert (texts[101], texts[102], texts[103]) == ("", "", "Only")
    assert all(r.n_chars == len(r.text) for r in got)
    assert main_text(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_copies_of_a_page_leave_the_lists_of_other_pages(spark):
    page = "<body><article><p>Text {0}</p><ul><li>Fact {0}</li></ul></article>"
    rows = [(i, "https://a.example/", page.format(max(i, 79)), "c", "c") for i in range(100)]
    got = main_text(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Text {max(i, 79)}\n\nFact {max(i, 79)}" for i in range(100)}


def test_articles_of_the_tables_are_whole(spark, small):
    """Every given page has one article of headings and paragraphs, which is its whole main text."""
    sources = {r.page_id: r.html for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    for r in pages_main_text(spark, small).collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", sources[r.page_id] or "", re.DOTALL)
        pieces = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        assert r.text == "\n\n".join(Page(x).blocks[0] for x in pieces if Page(x).blocks)


def test_the_style_tree_alone_leaves_just_the_articles(spark):
    """On hosts with enough pages, menus, adverts and footers go without regard to tags and names."""
    pages = spark.read.parquet(str(data_root() / "sf0.1" / "pages.parquet")).withColumn("host", host_of("url"))
    hosts = pages.groupBy("host").agg(F.countDistinct("html").alias("n")).where("n >= 40")
    some = pages.join(hosts, "host", "left_semi")
    named = {r.page_id: r.text for r in main_text(spark, some).collect()}
    alone = {r.page_id: r.text for r in main_text(spark, some, by_name=False).collect()}
    assert len(named) > 1000 and alone == named


def test_branches_go_by_their_entropies(spark):
    """A branch goes if its text repeats, or if its looks do while the article's change; both are worked out by hand here."""
    page = "<body><div id=a>{0}</div><div id=b>{1}</div><div id=c>{2}{3}</div><article>{3}</article>"
    filled = [(f"x{i % 2}", f"y{i}", f"z{i}", "<p>t</p>" * (i % 10 + 1)) for i in range(40)]
    rows = [(i, "https://a.example/", page.format(*parts), "c", "c") for i, parts in enumerate(filled)]
    entropy = lambda values: -sum(n / 40 * math.log(n / 40) for n in Counter(values).values()) / math.log(40)
    looks = {"a": 0.0, "b": 0.0, "c": entropy(p[3] for p in filled)}
    says = {"a": entropy(p[0] for p in filled), "b": 1.0, "c": 1.0}
    gone = {k for k in "abc" if 0.2 * looks[k] + 0.8 * says[k] < 0.3 or looks[k] < 0.3 * looks["c"]}
    assert gone == {"a", "b"}
    text = main_text(spark, spark.createDataFrame(rows, SCHEMA)).where("page_id = 1").first().text
    assert text == "\n\n".join(["z1", "t", "t", "t", "t"])


def test_the_time_of_a_deep_page_is_in_proportion_to_its_length():
    source = "<div>" * 1000 + "word " * 40_000
    started = time.monotonic()
    assert len(Page(source, branches=True).branches) == 1000
    assert time.monotonic() - started < 1
