"""The positional comment scraper against a brute-force DOM walk, plus page edge cases."""

import random
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from cinerank.operators import pages
from cinerank.plans import crawl


class _Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []


class _Tree(HTMLParser):
    VOID = {"br", "img", "meta", "link", "input", "hr"}

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.root = _Node("root", [], None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in self.VOID:
            self.cur = node

    def handle_endtag(self, tag):
        node = self.cur
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.cur = node.parent


def _walk(node):
    yield node
    for c in node.children:
        yield from _walk(c)


def _by_position(html):
    tree = _Tree()
    tree.feed(html)
    out = []
    for pos, div in enumerate(n for n in _walk(tree.root) if n.tag == "div" and n.attrs.get("class") == "comment"):
        h3 = next((c for c in div.children if c.tag == "h3"), None)
        spans = [c for c in h3.children if c.tag == "span"] if h3 else []
        user = rating = None
        if len(spans) >= 2:
            info = spans[1]
            link = next((n for n in _walk(info) if n.tag == "a"), None)
            href = link.attrs.get("href") if link else None
            if href is not None:
                parts = href.split("/")
                user = parts[-2] if len(parts) >= 2 else None
            inner = [c for c in info.children if c.tag == "span"]
            if len(inner) >= 2:
                css = inner[1].attrs.get("class") or ""
                digits = css[7:9]
                rating = int(digits) if len(digits) == 2 and digits.isdigit() else None
        out.append((pos, user, rating))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_positional_scraper_matches_dom_walk(spark, request, which):
    data_dir = request.getfixturevalue(which)
    table = pq.read_table(f"{data_dir}/comment_pages.parquet").to_pylist()
    want = sorted(
        (r["page_id"], pos, r["m_id"], user, rating)
        for r in table if r["kind"] == "comments"
        for pos, user, rating in _by_position(r["html"])
    )
    got = sorted(tuple(r) for r in crawl.scrape_comment_ratings_by_position(spark, data_dir).collect())
    assert got == want


def _text(node):
    return "".join(c if isinstance(c, str) else _text(c) for c in node.content)


class _FullTree(_Tree):
    """A tree that also keeps texts, in order with the elements."""

    def handle_starttag(self, tag, attrs):
        parent = self.cur
        super().handle_starttag(tag, attrs)
        parent.children[-1].content = []
        parent.content = getattr(parent, "content", []) + [parent.children[-1]]

    def handle_data(self, data):
        self.cur.content = getattr(self.cur, "content", []) + [data]


def _first(node, wanted):
    return next((n for n in list(_walk(node))[1:] if wanted(n)), None)


def _nested(chance, depth=0):
    """Random markup made up for the test, with closed elements of any nesting."""
    out = []
    for _ in range(chance.randint(0, 3)):
        tag = chance.choice(["span", "span", "b", "div", "a", "br", "i"])
        attrs = chance.choice(["", ' id="x"', ' class="n2"', ' class="allstar30 rating"', ' href="/people/p%d/"' % chance.randint(1, 9)])
        if tag == "br":
            out.append("<br>")
        elif tag == "a":
            out.append(f'<a{attrs}>{chance.choice(["Ann", "<b>Bo</b> 7", "all <i>1</i>2", ""])}</a>')
        else:
            out.append(f"<{tag}{attrs}>{_nested(chance, depth + 1) if depth < 4 else 'deep'}</{tag}>")
        out.append(chance.choice(["", " 5 ", "text"]))
    return "".join(out)


def test_any_nesting_reads_as_in_a_tree(spark):
    chance = random.Random(8)
    made = []
    for i in range(150):
        n = lambda: _nested(chance)
        section = f'<div>{n()}</div><div class="s" id="comments-section">{n()}<h2 id="h">{n()}</h2>{n()}</div><h2><a>99</a></h2>'
        if i % 7 == 0:
            section = section.replace("<h2 id", "<h4 id", 1).replace("</h2>", "</h4>", 1)
        comment = f'<div class="comment"><h3>{n()}<span>{n()}</span>{n()}<span class="comment-info">{n()}</span>{n()}</h3></div><!-- <span class="comment-info"></span> -->'
        made += [(2 * i, i, "subject", None, section), (2 * i + 1, i, "comments", None, comment * 2)]
    rows = spark.createDataFrame(made, "page_id long, m_id long, kind string, fetched_at timestamp_ntz, html string")
    stars = lambda css: int(css[7:9]) if css and css[7:9].isdigit() and len(css) > 8 else None
    name = lambda a: (a.attrs.get("href", "").split("/") + [None])[-3] if a and a.attrs.get("href") else None
    counts, by_class, by_position = [], [], []
    for page_id, _, kind, _, html in made:
        tree = _FullTree()
        tree.feed(html)
        if kind == "subject":
            heading = _first(_first(tree.root, lambda e: e.attrs.get("id") == "comments-section"), lambda e: e.tag == "h2")
            link = heading and _first(heading, lambda e: e.tag == "a")
            digits = re.search("[0-9]+", _text(link)) if link else None
            counts.append((page_id, int(digits[0]) if digits else None))
            continue
        for pos, info in enumerate(e for e in _walk(tree.root) if e.attrs.get("class") == "comment-info"):
            link = _first(info, lambda e: e.tag == "a")
            rated = _first(info, lambda e: "rating" in e.attrs.get("class", "").split())
            by_class.append((page_id, pos, link and _text(link), name(link), stars(rated and rated.attrs["class"])))
        by_position += [(page_id, *r) for r in _by_position(html)]
    assert sorted((r.page_id, r.comment_count) for r in pages.comment_counts(rows).collect()) == counts
    found = pages.comment_ratings(rows).collect()
    assert sorted((r.page_id, r.pos, r.nickname, r.username, r.rating) for r in found) == by_class
    found = pages.comment_ratings_by_position(rows).collect()
    assert sorted((r.page_id, r.pos, r.user, r.rating) for r in found) == by_position


def test_listing_page_rules(spark):
    # Invented pages: a valid page twice, an empty list, an error object, markup,
    # a cut-off body, an empty body and a browser rendering with entities.
    line = ('{"subjects":[{"rate":"7.5","cover_x":600,"title":"\\u793a\\u4f8b","url":"https:\\/\\/example.test\\/subject\\/11\\/",'
            '"playable":true,"cover":"c","id":"11","cover_y":900,"is_new":false}]}')
    rendered = "<html><body><pre>" + line.replace("&", "&amp;").replace("<", "&lt;") + "</pre></body></html>"
    quoted_pre = '{"subjects":[{"id":"12","title":"<pre>x</pre>"}]}'
    rows = [(1, line), (2, line), (3, '{"subjects":[]}'), (4, '{"msg":"x"}'), (5, "<html></html>"),
            (6, '{"subjects":[{"id":"1"'), (7, ""), (8, rendered), (9, quoted_pre)]
    df = spark.createDataFrame(rows, "page_id bigint, body string").selectExpr(
        "page_id", "timestamp_ntz'2020-01-01 00:00:00' AS fetched_at", "body")
    parsed = pages.parse_listing_pages(df)
    reasons = dict((r.page_id, r.reason) for r in parsed.collect())
    assert reasons == {1: None, 2: None, 3: None, 4: "no_subjects", 5: "html", 6: "malformed_json",
                       7: "empty", 8: None, 9: None}
    subjects = pages.listed_subjects(parsed).where("page_id <> 9").collect()
    assert sorted(r.page_id for r in subjects) == [1, 2, 8]
    assert {r.title for r in subjects} == {"示例"} and {r.url for r in subjects} == {"https://example.test/subject/11/"}
    movies, bad = pages.crawled_catalog(pages.listed_subjects(parsed, keep_fetched_at=True))
    assert sorted(tuple(r) for r in movies.collect()) == [
        (11, "示例", "c", "https://example.test/subject/11/"), (12, "<pre>x</pre>", None, None)]
    assert bad.count() == 0


def test_comment_block_rules(spark):
    # Invented comment markup: entities in a nickname, a link without trailing slash,
    # a digits-only profile name and a comment without stars.
    html = (
        '<div id="comments-section"><div><h2><span><a href="c">all 45 comments</a></span></h2></div></div>'
        '<div class="comment"><h3><span class="comment-vote">7</span><span class="comment-info">'
        '<a href="https://example.test/people/u1/">Ann &amp; Bo</a><span>seen</span>'
        '<span class="allstar40 rating"></span><span class="comment-time">2020-01-01</span></span></h3></div>'
        '<div class="comment"><h3><span class="comment-vote">0</span><span class="comment-info">'
        '<a href="https://example.test/people/1002">Cy</a><span>seen</span>'
        '<span class="comment-time">2020-01-02</span></span></h3></div>'
    )
    df = spark.createDataFrame([(1, 9, "comments", html), (2, 9, "subject", html)],
                               "page_id bigint, m_id bigint, kind string, html string")
    got = [tuple(r) for r in pages.comment_ratings(df).orderBy("pos").collect()]
    assert got == [(1, 0, 9, "Ann & Bo", "u1", 40), (1, 1, 9, "Cy", "people", None)]
    by_pos = [tuple(r) for r in pages.comment_ratings_by_position(df).orderBy("pos").collect()]
    assert by_pos == [(1, 0, 9, "u1", 40), (1, 1, 9, "people", None)]
    counts = pages.comment_counts(df.withColumn("fetched_at", df.page_id.cast("timestamp")))
    assert [r.comment_count for r in counts.collect()] == [45]


def test_archive_rerun_adds_nothing(spark, sf0001, out_dir):
    first = crawl.archive_raw_pages(spark, sf0001, out_dir=out_dir).count()
    second = crawl.archive_raw_pages(spark, sf0001, out_dir=out_dir).count()
    assert first == second == spark.read.parquet(f"{sf0001}/listing_pages.parquet").count()


def test_scraped_csv_files_round_trip(spark, sf001, out_dir):
    scraped = crawl.scrape_comment_ratings(spark, sf001, out_dir=out_dir)
    rows, rejects = crawl.read_scraped_csv_files(spark, f"{out_dir}/scraped_ratings_csv")
    plain = scraped.where("nickname <> ''")
    def key(r):
        return (r.nickname, r.username, r.m_id, -1 if r.rating is None else r.rating)

    want = sorted(key(r) for r in plain.collect())
    got = sorted(key(r) for r in rows.collect())
    assert got == want
    assert rejects.count() == 0
