"""Pages whose shape is unusual but valid, and some that aren't.  All pages are made up for the tests."""

import json

from cinerank.operators import pages

SUBJECT = {"rate": "7.5", "cover_x": 600, "title": "A", "url": "u", "playable": True, "cover": "c", "id": "5", "cover_y": 900, "is_new": False}


def test_listing_pages_with_white_space_and_odd_fields(spark):
    body = json.dumps({"subjects": [SUBJECT]})
    odd = json.dumps({"subjects": [SUBJECT | {"cover_x": "600"}, SUBJECT | {"cover_x": 600.0, "playable": "maybe"}]})
    bodies = {
        1: f"{body}\n", 2: f"\r\n\t{body}", 3: f"\n<html><pre>\n{body}\n</pre></html>", 4: odd, 5: '{"subjects": []}',
        6: body + body, 7: f"{body},{body}", 8: body[:-9], 9: " \n", 10: "{}", 11: "\n<p>error</p>",
    }
    rows = spark.createDataFrame([(i, None, b) for i, b in bodies.items()], "page_id long, fetched_at timestamp_ntz, body string")
    found = {r.page_id: (r.reason, r.subjects) for r in pages.parse_listing_pages(rows).collect()}
    assert {i: r for i, (r, _) in found.items() if r} == {
        6: "malformed_json", 7: "malformed_json", 8: "malformed_json", 9: "empty", 10: "no_subjects", 11: "html"
    }
    assert all(found[i][1][0].asDict() == SUBJECT for i in (1, 2, 3))
    assert [(s.cover_x, s.playable) for s in found[4][1]] == [(600, True), (600, None)]


def test_very_long_names_and_missing_headings(spark):
    comment = (
        '<div class="comment"><h3><span class="votes">1</span><span class="comment-info"><a href="https://x.test/people/ann/">%s</a>'
        '<span>seen</span><span class="allstar40 rating"></span></span></h3></div>'
    )
    section = '<section id="comments-section"><div>none</div></section><section id="reviews"><h2><a href="#">all 77</a></h2></section>'
    rows = spark.createDataFrame([(1, 9, "comments", None, comment % ("n" * 200_000)), (2, 9, "subject", None, section)],
                                 "page_id long, m_id long, kind string, fetched_at timestamp_ntz, html string")
    assert [(r.user, r.rating) for r in pages.comment_ratings_by_position(rows).collect()] == [("ann", 40)]
    assert [r.comment_count for r in pages.comment_counts(rows).collect()] == [None]
