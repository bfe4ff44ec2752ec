"""Fetched pages -> records: listing responses, movie pages and comment pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.functions import links, markup

# Listing responses ------------------------------------------------------------------

SUBJECT_FIELDS = [f.name for f in schemas.SUBJECT.fields]
JSON_SPACES = " \t\r\n"
# Fields are read as text and converted one by one, so an odd value costs that field, not the page.
SUBJECTS_AS_TEXT = "subjects array<struct<" + ", ".join(f"{name}: string" for name in SUBJECT_FIELDS) + ">>, _corrupt_record string"


def typed_subject(subject):
    """A subject whose fields have their declared types; what doesn't convert is null."""
    whole = lambda c: F.coalesce(c.try_cast("bigint"), c.try_cast("double").try_cast("bigint"))
    fields = [
        (whole(subject[f.name]) if f.dataType.simpleString() == "bigint" else subject[f.name].try_cast(f.dataType)).alias(f.name)
        for f in schemas.SUBJECT.fields
    ]
    return F.when(subject.isNotNull(), F.struct(*fields))


def is_markup(body):
    """True when a response is an HTML document rather than JSON (it starts with a tag)."""
    return F.ltrim(body, F.lit(JSON_SPACES)).startswith("<")


def listing_json_text(body):
    """The JSON text of a response: the decoded ``<pre>`` text of a browser rendering, else the body."""
    return F.when(is_markup(body) & markup.has_pre(body), markup.pre_text(body)).otherwise(body)


def parse_listing_pages(pages: DataFrame, keep=()) -> DataFrame:
    """Parse each page once: ``page_id, fetched_at, subjects`` plus ``reason`` (null when valid).

    A page is valid when its JSON text is one object with an array field
    ``subjects``; an empty array is valid.  Reasons: ``empty``, ``html`` (markup
    without ``<pre>``), ``malformed_json``, ``no_subjects``.  ``keep`` names more columns of ``pages``.
    """
    body = F.col("body")
    text = listing_json_text(body)
    parsed = F.from_json(text, SUBJECTS_AS_TEXT, {"columnNameOfCorruptRecord": "_corrupt_record"})
    trimmed = F.btrim(text, F.lit(JSON_SPACES))
    # Text behind the object makes more than one element, or no array at all.
    objects = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>"))
    reason = (
        F.when(F.btrim(body, F.lit(JSON_SPACES)) == "", "empty")
        .when(is_markup(body) & ~markup.has_pre(body), "html")
        .when(trimmed == "", "empty")
        .when(
            parsed.isNull() | parsed["_corrupt_record"].isNotNull()
            | ~trimmed.startswith("{") | ~trimmed.endswith("}") | ~objects.eqNullSafe(F.lit(1)),
            "malformed_json",
        )
        .when(parsed["subjects"].isNull(), "no_subjects")
    )
    return pages.select("page_id", "fetched_at", *keep, F.transform(parsed["subjects"], typed_subject).alias("subjects"), reason.alias("reason"))


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """``page_id, reason`` of the pages that failed validation."""
    return parsed.where(F.col("reason").isNotNull()).select("page_id", "reason")


def listed_subjects(parsed: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One row per subject of each valid page, with its 0-based position ``pos``."""
    valid = parsed.where(F.col("reason").isNull())
    exploded = valid.select("page_id", "fetched_at", F.posexplode("subjects").alias("pos", "s"))
    cols = ["page_id", F.col("pos").cast("int").alias("pos")]
    if keep_fetched_at:
        cols.append("fetched_at")
    order = ["id", "rate", "title", "url", "cover", "cover_x", "cover_y", "playable", "is_new"]
    return exploded.select(*cols, *[F.col(f"s.{f}").alias(f) for f in order])


def crawled_catalog(subjects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate subjects into catalog rows; returns ``(movies, bad_ids)``.

    ``m_id`` is the id as a number; ids that are not all digits go to ``bad_ids``.
    When copies of an id differ, the one from the latest ``fetched_at`` wins, then
    the higher ``page_id``, then the lower ``pos``.  The choice is a
    ``max(struct(...))`` aggregate, so a subject repeated on many pages is reduced
    on the map side.
    """
    numbered = with_movie_id(subjects)
    bad = numbered.where(F.col("m_id").isNull()).select(
        "page_id", "pos", F.lit("bad_id").alias("reason")
    )
    return latest_copy_per_id(numbered.where(F.col("m_id").isNotNull())), bad


def with_movie_id(subjects: DataFrame) -> DataFrame:
    """Add ``m_id``: the subject id as BIGINT when it is all digits, else null."""
    return subjects.withColumn("m_id", F.when(markup.all_digits(F.col("id")), markup.whole_integer(F.col("id"))))


def latest_copy_per_id(subjects: DataFrame) -> DataFrame:
    """Per ``m_id``, the catalog fields of the copy from the latest fetch (then higher page_id, lower pos)."""
    best = F.max(
        F.struct(
            F.col("fetched_at"), F.col("page_id"), (-F.col("pos")).alias("neg_pos"),
            F.col("title"), F.col("cover"), F.col("url"),
        )
    ).alias("best")
    return subjects.groupBy("m_id").agg(best).select(
        "m_id",
        F.col("best.title").alias("m_title"),
        F.col("best.cover").alias("m_img"),
        F.col("best.url").alias("m_url"),
    )


def browser_json_texts(pages: DataFrame) -> DataFrame:
    """``page_id, json_text`` of responses saved as browser renderings (a ``<pre>`` element)."""
    body = F.col("body")
    return pages.where(markup.has_pre(body)).select("page_id", markup.pre_text(body).alias("json_text"))


LISTING_URL_TEMPLATE = (
    "https://movies.example.test/j/search_subjects?type=movie&tag={tag}"
    "&sort=recommend&page_limit=20&page_start={start}"
)


def plan_listing_urls(tags: DataFrame, start: int = 0, stop: int = 200, step: int = 20,
                      template: str = LISTING_URL_TEMPLATE) -> DataFrame:
    """One URL per distinct tag and offset ``start, start+step, ...`` below ``stop``."""
    distinct_tags = tags.select("tag").where(F.col("tag").isNotNull()).distinct()
    if step <= 0 or start >= stop:
        return distinct_tags.select("tag", F.lit(None).cast("int").alias("page_start"),
                                    F.lit(None).cast("string").alias("url")).limit(0)
    offsets = F.explode(F.sequence(F.lit(start), F.lit(stop - 1), F.lit(step)))
    planned = distinct_tags.select("tag", offsets.alias("page_start"))
    return planned.select("tag", F.col("page_start").cast("int"), listing_url(template).alias("url"))


def listing_url(template: str = LISTING_URL_TEMPLATE):
    """The URL of a listing page from its columns ``tag`` and ``page_start``."""
    return links.fill_template(template, tag=links.percent_encode(F.col("tag")), start=F.col("page_start"))


# Movie pages and comment pages -------------------------------------------------------

#: The opening tag of the section of a movie page that holds its comments.
SECTION_OPEN = r'<([A-Za-z][A-Za-z0-9]*)\s(?:[^<>]*\s)?id="comments-section"'


def comment_counts(pages: DataFrame) -> DataFrame:
    """Total comment count per movie page, from the ``#comments-section`` heading link.

    The first run of digits in the text of the first ``<a>`` inside the section's
    ``<h2>``; null when the section, heading or digits are missing.  Headings behind the section's
    own end tag don't count.
    """

    def section(html):
        opening = F.regexp_extract(html, SECTION_OPEN, 0)
        rest = lambda tag: F.when(tag != "", F.substr(html, F.instr(html, tag)))
        return markup.once(opening, lambda tag: markup.top_element(rest(tag), F.regexp_extract(tag, SECTION_OPEN, 1), same_name_only=True))

    heading = F.regexp_extract(markup.once(markup.without_comments(F.col("html")), section), r"(?s)<h2\b[^>]*>(.*?)</h2>", 1)
    count = markup.once(markup.once(heading, markup.first_link_text), markup.first_digit_run)
    return pages.where(F.col("kind") == "subject").select("page_id", "m_id", "fetched_at", count.alias("comment_count"))


COMMENTS_URL_TEMPLATE = (
    "https://movies.example.test/subject/{m_id}/comments?start={start}&limit=20&sort=new_score"
)


def plan_comment_urls(counts: DataFrame, page_size: int = 20,
                      template: str = COMMENTS_URL_TEMPLATE) -> DataFrame:
    """Per movie, one URL for each offset 0, page_size, ... strictly below its latest count.

    The latest count per movie is a ``max(struct(fetched_at, page_id, count))``
    aggregate; a count of 0 or null gives no rows.
    """
    latest = counts.groupBy("m_id").agg(
        F.max(F.struct("fetched_at", "page_id", "comment_count")).alias("latest")
    ).select("m_id", F.col("latest.comment_count").alias("n"))
    offsets = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(page_size)))
    planned = latest.where(F.col("n") > 0).select("m_id", offsets.alias("start"))
    url = links.fill_template(template, m_id=F.col("m_id"), start=F.col("start"))
    return planned.select("m_id", F.col("start").cast("int"), url.alias("url"))


def elements_of_class(html, tag: str, css: str):
    """What follows each ``tag`` element's opening tag whose class is ``css``, up to the next of them; the tag comes first, bare."""
    parts = F.split(markup.without_comments(html), rf'<{tag}\s(?:[^>]*\s)?class="{css}"[^>]*>')
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.concat(F.lit(f"<{tag}>"), part))


def comment_ratings(pages: DataFrame, keep=()) -> DataFrame:
    """One row per ``<span class="comment-info">`` of each comments page.

    Inside that span, whatever it nests, the first link gives the nickname and
    the profile name, the first element classed ``rating`` the stars.  ``keep`` names
    more columns of ``pages``, or ``profile`` for the first link's address.
    """

    def read(info):
        href = markup.first_link_href(info)
        return F.struct(
            markup.first_link_text(info).alias("nickname"),
            markup.path_segment_from_end(href, 2).alias("username"),
            markup.once(markup.first_class_with_token(info, "rating"), markup.star_rating).alias("rating"),
            href.alias("profile"),
        )

    infos = elements_of_class(F.col("html"), "span", "comment-info")
    comments = F.transform(infos, lambda part: markup.once(markup.top_element(part, "span", same_name_only=True), read))
    exploded = pages.where(F.col("kind") == "comments").select("page_id", "m_id", *(c for c in keep if c != "profile"), F.posexplode(comments).alias("pos", "c"))
    return exploded.select(
        "page_id", F.col("pos").cast("int").alias("pos"), "m_id", "c.nickname", "c.username", "c.rating", *("c.profile" if c == "profile" else c for c in keep)
    )


def comment_ratings_by_position(pages: DataFrame) -> DataFrame:
    """One row per ``<div class="comment">``, read by element position inside its ``<h3>``.

    The second ``<span>`` child of the h3 holds the comment: the href of its first
    link gives ``user``; the class of its second ``<span>`` child gives the stars.
    When the star span is missing, that second child is the time span and the
    rating is null.  Other elements may stand between the children, and children may nest others.
    """

    def read(info):
        inside = F.regexp_extract(info, r"(?s)^<[^>]*>(.*)", 1)
        stars = markup.once(markup.top_element(inside, "span", 2), lambda span: markup.attr_value(markup.first_tag_attrs(span, "span"), "class"))
        return F.struct(
            markup.path_segment_from_end(markup.first_link_href(info), 2).alias("user"), markup.once(stars, markup.star_rating).alias("rating")
        )

    headings = F.transform(elements_of_class(F.col("html"), "div", "comment"), lambda part: F.regexp_extract(part, r"(?s)<h3\b[^>]*>(.*?)</h3>", 1))
    comments = F.transform(headings, lambda h3: markup.once(markup.top_element(h3, "span", 2), read))
    exploded = pages.where(F.col("kind") == "comments").select("page_id", "m_id", F.posexplode(comments).alias("pos", "c"))
    return exploded.select("page_id", F.col("pos").cast("int").alias("pos"), "m_id", "c.user", "c.rating")


# Scraped-ratings CSV -------------------------------------------------------------------

# Header line of the scraped-ratings CSV (nickname, username, movie id, stars),
# written before every page batch.
SCRAPED_CSV_HEADER = "用户昵称,用户名,电影ID,评价星级"


def scraped_csv_lines(ratings: DataFrame) -> DataFrame:
    """Text lines of the scraped-ratings CSV: per page a header, then its rows in order.

    Fields holding a comma or a quote are quoted, with quotes doubled.
    Returns ``page_id, ord, line``; ``ord`` is -1 for the header.
    """
    row_line = F.to_csv(
        F.struct(
            F.col("nickname"), F.col("username"), F.col("m_id").cast("string"), F.col("rating").cast("string")
        ),
        {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    )
    rows = ratings.select("page_id", F.col("pos").alias("ord"), row_line.alias("line"))
    headers = ratings.select("page_id").distinct().select(
        "page_id", F.lit(-1).alias("ord"), F.lit(SCRAPED_CSV_HEADER).alias("line")
    )
    return headers.unionByName(rows)


def parse_scraped_csv(lines: DataFrame, quoted: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse scraped-ratings lines; returns ``(rows, rejects)``.

    Scraped files are unquoted; with ``quoted``, fields may be in double quotes, as
    ``scraped_csv_lines`` writes them.

    Lines equal to the header are dropped.  Every other line is split on every
    comma; lines with other than four fields, or whose third field is not an
    integer as written, are rejects (``line_id, reason``).
    """
    body = lines.where(F.col("line") != SCRAPED_CSV_HEADER)
    fields = F.split(F.col("line"), ",", -1)
    if quoted:
        options = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        record = F.from_csv("line", "a string, b string, c string, d string, more string", options)
        four = F.array(*(F.coalesce(record[c], F.lit("")) for c in "abcd"))
        fields = F.when(record["more"].isNull() & record["c"].isNotNull(), four)
    m_id = markup.whole_integer(F.get(fields, 2), "bigint")
    staged = body.select("line_id", "file_name", fields.alias("f"), F.size(fields).alias("n"), m_id.alias("m_id"))
    reason = F.when(F.col("n") != 4, "field_count").when(F.col("m_id").isNull(), "bad_movie_id")
    checked = staged.withColumn("reason", reason)
    rows = checked.where(F.col("reason").isNull()).select(
        "line_id",
        "file_name",
        F.get("f", 0).alias("nickname"),
        F.get("f", 1).alias("username"),
        "m_id",
        markup.whole_integer(F.get("f", 3), "int").alias("rating"),
    )
    rejects = checked.where(F.col("reason").isNotNull()).select("line_id", "reason")
    return rows, rejects
