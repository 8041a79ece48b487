"""Drop lines that a site repeats on many of its pages.

Menus, notices and other boilerplate recur across a site, so a line is judged by
the share of its host's pages that contain it, not by how often it occurs at all.
Copies and near copies of one page count as one page: a page that was merely
collected many times, with a new date or counter each time, keeps its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.ngram_join import join_near_copies
from roadpulse.llm.staging import stage

# Elements whose content is not text, elements that end a line, and the
# character references that prose commonly holds.
HIDDEN = r"(?is)<(?:!--.*?-->|(script|style|noscript|template)\b.*?</\1\s*>)"
LINE_BREAKING = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|"
    r"h[1-6]|head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|tbody|td|tfoot|th|thead|title|tr|ul)"
    r"(?:\s[^>]*)?/?>"
)
TAG = r"<[A-Za-z/!?][^>]*>"
REFERENCES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user and port; NULL if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)", 1)
    return F.when(host != "", host)


def html_text(html: Column) -> Column:
    """Text of an HTML page, one line per block element, blank lines left out."""
    text = F.regexp_replace(html, rf"{HIDDEN}|[\r\n\t]", " ")
    text = F.regexp_replace(text, LINE_BREAKING, "\n")
    text = F.regexp_replace(text, TAG, "")
    for reference, character in REFERENCES:
        text = F.replace(text, F.lit(reference), F.lit(character))
    return F.btrim(F.regexp_replace(text, r" *\n[ \n]*", "\n"), F.lit(" \n"))


def _too_common(counts: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """Lines of each host that are on too many of its pages, in one array per host.

    At most (lines per page / ``max_share``) lines of a host can be.
    """
    totals = counts.where(F.col("line").isNull()).select(F.col("host").alias("of"), F.col("n_pages").alias("total"))
    return (
        counts.where(F.col("line").isNotNull() & (F.col("n_pages") >= min_pages))
        .join(totals, F.col("host").eqNullSafe(F.col("of")))
        .where(F.col("n_pages") > F.lit(max_share) * F.col("total"))
        .groupBy("host").agg(F.collect_list("line").alias("repeated"))
    )


def _merged_pages(distinct_pages: DataFrame, texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """How many pages too many were counted for each host and line, as near copies are one page.

    Near copies share most of their text.  If they are numerous enough to matter, that text
    looks repeated; so only pages that consist of such lines by half or more are compared.
    """
    of_host = repeated.select(F.col("host").alias("of"), "repeated")

    def length(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda total, x: total + x["size"])

    suspects = stage(
        distinct_pages.join(of_host, F.col("host").eqNullSafe(F.col("of")))
        .where(2 * length(F.filter("lines", lambda x: F.array_contains("repeated", x["line"]))) >= length(F.col("lines")))
        .select("page").distinct(),
        "line-suspects",
    )
    near = join_near_copies(texts.join(suspects, "page", "left_semi"), "page", "text").where(F.col("n_links") > 0)
    grouped = distinct_pages.join(near.select("page", "class_id").distinct(), "page")
    return (
        grouped.select("host", "class_id", F.explode(_with_total("lines")).alias("line"))
        .groupBy("host", "line", "class_id").agg((F.count(F.lit(1)) - 1).alias("n"))
        .groupBy("host", "line").agg(F.sum("n").alias("n"))
    )


def _with_total(lines: str) -> Column:
    """Hashes of the lines, and a NULL that counts the page itself."""
    return F.concat(F.array(F.lit(None).cast("long")), F.transform(lines, lambda x: x["line"]))


def drop_repeated_lines(
    pages: DataFrame, host: str = "host", text: str = "text", max_share: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """Remove from ``text`` the lines on more than ``max_share`` of the host's pages.

    A line must also be on ``min_pages`` pages, so that small sites keep their
    text.  Lines are compared without outer white space; lines without a visible
    character always stay.  Pages without a host form one group.  Pages that near
    copies connect count once, in the line's pages and in the host's.  A NULL text
    stays NULL; a page of boilerplate only gets an empty text.  Texts of any length are
    judged whole.  Adds ``n_lines`` and ``n_dropped`` (columns of these names are
    replaced); no row is dropped, and an empty table gives an empty result.
    """
    own = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), F.trim)
    own = F.filter(F.transform(own, lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("size"))), lambda x: x["size"] > 0)
    lines = F.array_distinct(own)
    # One row per distinct page of a host: partial aggregation folds copies before the shuffle.
    distinct_pages = stage(
        pages.select(F.col(host).alias("host"), F.xxhash64(text).alias("page"), lines.alias("lines"))
        .groupBy("host", "page").agg(F.first("lines").alias("lines")),
        "line-pages",
    )
    counts = stage(
        distinct_pages.select("host", F.explode(_with_total("lines")).alias("line"))
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n_pages"))
        .where(F.col("line").isNull() | (F.col("n_pages") >= min_pages)),
        "line-counts",
    )
    texts = pages.select(F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    merged = _merged_pages(distinct_pages, texts, _too_common(counts, max_share, min_pages))
    counts = (
        counts.unionByName(merged.select("host", "line", (-F.col("n")).alias("n_pages")))
        .groupBy("host", "line").agg(F.sum("n_pages").alias("n_pages"))
    )
    boilerplate = stage(_too_common(counts, max_share, min_pages), "line-boilerplate")
    added = ("n_lines", "n_dropped")
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("_row"), F.col(host).alias("_of"), F.col(text).alias("_text")
    ).join(boilerplate, F.col("_of").eqNullSafe(F.col("host")), "left")
    rows = rows.withColumn("_given", F.split("_text", "\n"))
    # The page's own repeated lines are few, however many its host has.
    keys = F.transform("_given", lambda x: F.xxhash64(F.trim(x)))
    rows = rows.withColumn("_gone", F.array_intersect(keys, "repeated"))
    left = F.when(F.size("_gone") > 0, F.filter("_given", lambda x: ~F.array_contains("_gone", F.xxhash64(F.trim(x)))))
    rows = rows.withColumn("_left", left)
    n_lines = F.coalesce(F.size("_given"), F.lit(0))
    return rows.select(
        *[
            (F.coalesce(F.array_join("_left", "\n"), "_text") if c == text else F.col(f"_row.`{c}`")).alias(c)
            for c in pages.columns if c not in added
        ],
        n_lines.alias("n_lines"),
        F.when(F.col("_left").isNull(), 0).otherwise(n_lines - F.size("_left")).alias("n_dropped"),
    )
