"""Drops boilerplate lines: those that a large share of one site's pages hold.

A line's frequency is relative to its site: the number of the site's pages that hold it,
divided by the number of the site's pages. Only hashes of lines are exchanged between
executors; texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import join_checked, packed, stored

#: White space that surrounds a line; a line of nothing else is blank.
BLANK = " \t\r\f\v"
#: Boilerplate stands on a larger share of a site's pages. In measured sites, repeated lines stood
#: on 8.7% of the pages or more, and ordinary short sentences on 4.6% or less.
MAX_RATIO = 0.06


def line_hashes(text: Column) -> Column:
    """A hash for each ``\\n``-separated line without surrounding white space; blank: null."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(
        F.trim(line, F.lit(BLANK)) != "", F.xxhash64(F.trim(line, F.lit(BLANK)))))


def boilerplate_lines(docs: DataFrame, host: str = "host", text: str = "text",
                      max_ratio: float = MAX_RATIO, min_pages: int = 5) -> DataFrame:
    """Hashes of each host's boilerplate lines: ``host``, ``lines`` array of long.

    A host has at most (lines of its average page) / ``max_ratio`` of them, whatever its size.
    """
    pages = (docs.where(F.col(host).isNotNull() & F.col(text).isNotNull())
             .select(F.col(host).alias("host"), F.xxhash64(text).alias("page"),
                     F.array_distinct(F.array_compact(line_hashes(F.col(text)))).alias("lines"))
             .groupBy("host", "page").agg(F.first("lines").alias("lines")))
    counts = (pages.select("host", F.explode(F.concat("lines", F.array(F.lit(None).cast("long"))))
                           .alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("pages")))
    counts = stored(counts.where(F.col("line").isNull() | (F.col("pages") >= min_pages)),
                    "line-counts")
    totals = (counts.where(F.col("line").isNull())
              .select("host", F.col("pages").alias("host_pages")))
    return (join_checked(counts.where(F.col("line").isNotNull()), totals, "host", "inner")
            .where(F.col("pages") > max_ratio * F.col("host_pages"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, host: str = "host", text: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``; all rows and columns stay.

    A line is boilerplate when more than ``max_ratio`` of its host's pages, and at least
    ``min_pages`` of them, hold it. Exact copies of a page count as one page, so that an
    article is not taken for boilerplate because it was crawled many times; a line that a page
    repeats counts once for the page, and all its repeats go. Lines are compared without
    surrounding white space; blank lines always stay. Rows with a null host have no site to be
    compared with and keep their text, a null text stays null, and a page whose every line is
    boilerplate ends with an empty text.
    """
    found = stored(boilerplate_lines(docs, host, text, max_ratio, min_pages), "boilerplate")
    found = found.select(F.col("host").alias("site"), F.col("lines").alias("cut"))
    joined = join_checked(packed(docs, site=docs[host]), found, "site", limit=10_000)
    lines, hashes = F.split(F.col(f"row.{text}"), "\n"), line_hashes(F.col(f"row.{text}"))
    kept = F.transform(
        F.filter(F.arrays_zip(lines.alias("line"), hashes.alias("hash")),
                 lambda x: x["hash"].isNull() | ~F.array_contains(F.col("cut"), x["hash"])),
        lambda x: x["line"])
    cleaned = F.when(F.arrays_overlap(hashes, "cut"), F.array_join(kept, "\n")).otherwise(
        F.col(f"row.{text}"))
    return joined.select(*[cleaned.alias(c) if c == text else F.col(f"row.`{c}`")
                           for c in docs.columns])
