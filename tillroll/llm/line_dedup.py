"""Boilerplate lines: lines that stand on too large a share of their site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.common import stored

RATIO = 0.05
MIN_PAGES = 5
LINES, RARE, FREQUENT, SITE = "__lines", "__rare", "__frequent", "__site"


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _site(host: str) -> Column:
    """A site key in which a null host is a site of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit(""))


def _free_name(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the documents has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def boilerplate_lines(docs: DataFrame, host: str = "source", ratio: float = RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, lines): hashes of the lines that more than ``ratio`` of a site's different pages contain.

    Pages with the same set of lines are copies and count as one, so that an
    article does not become boilerplate by being copied.  Lines on fewer than
    ``min_pages`` pages stay, since a share of a tiny site says nothing.  A site
    has at most (mean lines of a page / ratio) such lines.
    """
    pages = docs.select(_site(host).alias(SITE), F.array_sort(F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda line: F.trim(line) != ""), _key))).alias(LINES)).distinct()
    totals = pages.groupBy(SITE).agg(F.count("*").alias("total"))
    return (pages.select(SITE, F.explode(LINES).alias("key")).groupBy(SITE, "key").agg(F.count("*").alias("pages"))
            .filter(F.col("pages") >= min_pages)
            .join(totals, SITE).filter(F.col("pages") > F.lit(ratio) * F.col("total"))
            .groupBy(SITE).agg(F.collect_list("key").alias(FREQUENT)))


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = RATIO,
                     min_pages: int = MIN_PAGES, report: bool = False) -> DataFrame:
    """The documents with their site's boilerplate lines taken out of ``text``.

    Rows and all other columns stay.  Blank lines stay, and so do null and empty
    texts.  Copies of a page keep its content, for a near-duplicate stage to
    judge.  With ``report`` the columns ``n_lines`` and ``n_dropped`` (lines
    before, and lines taken out) are added.
    """
    site, common, lines, left = (_free_name(docs, name) for name in (SITE, FREQUENT, LINES, RARE))
    # Stored, the table has a known size: Spark broadcasts it only below its own threshold.
    frequent = stored(boilerplate_lines(docs, host, ratio, min_pages), "boilerplate").toDF(site, common)
    rare = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains(common, _key(line)))
    marked = (docs.withColumn(site, _site(host)).join(frequent, site, "left")
              .withColumn(lines, F.split("text", "\n"))
              .withColumn(left, F.when(F.col(common).isNull(), F.col(lines)).otherwise(rare)))
    counts = [F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
              F.coalesce(F.size(lines) - F.size(left), F.lit(0)).alias("n_dropped")] if report else []
    return marked.select(*[F.array_join(left, "\n").alias("text") if c == "text" else F.col(c)
                           for c in docs.columns], *counts)
