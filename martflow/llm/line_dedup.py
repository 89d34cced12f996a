"""Drop boilerplate lines: those on more than a given share of a site's pages, or of all pages.

The second share is for texts whose sites are unknown, where a source mixes
many.  A line on a tenth of one site's pages is on one in 200 pages of a source
that mixes twenty such sites, and counts within single sources would be small
enough to pass any bound in one and miss it in the next.  So this bound holds
for all pages together, and a line goes from every source or from none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.texts import lines

#: Share of all pages above which a line is boilerplate in sources that mix about twenty sites.
MIXED_SITES_RATIO = 0.005
#: Fewer texts than this may share a line because they are edited copies of one another.
MIN_TEXTS = 10


def _key(line: Column) -> Column:
    """Lines are compared without surrounding white space; blank ones have no key."""
    trimmed = F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _page_lines(text: Column) -> Column:
    return F.array_compact(F.array_distinct(F.transform(lines(text), _key)))


def lines_of_all_sites(pages: DataFrame, text_col: str, max_ratio: float) -> DataFrame:
    """One row with ``_everywhere``, the keys of lines on more than ``max_ratio`` of all pages.

    Pages with equal texts count once, so that a text with many copies keeps its lines.
    """
    text = F.col(text_col)
    once = pages.groupBy(F.xxhash64(text).alias("_same")).agg(F.first(_page_lines(text)).alias("_lines"))
    seen = (once.select(F.explode("_lines").alias("_line")).groupBy("_line").agg(F.count("*").alias("_texts"))
            .where(F.col("_texts") >= MIN_TEXTS))
    return (seen.crossJoin(F.broadcast(pages.agg(F.count("*").alias("_all"))))
            .where(F.col("_texts") > max_ratio * F.col("_all")).agg(F.collect_set("_line").alias("_everywhere")))


def boilerplate_lines(pages: DataFrame, site_col: str, text_col: str, max_ratio: float,
                      min_pages: int) -> DataFrame:
    """One row per site with boilerplate: ``_site`` and the keys of its lines in ``_common``.

    A line counts once per page.  Every page holds each of a site's common
    lines with a chance above ``max_ratio``, so a site has at most its mean
    number of lines per page divided by ``max_ratio`` of them.
    """
    seen = (pages.select(F.col(site_col).alias("_site"), F.explode(_page_lines(F.col(text_col))).alias("_line"))
            .groupBy("_site", "_line").agg(F.count("*").alias("_pages"))
            .where(F.col("_pages") >= min_pages))
    sizes = pages.groupBy(F.col(site_col).alias("_of")).agg(F.count("*").alias("_all"))
    return (seen.join(sizes, F.col("_site").eqNullSafe(F.col("_of")))
            .where(F.col("_pages") > max_ratio * F.col("_all"))
            .groupBy("_site").agg(F.collect_set("_line").alias("_common")))


def drop_boilerplate_lines(pages: DataFrame, site_col: str = "source", text_col: str = "text",
                           max_ratio: float = 0.1, min_pages: int = 3,
                           max_overall: float | None = None) -> DataFrame:
    """Return the pages with boilerplate lines cut out of the text, plus ``n_lines`` and ``n_dropped``.

    A line goes if more than ``max_ratio`` of its site's pages, and at least
    ``min_pages``, contain it.  With ``max_overall``, a line on more than that
    share of all pages goes from every site too.  Every other line stays as it was, in order;
    blank lines always stay.  A null site is a site of its own, a null text stays null
    with no lines, and a page all of whose lines go keeps an empty text.  All
    other columns pass through, but for input columns named as the two that are added.
    """
    # Only these three columns meet the helper columns, so input columns may have any name.
    others = [c for c in pages.columns if c != text_col]
    rows = pages.select(F.col(site_col).alias("site"), F.col(text_col).alias("text"), F.struct(*others).alias("page"))
    common = boilerplate_lines(rows, "site", "text", max_ratio, min_pages)
    joined = rows.join(common, F.col("site").eqNullSafe(F.col("_site")), "left")
    gone = F.col("_common")
    if max_overall is not None:
        joined = joined.crossJoin(F.broadcast(lines_of_all_sites(rows, "text", max_overall)))
        gone = F.concat(F.coalesce("_common", F.array().cast("array<bigint>")), "_everywhere")
    every = lines(F.col("text"))
    stays = F.when(F.col("_gone").isNull(), every).otherwise(
        F.filter(every, lambda line: ~F.coalesce(F.array_contains("_gone", _key(line)), F.lit(False))))
    kept = joined.withColumn("_gone", gone).withColumn("_kept", stays)
    text = F.when(F.col("text").isNotNull(), F.array_join("_kept", "\n"))
    return kept.select(*[text.alias(c) if c == text_col else F.col("page")[c].alias(c)
                         for c in pages.columns if c not in ("n_lines", "n_dropped")],
                       F.size(every).cast("bigint").alias("n_lines"),
                       (F.size(every) - F.size("_kept")).cast("bigint").alias("n_dropped"))
