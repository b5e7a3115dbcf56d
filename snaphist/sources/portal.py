"""Parse fetched copies of the publisher's download page from a DataFrame with `page_id` and `html`.

Each page's links are stored in an array column, so none of these operators requires a shuffle.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    lit,
    posexplode,
    regexp_extract,
    right,
    rlike,
    sequence,
    size,
    struct,
    transform,
    when,
)

from snaphist.functions.columns import prevent_pushdown
from snaphist.functions.dates import utc_date
from snaphist.functions.html_text import anchor_targets
from snaphist.functions.periods import period_of

CHOSEN = "chosen"
NO_LINK = "none"
AMBIGUOUS = "error"

# The publisher's first half-year archive ends with May.
FIRST_HALF_ENDS = 5

# Length of the URL suffix that the legacy rule uses to compare a year's archives, e.g. "semestre-2.zip".
_SUFFIX_LENGTH = 14


def extract_links(pages_df: DataFrame, stem: str) -> DataFrame:
    """Extract archive links, which contain `stem`, a year and later `.zip`. Duplicates are preserved."""
    links_df = _with_links(pages_df, stem).select(
        "page_id", posexplode("links").alias("position", "link")
    )
    return links_df.selectExpr(
        "page_id", "position + 1 AS link_no", "link.href", "link.archive_year"
    )


def select_archive(
    pages_df: DataFrame,
    stem: str,
    periods: Column,
    first_half_end_month: int = FIRST_HALF_ENDS,
) -> DataFrame:
    """For each page and each period in the `periods` array, select the archive expected to contain it.

    If the year has one link, it is used for every month. If it has two, the first that matches the period's
    half-year is used. If neither matches, or there are more than two, the status is AMBIGUOUS.
    """
    period, hrefs = col("period"), col("hrefs")
    page_periods_df = _with_links(pages_df, stem).select(
        "page_id", "links", explode(periods).alias("period")
    )
    half_year_pattern = when(
        period % 100 <= first_half_end_month, "(?s)semestre.1"
    ).otherwise("(?s)semestre.2")
    tiebreaker = get(F.filter(hrefs, lambda href: rlike(href, half_year_pattern)), 0)
    return _choose_link(page_periods_df, "period", floor(period / 100), tiebreaker)


def select_latest_archive(pages_df: DataFrame, stem: str) -> DataFrame:
    """Select the latest archive per page and year. Given two links, use the one whose suffix sorts last."""
    years = explode(array_distinct("links.archive_year")).alias("archive_year")
    first = get("hrefs", 0)
    second = get("hrefs", 1)
    suffix_length = lit(_SUFFIX_LENGTH)
    tiebreaker = when(
        right(first, suffix_length) > right(second, suffix_length), first
    ).otherwise(second)
    page_years_df = _with_links(pages_df, stem).select("page_id", "links", years)
    return _choose_link(page_years_df, "archive_year", col("archive_year"), tiebreaker)


def months_up_to_fetch(n_months: int) -> Column:
    """Return an array of the last `n_months` periods, ending with the UTC month of `fetched_at`."""
    day = utc_date(col("fetched_at"))
    return transform(
        sequence(lit(1 - n_months), lit(0)),
        lambda offset: period_of(add_months(day, offset)),
    )


def get_latest_page(pages_df: DataFrame) -> DataFrame:
    """Return the most recently fetched page, if any. Finding it doesn't read the other pages' HTML."""
    latest = (
        pages_df.select("fetched_at", "page_id")
        .orderBy(desc("fetched_at"), desc("page_id"))
        .first()
    )
    return pages_df.filter(col("page_id") == latest.page_id) if latest else pages_df


def _with_links(pages_df: DataFrame, stem: str) -> DataFrame:
    pattern = rf"(?s){re.escape(stem)}([0-9]{{4}}).*\.zip"
    links = transform(
        F.filter(anchor_targets(col("html")), lambda href: href.rlike(pattern)),
        lambda href: struct(
            href.alias("href"),
            regexp_extract(href, pattern, 1).cast("int").alias("archive_year"),
        ),
    )
    return pages_df.withColumn(
        "links", prevent_pushdown(coalesce(links, array()))
    ).drop("html")


def _choose_link(
    df: DataFrame, key: str, year: Column, tiebreaker: Column
) -> DataFrame:
    """Select one of the year's `hrefs`, using `tiebreaker` when there are exactly two."""
    hrefs = F.filter("links", lambda link: link.archive_year == year).href
    n_links, href = col("n_links"), col("href")
    choice = when(n_links == 1, get("hrefs", 0)).when(n_links == 2, tiebreaker)
    status = (
        when(n_links == 0, NO_LINK).when(href.isNull(), AMBIGUOUS).otherwise(CHOSEN)
    )
    selected_df = (
        df.withColumn("hrefs", hrefs)
        .withColumn("n_links", size("hrefs"))
        .withColumn("href", choice)
    )
    return selected_df.select("page_id", key, "n_links", status.alias("status"), "href")
