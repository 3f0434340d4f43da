"""Campaign selection before any content is touched.

Filtering the (small) campaign table first means only selected campaigns'
HTML bodies reach the link extractor, which is the expensive step.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DAYS = 365


def as_timestamp(value) -> Column:
    """A naive timestamp literal (or pass a Column through)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def listing_time(pages: DataFrame) -> Column:
    """When the listing was taken (its first page fetch), as a scalar subquery.

    This is the natural "now" of a look-back: the listing asked for campaigns
    sent in the last N days at that moment.
    """
    return pages.select(F.min("fetched_at")).scalar()


def filter_recent(campaigns: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Keep campaigns sent strictly after ``as_of`` minus ``days`` whole days.

    There is no upper bound (sends after ``as_of`` are kept); a NULL send time
    is dropped.
    """
    since = as_timestamp(as_of) - F.make_dt_interval(F.lit(int(days)))
    return campaigns.where(F.col("send_time") > since)


def title_contains(title_filter: str | None) -> Column:
    """Case-sensitive literal substring test on the title; NULL counts as ''."""
    return F.coalesce(F.col("title"), F.lit("")).contains(F.lit(title_filter or ""))


def filter_campaigns(campaigns: DataFrame, title_filter: str | None = "",
                     predicate: Column | None = None) -> DataFrame:
    """Keep campaigns whose title contains ``title_filter`` and that pass ``predicate``.

    ``predicate`` is any boolean Column over the campaign record
    (campaign_id, title, send_time), the hook for caller-defined selection.
    """
    out = campaigns if not title_filter else campaigns.where(title_contains(title_filter))
    if predicate is not None:
        out = out.where(predicate)
    return out
