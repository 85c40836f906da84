"""Time windows over the `timestamp` column.

A window is given by two bounds, both inclusive. Bounds may be datetimes or text in the
dashboard form 'YYYY-MM-DDTHH:mm', read as UTC. Text in any other form disables the
filter (a warning is logged), which is how the dashboard behaves when its fields hold
something unexpected.
"""

from __future__ import annotations

import logging
import re
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

DASHBOARD_FORM = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$")

Bound = datetime | date | str | None


class BadBound(ValueError):
    pass


def parse_bound(value: Bound, strict: bool = True) -> datetime | None:
    """Bound as an aware UTC datetime; None for no bound; BadBound for unreadable text.

    Strict text must have the dashboard form 'YYYY-MM-DDTHH:mm'; otherwise any ISO 8601
    date or date-time is read too (no offset means UTC).
    """
    if value is None:
        return None
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime.combine(value, time(0), tzinfo=timezone.utc)
    text = str(value).strip()
    if not DASHBOARD_FORM.match(text):
        if strict:
            raise BadBound(text)
        try:
            parsed = datetime.fromisoformat(text)
        except ValueError as exc:
            raise BadBound(text) from exc
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M").replace(tzinfo=timezone.utc)
    except ValueError as exc:
        raise BadBound(text) from exc


def window_bounds(start: Bound, end: Bound, strict: bool = True) -> tuple[datetime | None, datetime | None]:
    """Both bounds parsed; (None, None) when either text bound is malformed."""
    try:
        return parse_bound(start, strict), parse_bound(end, strict)
    except BadBound as exc:
        log.warning("time window bound %r cannot be read; no filter", str(exc))
        return None, None


def time_window(
    df: DataFrame, start: Bound = None, end: Bound = None, column: str = "timestamp", strict: bool = True
) -> DataFrame:
    """Rows with start <= column <= end; a missing bound leaves that side open.

    `strict` takes text bounds only in the dashboard form; without it ISO forms are read
    as well, as the alert views accept them.

    When the table has a `date` partition column the same bounds are added on it, so a
    table written partitioned by date only lists the partitions in the window.
    """
    lo, hi = window_bounds(start, end, strict)
    cond = None
    ts = F.col(column)
    if lo is not None:
        cond = ts >= F.lit(lo)
    if hi is not None:
        upper = ts <= F.lit(hi)
        cond = upper if cond is None else cond & upper
    if cond is None:
        return df
    if "date" in df.columns and column == "timestamp":
        if lo is not None:
            cond = cond & (F.col("date") >= F.lit(lo.astimezone(timezone.utc).date()))
        if hi is not None:
            cond = cond & (F.col("date") <= F.lit(hi.astimezone(timezone.utc).date()))
    return df.where(cond)
