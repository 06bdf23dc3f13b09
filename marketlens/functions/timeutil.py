"""Time filters, bucket labels and ordering keys."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named look-back periods of the history queries, in seconds; unknown names
# fall back to 24h.
PERIODS = {
    "live": 10,
    "1min": 60,
    "5min": 300,
    "15min": 900,
    "30min": 1800,
    "1h": 3600,
    "24h": 86400,
    "7d": 7 * 86400,
    "30d": 30 * 86400,
}
DEFAULT_PERIOD = "24h"

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 7 * 86400}


def utc(value: str | datetime) -> datetime:
    """Parse ``YYYY-MM-DD[ HH:MM[:SS]]`` (or take a datetime) as a UTC instant."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = value.strip().replace("T", " ").rstrip("Z")
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def duration_seconds(text: str | int | float | timedelta) -> float:
    """Seconds in a duration such as ``'3 minutes'``, ``'1 hour'`` or ``90``."""
    if isinstance(text, timedelta):
        return text.total_seconds()
    if isinstance(text, (int, float)):
        return float(text)
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    return float(amount) * _UNITS[unit]


def period_seconds(period: str | None) -> int:
    return PERIODS.get(period or DEFAULT_PERIOD, PERIODS[DEFAULT_PERIOD])


def ts_lit(value: str | datetime) -> Column:
    """A UTC instant as a TIMESTAMP literal (folded into scan filters)."""
    return F.lit(utc(value)).cast("timestamp")


def time_range(df, period: str | None = None, start=None, end=None, *,
               now, col: str = "timestamp"):
    """Rows of a history query's time range.

    With ``start`` and/or ``end`` the bounds are inclusive and open-ended on
    the missing side. Otherwise ``timestamp >= now - period`` with no upper
    bound. The bounds are literals, so they reach the Parquet scan.
    """
    ts = F.col(col)
    if start is not None or end is not None:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (ts >= ts_lit(start))
        if end is not None:
            cond = cond & (ts <= ts_lit(end))
        return df.where(cond)
    lower = utc(now) - timedelta(seconds=period_seconds(period))
    return df.where(ts >= ts_lit(lower))


def bucket_start(ts: str | Column, width: str | float) -> Column:
    """Start of the epoch-aligned bucket of the given width holding ``ts``.

    Computed on epoch microseconds, so hours and days are UTC ones whatever
    the session's time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = int(round(duration_seconds(width) * 1_000_000))
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)).cast("long") * F.lit(micros))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_key(ts: str | Column) -> Column:
    """Hours since the epoch (UTC), a compact partition key for hourly buckets."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")


def utc_iso(ts: str | Column) -> Column:
    """ISO 8601 UTC text with microseconds and ``Z``, whatever the session's time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.pmod(F.unix_micros(ts), F.lit(86_400_000_000))
    parts = [F.floor(micros / size) % limit for size, limit in ((3_600_000_000, 24), (60_000_000, 60), (1_000_000, 60), (1, 1_000_000))]
    return F.when(ts.isNotNull(), F.format_string("%sT%02d:%02d:%02d.%06dZ", utc_date(ts).cast("string"), *parts))


def order_key(ts: str | Column, seq: str | Column) -> Column:
    """One sortable number for the order (timestamp, seq).

    A DECIMAL(38, 0) keeps both parts exactly and, unlike a struct, keeps
    ``min_by``/``max_by`` on the hash-aggregate path.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    seq = F.col(seq) if isinstance(seq, str) else seq
    dec = "decimal(38,0)"
    shifted_seq = seq.cast(dec) + F.lit("9223372036854775808").cast(dec)
    return F.unix_micros(ts).cast(dec) * F.lit("100000000000000000000").cast(dec) + shifted_seq
