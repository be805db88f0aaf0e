"""Time conversions.  All of them are independent of the session time zone: epochs are
seconds since 1970-01-01 UTC, days are counted from the epoch, and local time is
derived through the device's own zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Period labels: four-digit year, month and day of one or two digits.
LABEL_PATTERNS = {
    1: r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$",
    2: r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$",
    3: r"^([0-9]{4})-([0-9]{1,2})$",
    4: r"^([0-9]{4})$",
}
LABEL_PARSE_FORMATS = {1: "yyyy-M-d", 2: "yyyy-M-d", 3: "yyyy-M", 4: "yyyy"}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch) -> Column:
    """The instant of an epoch in seconds."""
    return F.timestamp_seconds(_c(epoch))


def timestamp_to_epoch(ts) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.unix_seconds(_c(ts))


def epoch_day(epoch) -> Column:
    """Days since 1970-01-01 of an epoch, in UTC."""
    return F.floor(_c(epoch) / SECONDS_PER_DAY).cast("int")


def utc_date(epoch) -> Column:
    """The UTC calendar date of an epoch in seconds."""
    return F.date_from_unix_date(epoch_day(epoch))


def timestamp_utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return utc_date(timestamp_to_epoch(ts))


def date_to_epoch(d) -> Column:
    """Epoch of midnight UTC starting a date."""
    return F.unix_date(_c(d)).cast("long") * SECONDS_PER_DAY


def readable_time(epoch) -> Column:
    """An epoch as UTC text ``yyyy-MM-dd HH:mm:ss``."""
    e = _c(epoch)
    sod = F.pmod(e, F.lit(SECONDS_PER_DAY))
    return F.when(
        e.isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d",
            utc_date(e).cast("string"),
            (sod / 3600).cast("int"),
            (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
            F.pmod(sod, F.lit(60)).cast("int"),
        ),
    )


def local_epoch(epoch, zone, default_zone: str = "UTC") -> Column:
    """Local wall-clock time of an epoch in an IANA zone, encoded as epoch seconds.

    Uses the zone's rules at that instant; a null zone means ``default_zone``.
    """
    z = F.coalesce(_c(zone), F.lit(default_zone))
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(_c(epoch)), z))


def local_date(epoch, zone) -> Column:
    return utc_date(local_epoch(epoch, zone))


def local_hour(epoch, zone) -> Column:
    return (F.pmod(local_epoch(epoch, zone), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def label_to_date(granularity, label) -> Column:
    """First day of the period a label names, or null.

    Granularities 1 and 2 read ``yyyy-M-d``, 3 ``yyyy-M`` (day 1) and 4 ``yyyy``
    (1 January); anything else, an impossible date or another granularity is null.
    """
    g, lab = _c(granularity), _c(label)
    expr = None
    for level in (1, 2, 3, 4):
        parsed = F.when(
            lab.rlike(LABEL_PATTERNS[level]),
            F.try_to_date(lab, LABEL_PARSE_FORMATS[level]),
        )
        expr = (F.when(g == level, parsed)) if expr is None else expr.when(g == level, parsed)
    return expr


def period_to_epoch(granularity, label) -> Column:
    """Epoch of the first UTC instant of the period a label names, or null."""
    return date_to_epoch(label_to_date(granularity, label))


def format_label(granularity, d) -> Column:
    """A date as a padded request label for a granularity."""
    g, d = _c(granularity), _c(d)
    return (
        F.when(g.isin(1, 2), F.date_format(d, "yyyy-MM-dd"))
        .when(g == 3, F.date_format(d, "yyyy-MM"))
        .when(g == 4, F.date_format(d, "yyyy"))
    )


def period_start(granularity, d) -> Column:
    """The first day of the period of a granularity containing date ``d``."""
    g, d = _c(granularity), _c(d)
    return (
        F.when(g.isin(1, 2), d)
        .when(g == 3, F.trunc(d, "month"))
        .when(g == 4, F.trunc(d, "year"))
    )

