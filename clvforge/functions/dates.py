"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?\z"
_ISO_DATE_PREFIX = r"^(\d{4})-(\d{2})-(\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd`` with an optional `` HH:mm:ss`` or ``THH:mm:ss`` as a UTC timestamp.

    Surrounding spaces are ignored. Anything else -- words, ``dd/MM/yyyy``, impossible
    days such as 2022-02-30 -- gives NULL instead of failing the job. The wall time is
    read in UTC, so the session time zone does not change the instant. One regular
    expression checks the layout; the fields are then cut at fixed positions.
    """
    s = F.trim(_col(c))

    def field(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).cast("int")

    timed = F.length(s) == F.lit(19)
    hour = F.when(timed, field(12, 2)).otherwise(F.lit(0))
    minute = F.when(timed, field(15, 2)).otherwise(F.lit(0))
    second = F.when(timed, field(18, 2)).otherwise(F.lit(0))
    ts = F.try_make_timestamp(field(1, 4), field(6, 2), field(9, 2), hour, minute, second, F.lit("UTC"))
    # make_timestamp rolls a 60th second into the next minute; an ISO time may not.
    return F.when(s.rlike(_ISO_TIMESTAMP) & (second < F.lit(60)), ts)


def signup_cohort(c: Column | str) -> Column:
    """'yyyy-MM' of a parsable signup date text, NULL otherwise.

    The parsed instant is UTC wall time, so its month is the text's own year and month;
    taking it from the text keeps the label independent of the session time zone.
    """
    s = F.trim(_col(c))
    return F.when(parse_iso_timestamp(s).isNotNull(), F.substring(s, 1, 7))


def iso_date_prefix(c: Column | str) -> Column:
    """The calendar date at the start of a text that begins with a valid ``yyyy-MM-dd``.

    Whatever follows the date is ignored; text that does not begin with a real calendar
    day gives NULL.
    """
    s = _col(c)

    def field(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).cast("int")

    ts = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(s.rlike(_ISO_DATE_PREFIX), ts.cast("date"))


def iso_month(c: Column | str) -> Column:
    """'yyyy-MM' of a text that begins with a valid ISO date, NULL otherwise."""
    return F.when(iso_date_prefix(c).isNotNull(), F.substring(_col(c), 1, 7))


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int"))
