"""Time helpers that give the same answer whatever the session time zone is.

Spark's ``year`` and ``date_format`` read a timestamp in the session zone. The
questions here ask for calendar years in UTC or in a site's own zone, so every
helper first turns the instant into a UTC date-time without a zone (a
``timestamp_ntz``), counted from its microseconds, and from there into the wanted
zone's with ``convert_timezone``, which applies that zone's own rules, daylight
saving included. The session zone is never asked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict ISO-8601 instant as written in page-history dumps: date, time, optional
# fraction of second, and the UTC designator.
ISO_INSTANT_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"


def wall_clock(ts: Column, zone: Column | str = "UTC") -> Column:
    """Local date-time of instant ``ts`` in ``zone``, as a ``timestamp_ntz``."""
    passed = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(ts)
    utc = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + passed
    if isinstance(zone, str):
        if zone == "UTC":
            return utc
        zone = F.lit(zone)
    return F.convert_timezone(F.lit("UTC"), zone, utc)


def _printed_seconds(ts: Column) -> Column:
    """UTC date and time to the second; a date-time without a zone prints as it is."""
    return F.translate(F.substring(wall_clock(ts).cast("string"), 1, 19), " ", "T")


def year_in(ts: Column, zone: Column | str = "UTC") -> Column:
    """Calendar year of instant ``ts`` in ``zone`` (UTC by default)."""
    return F.year(wall_clock(ts, zone))


def day_in(ts: Column, zone: Column | str = "UTC") -> Column:
    """Calendar day of instant ``ts`` in ``zone``."""
    return F.to_date(wall_clock(ts, zone))


def parse_instant(text: Column, what: str = "timestamp") -> Column:
    """Parse a strict ISO-8601 UTC instant; fail the job on anything else.

    Fractions beyond microseconds are truncated.
    """
    parsed = F.when(text.rlike(ISO_INSTANT_RE), text.try_cast("timestamp"))
    return F.coalesce(
        parsed, F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), text, F.lit("'")))
    )


def iso_instant(ts: Column) -> Column:
    """Print an instant as ISO-8601 UTC, the way ``java.time.Instant`` prints it.

    ``yyyy-MM-ddTHH:mm:ss``, then a fraction of 3 or 6 digits only when it is
    nonzero (the shortest that is exact), then ``Z``.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = _printed_seconds(ts)
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(F.pmod(micros, F.lit(1000)) == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("int").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    return F.concat(base, fraction, F.lit("Z"))


def iso_instant_micros(ts: Column) -> Column:
    """Print an instant as ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ`` in UTC."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.concat(_printed_seconds(ts), F.lit("."), F.lpad(micros.cast("string"), 6, "0"), F.lit("Z"))
