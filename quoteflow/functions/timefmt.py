"""Time helpers that do not depend on the session time zone.

Calendar buckets (UTC day, UTC hour) are computed from epoch microseconds, and text in a chosen
zone is rendered by shifting the instant so the session zone's formatter prints the wall clock of
the wanted zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_micros(ts: Column, unit: int) -> Column:
    """Index of the ``unit``-microsecond bucket holding ``ts`` (floor division of epoch micros)."""
    m = F.unix_micros(ts)
    return ((m - F.pmod(m, F.lit(unit))) / F.lit(unit)).cast("bigint")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_micros(ts, MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(floor_micros(ts, MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR))


def utc_minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding an instant."""
    return F.timestamp_micros(floor_micros(ts, MICROS_PER_MINUTE) * F.lit(MICROS_PER_MINUTE))


def session_zone(spark: SparkSession | None = None) -> str:
    spark = spark or SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of an instant as a ``timestamp_ntz``, built from epoch microseconds."""
    m = F.unix_micros(ts)
    d = F.date_from_unix_date(floor_micros(ts, MICROS_PER_DAY).cast("int"))
    tod = F.pmod(m, F.lit(MICROS_PER_DAY))
    hours = (tod / F.lit(MICROS_PER_HOUR)).cast("int")
    minutes = (F.pmod(tod, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int")
    seconds = (F.pmod(tod, F.lit(MICROS_PER_MINUTE)).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hours, minutes, seconds)


def _utc_fields(ts: Column) -> dict[str, Column]:
    m = F.unix_micros(ts)
    d = F.date_from_unix_date(floor_micros(ts, MICROS_PER_DAY).cast("int"))
    tod = F.pmod(m, F.lit(MICROS_PER_DAY))
    return {
        "yyyy": F.year(d),
        "MM": F.month(d),
        "dd": F.dayofmonth(d),
        "HH": (tod / F.lit(MICROS_PER_HOUR)).cast("int"),
        "mm": (F.pmod(tod, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int"),
        "ss": (F.pmod(tod, F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND)).cast("int"),
        "SSSSSS": F.pmod(tod, F.lit(MICROS_PER_SECOND)),
    }


def _zone_fields(ts: Column, zone: str) -> dict[str, Column]:
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    return {
        "yyyy": F.year(local),
        "MM": F.month(local),
        "dd": F.dayofmonth(local),
        "HH": F.hour(local),
        "mm": F.minute(local),
        "ss": F.second(local),
        "SSSSSS": micros,
    }


_WIDTH = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2, "SSSSSS": 6}


def _tokens(pattern: str) -> list[tuple[str, str]]:
    """Split a datetime pattern into ('field', token) and ('text', literal) parts."""
    out, i = [], 0
    while i < len(pattern):
        if pattern[i] == "'":
            j = pattern.index("'", i + 1)
            out.append(("text", pattern[i + 1 : j]))
            i = j + 1
            continue
        for tok in ("SSSSSS", "yyyy", "MM", "dd", "HH", "mm", "ss"):
            if pattern.startswith(tok, i):
                out.append(("field", tok))
                i += len(tok)
                break
        else:
            out.append(("text", pattern[i]))
            i += 1
    return out


def format_in_zone(ts: Column, pattern: str, zone: str = "UTC", spark: SparkSession | None = None) -> Column:
    """Render ``ts`` as wall-clock text in ``zone``, whatever the session zone.

    Supports the fields ``yyyy MM dd HH mm ss SSSSSS`` and quoted or plain literal text.  The
    fields come from epoch-microsecond arithmetic (or a zone-free conversion for other zones), so
    the text never depends on the session zone or its daylight-saving changes.  Fractions are
    dropped, not rounded, when the pattern has no fraction field.
    """
    fields = _utc_fields(ts) if zone.upper() in ("UTC", "Z", "+00:00") else _zone_fields(ts, zone)
    parts = [
        F.lpad(fields[v].cast("string"), _WIDTH[v], "0") if kind == "field" else F.lit(v) for kind, v in _tokens(pattern)
    ]
    return F.when(ts.isNotNull(), F.concat(*parts))


def stamp_to_instant(stamp: Column, zone: str = "UTC") -> Column:
    """The instant named by ``yyyyMMdd_HHmmss`` wall-clock text read in ``zone``; NULL when the
    text is not such a time."""
    ok = stamp.rlike(r"^[0-9]{8}_[0-9]{6}$")

    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).cast("int")

    made = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2).cast("decimal(8,6)"), F.lit(zone))
    return F.when(ok, made)
