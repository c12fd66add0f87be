"""Date and time parsing, whole-day arithmetic and period codes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.text import col_

# ISO date-time with optional fraction and optional trailing Z, or a bare date.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def ts_literal(value) -> Column:
    """A wall-clock timestamp literal (timestamp_ntz) from text or datetime."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_iso_timestamp(c: str | Column) -> Column:
    """ISO text to timestamp_ntz; a trailing Z is dropped (wall time kept),
    a date alone is midnight, anything else is null."""
    c = col_(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN),
                  F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"))


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; any other text, blank or null is null."""
    c = col_(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


MICROS_PER_DAY = 86_400_000_000


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds from one wall-clock time to another, computed from the
    calendar fields so that no session time zone (and no daylight-saving
    gap) plays a part."""
    start, end = col_(start), col_(end)
    days = F.datediff(end.cast("date"), start.cast("date")).cast("long")

    def of_day(c: Column) -> Column:
        seconds = F.date_part(F.lit("SECOND"), c) * 1_000_000
        return (F.hour(c).cast("long") * 3_600_000_000 + F.minute(c).cast("long") * 60_000_000
                + seconds.cast("long"))
    return days * MICROS_PER_DAY + of_day(end) - of_day(start)


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole days from start to end, truncated toward zero
    (23:00 to 01:00 the next day is 0; 36 hours back is -1)."""
    micros = elapsed_micros(start, end)
    return F.when(micros >= 0, F.floor(micros / MICROS_PER_DAY)).otherwise(
        F.ceil(micros / MICROS_PER_DAY)).cast("long")


def fractional_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed days from start to end as a double (may be negative)."""
    return elapsed_micros(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


# Pattern letters understood by ``wall_text``: four- and two-digit year,
# month, day, hour, minute, second and microseconds.
_WALL_TOKENS = ["yyyy", "yy", "MM", "dd", "HH", "mm", "ss", "SSSSSS"]


def wall_text(c: str | Column, pattern: str) -> Column:
    """Format a timestamp_ntz by its calendar fields (``date_format`` would
    pass through the session time zone and move times in a daylight-saving
    gap). Text in single quotes is copied literally."""
    c = col_(c)
    fields = {
        "yyyy": ("%04d", F.year(c)), "yy": ("%02d", F.year(c) % 100), "MM": ("%02d", F.month(c)),
        "dd": ("%02d", F.dayofmonth(c)), "HH": ("%02d", F.hour(c)), "mm": ("%02d", F.minute(c)),
        "ss": ("%02d", F.second(c)),
        "SSSSSS": ("%06d", ((F.date_part(F.lit("SECOND"), c) * 1_000_000) % 1_000_000).cast("int")),
    }
    fmt, args, i = [], [], 0
    while i < len(pattern):
        if pattern[i] == "'":
            j = pattern.index("'", i + 1)
            fmt.append(pattern[i + 1:j].replace("%", "%%"))
            i = j + 1
            continue
        for tok in _WALL_TOKENS:
            if pattern.startswith(tok, i):
                spec, value = fields[tok]
                fmt.append(spec)
                args.append(value)
                i += len(tok)
                break
        else:
            fmt.append(pattern[i].replace("%", "%%"))
            i += 1
    return F.when(c.isNotNull(), F.format_string("".join(fmt), *args))


def period_of_schema(esquema: str | Column) -> Column:
    """``insumos_YYYYMM`` to ``YYYYMM`` (null when the schema has no period)."""
    return F.nullif(F.regexp_extract(col_(esquema), r"^insumos_(\d{6})$", 1), F.lit(""))


def schema_of_period(periodo: str | Column) -> Column:
    return F.concat(F.lit("insumos_"), col_(periodo))


def month_start(periodo: str | Column) -> Column:
    """First day of the month of a ``YYYYMM`` code."""
    return F.try_to_date(F.concat(col_(periodo), F.lit("01")), "yyyyMMdd")


def shift_period(periodo: str | Column, months: int) -> Column:
    """The ``YYYYMM`` code ``months`` calendar months away."""
    return F.date_format(F.add_months(month_start(periodo), months), "yyyyMM")


def reconciliation_cutoff(esquema: str | Column) -> Column:
    """08:00 on the first day of the month after the schema's period."""
    next_month = F.add_months(month_start(period_of_schema(esquema)), 1)
    return next_month.cast("timestamp_ntz") + F.expr("INTERVAL 8 HOURS")
