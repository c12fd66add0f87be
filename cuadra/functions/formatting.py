"""Text formats of report lines and sequential ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-width discrepancy line: database (15, left), table (35, left), then
# unloaded, copied and difference (12 each, right, comma thousands).
REPORT_LINE_FORMAT = "%-15s %-35s %,12d %,12d %12s"


def report_line(database: Column, tabla: Column, unloaded: Column, copied: Column,
                diferencia: Column) -> Column:
    # The difference can need more than 64 bits, which only format_number takes.
    return F.format_string(REPORT_LINE_FORMAT, database, tabla, unloaded, copied, F.format_number(diferencia, 0))


def folio(year: Column, number: Column) -> Column:
    """``PED-YYYY-NNN``: at least three digits, zero-padded, never cut."""
    return F.format_string("PED-%d-%03d", year, number)
