"""Manifest parsing and the count reconciliation.

A manifest line ``Database,Tabla,Unloaded`` says how many rows a source
system exported; the landed rows say how many arrived. The parse is
deliberately lenient (thousands commas, signs, underscores, quoted counts)
and every line that cannot become a control row comes back with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.dates import schema_of_period
from cuadra.functions.text import trim_spaces_tabs

# One CSV field at the start of the text: a double-quoted field (doubled
# quotes escape; text after the closing quote, which cannot start with a
# quote, is kept), an unquoted field, or an empty one.
# Runs of other characters are taken whole: a pattern that repeats a choice
# per character needs stack for each and fails on long fields.
INSIDE = r'[^"]*+(?:""[^"]*+)*+'
QUOTED = rf'"{INSIDE}"(?:[^",][^,]*)?'
FIELD = rf'{QUOTED}|[^",][^,]*|'
FIRST_FIELD = rf"^({FIELD})(?:,|\z)"
FIRST_TWO_AND_REST = rf"(?s)^({FIELD}),({FIELD}),(.*)\z"
# A line has three or more fields exactly when two fields each end in a comma.
THREE_OR_MORE_FIELDS = rf"^(?:(?:{FIELD}),){{2}}"
# Commas and underscores between two digits are digit-group separators.
DIGIT_SEPARATOR = r"(?<=[0-9])[,_](?=[0-9])"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"

NOT_FOUND_NOTE = "Tabla no encontrada en "


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, rf'^"({INSIDE})"', 1), '""', '"')
    tail = F.regexp_extract(field, rf'(?s)^"{INSIDE}"(.*)\z', 1)
    return F.when(field.startswith('"'), F.concat(inner, tail)).otherwise(field)


def _third_field(rest: Column) -> Column:
    closed = rest.rlike(rf'^"{INSIDE}"')
    return (F.when(rest.startswith('"') & closed,
                   _unquote(F.regexp_extract(rest, rf"^({QUOTED})", 1)))
            .when(rest.startswith('"'), F.regexp_replace(F.substring(rest, 2, 1 << 30), '""', '"'))
            .otherwise(F.substring_index(rest, ",", 1)))


def classify_manifest_lines(scan: DataFrame) -> DataFrame:
    """Split every scanned line and classify it as blank, header, short_row,
    blank_key or ok, with the typed fields of ok lines."""
    line = trim_spaces_tabs("line")
    first = trim_spaces_tabs(_unquote(F.regexp_extract(line, FIRST_FIELD, 1)))
    database = trim_spaces_tabs(_unquote(F.regexp_extract(line, FIRST_TWO_AND_REST, 1)))
    tabla = trim_spaces_tabs(_unquote(F.regexp_extract(line, FIRST_TWO_AND_REST, 2)))
    raw_count = trim_spaces_tabs(_third_field(F.regexp_extract(line, FIRST_TWO_AND_REST, 3)))
    digits = F.regexp_replace(raw_count, DIGIT_SEPARATOR, "")
    value = F.when(digits.rlike(SIGNED_INTEGER), digits.try_cast("long"))
    kind = (F.when(line == "", "blank")
            .when(F.lower(first) == "database", "header")
            .when(~line.rlike(THREE_OR_MORE_FIELDS), "short_row")
            .when((database == "") | (tabla == ""), "blank_key")
            .otherwise("ok"))
    return scan.select("line_id", "periodo", "line", kind.alias("kind"),
                       database.alias("database"), tabla.alias("tabla"),
                       value.alias("_value"))


def manifest_parse(scan: DataFrame) -> DataFrame:
    """Accepted lines as typed (database, tabla, unloaded) rows; a count that
    is not a signed 64-bit ASCII integer becomes 0 with ``count_coerced``."""
    c = classify_manifest_lines(scan)
    return (c.filter(F.col("kind") == "ok")
            .select("line_id", "periodo", "database", "tabla",
                    F.coalesce("_value", F.lit(0).cast("long")).alias("unloaded"),
                    F.col("_value").isNull().alias("count_coerced")))


def manifest_rejects(scan: DataFrame) -> DataFrame:
    """Non-skipped lines that cannot become control rows, with the reason."""
    c = classify_manifest_lines(scan)
    return (c.filter(F.col("kind").isin("short_row", "blank_key"))
            .select("line_id", "periodo", "line", F.col("kind").alias("reject_reason")))


def with_difference(df: DataFrame) -> DataFrame:
    """Signed difference (positive: rows missing; null beyond 64 bits) and the
    status it implies."""
    return (df.withColumn("diferencia", F.try_subtract("unloaded", "copied"))
            .withColumn("estatus", F.when(F.col("unloaded") == F.col("copied"), "OK").otherwise("DISCREPANCIA")))


def reconcile_counts(parsed: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Attach the arrived count to every accepted manifest line.

    ``row_counts`` is ``table_row_counts`` (every existing table, 0 when
    empty): one row per table and period, so it is small next to the landed
    rows and AQE broadcasts it from its measured size. ``database`` plays no
    part in the count, and a table that does not exist counts 0 with a note.
    """
    lines = parsed.withColumn("esquema", schema_of_period("periodo"))
    joined = lines.join(row_counts, ["esquema", "tabla"], "left")
    out = joined.select(
        "line_id", "esquema", "database", "tabla", "unloaded",
        F.coalesce("row_count", F.lit(0).cast("long")).alias("copied"),
        F.when(F.col("row_count").isNull(),
               F.concat(F.lit(NOT_FOUND_NOTE), F.col("esquema"))).alias("observaciones"))
    return with_difference(out).select(
        "line_id", "esquema", "database", "tabla", "unloaded", "copied", "diferencia",
        "estatus", "observaciones")


def control_status(control: DataFrame) -> DataFrame:
    """Difference and computed status of every stored control row, whatever
    its stored status says; ``clase`` tells missing from surplus rows."""
    unloaded, copied = F.col("unloaded"), F.col("copied")
    return control.select(
        "id", "esquema", "database", "tabla", F.try_subtract(unloaded, copied).alias("diferencia"),
        F.when(unloaded == copied, "OK").otherwise("DISCREPANCIA").alias("estatus_calc"),
        F.when(unloaded > copied, "FALTANTE").when(unloaded < copied, "EXCEDENTE").alias("clase"))


def unlisted_tables(row_counts: DataFrame, parsed: DataFrame, manifest_periods: DataFrame) -> DataFrame:
    """Existing tables of manifest periods that no accepted line lists (any
    database, exact case): reconciliation never checks them."""
    periods = manifest_periods.select(schema_of_period("periodo").alias("esquema")).distinct()
    listed = parsed.select(schema_of_period("periodo").alias("esquema"), "tabla").distinct()
    return (row_counts.join(periods, "esquema", "left_semi")
            .join(listed, ["esquema", "tabla"], "left_anti")
            .select("esquema", "tabla", "row_count"))
