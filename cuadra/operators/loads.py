"""What the landed rows hold: copies that a later load brought in again, values that
differ from the source line, column profiles, and one current record per policy.

Rows with the same ``row_id`` are copies, so each counts once however often it was
loaded. Every job reduces the rows to narrow columns before the first shuffle, and
aggregates per row id or policy before it aggregates per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.text import null_as_empty, trim_spaces_tabs

TABLE = ["esquema", "tabla"]
# Most copies that one task writes of a single row.
COPIES_PER_STEP = 10_000


# ------------------------------------------------------------ repeated loads

def first_load_copies(batches: DataFrame) -> DataFrame:
    """How many copies of each row its first load (lowest batch) delivered."""
    per_load = batches.groupBy("row_id", "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_load.groupBy("row_id").agg(F.min_by("_n", "batch_id").alias("_first"))


def copy_counts(landed_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Per landed row: ``copias`` that landed and ``quedan``, those that stay. Rows that
    no load lists keep all their copies."""
    landed = landed_rows.groupBy(*TABLE, "row_id").agg(F.count(F.lit(1)).alias("copias"))
    return landed.join(first_load_copies(batches), "row_id", "left").select(
        *TABLE, "row_id", "copias", F.least("copias", "_first").alias("quedan"))


def purge_summary(counts: DataFrame) -> DataFrame:
    """Tables with rows that landed more than once, from ``copy_counts``."""
    per_table = counts.groupBy(*TABLE).agg(
        F.sum("copias").alias("total_rows"), F.sum(F.col("copias") - F.col("quedan")).alias("purged_rows"),
        F.sum(F.col("quedan") - 1).alias("source_repeats"), F.sum("quedan").alias("clean_rows"),
        F.max("copias").alias("_most"))
    return per_table.filter(F.col("_most") > 1).drop("_most")


def _repeat(df: DataFrame, times: str) -> DataFrame:
    """Every row ``times`` times; long runs are unfolded step by step."""
    last = F.col(times) - 1
    steps = df.filter(F.col(times) > 0).withColumn("_from", F.explode(F.sequence(F.lit(0), last, F.lit(COPIES_PER_STEP))))
    upto = F.least(F.col("_from") + COPIES_PER_STEP - 1, last)
    return steps.withColumn("_copy", F.explode(F.sequence("_from", upto))).drop("_from", "_copy")


def split_copies(landed_rows: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned landing table, and the purged rows with the number of purged copies.

    Only rows that lose copies are grouped; all others pass through as they are. The
    copies of one row are combined before they are shuffled, so a row that landed
    millions of times doesn't fill a task."""
    shrunk = counts.filter(F.col("quedan") < F.col("copias")).select("row_id", "copias", "quedan")
    untouched = landed_rows.join(shrunk, "row_id", "left_anti").select(*landed_rows.columns)
    earliest = F.min_by(F.struct(*landed_rows.columns), "loaded_at").alias("_row")
    one_each = (landed_rows.join(shrunk.select("row_id"), "row_id", "left_semi").groupBy("row_id").agg(earliest)
                .join(shrunk, "row_id"))
    kept = _repeat(one_each, "quedan").select("_row.*")
    purged = one_each.select("_row.*", (F.col("copias") - F.col("quedan")).alias("copias_purgadas"))
    return untouched.unionByName(kept), purged


# --------------------------------------------------------------- source line

# Fields at the start of a source line, in order; a free text follows them.
SOURCE_FIELDS = ["poliza_id", "rfc", "ramo", "prima_centavos"]
OUTCOMES = ["iguales", "perdidos", "agregados", "alterados", "rotas"]


def _source_values(landed_rows: DataFrame) -> DataFrame:
    """Per row the loaded and the source value of each field, and whether the line is broken."""
    parts = F.split("record", r"\|", len(SOURCE_FIELDS) + 1)
    pairs = [F.struct(null_as_empty(F.col(c).cast("string")).alias("cargado"),
                      F.try_element_at(parts, F.lit(i + 1)).alias("origen")).alias(f"_{c}")
             for i, c in enumerate(SOURCE_FIELDS)]
    return landed_rows.select(*TABLE, "row_id", "record", (F.size(parts) <= len(SOURCE_FIELDS)).alias("_broken"), *pairs)


def _outcome(c: str) -> Column:
    loaded, source = F.col(f"_{c}.cargado"), F.col(f"_{c}.origen")
    return (F.when(F.col("_broken"), "rotas").when(loaded == source, "iguales")
            .when(loaded == "", "perdidos").when(source == "", "agregados").otherwise("alterados"))


def value_reconciliation(landed_rows: DataFrame) -> DataFrame:
    """Per table and column: how many loaded values equal the source line's, were lost,
    added or altered. The outcomes of a row are four short columns; they are counted
    side by side and only the counts become rows."""
    outcomes = _source_values(landed_rows).select(*TABLE, "row_id", *[_outcome(c).alias(c) for c in SOURCE_FIELDS])
    counts = [F.struct(F.lit(c).alias("columna"), F.count(F.lit(1)).alias("filas"),
                       *[F.count_if(F.col(c) == o).alias(o) for o in OUTCOMES]) for c in SOURCE_FIELDS]
    per_table = outcomes.distinct().groupBy(*TABLE).agg(F.array(*counts).alias("_c"))
    return per_table.select(*TABLE, F.explode("_c").alias("_c")).select(*TABLE, "_c.*")


def differing_values(landed_rows: DataFrame) -> DataFrame:
    """Every value that differs from its source line, with both."""
    found = F.array_compact(F.array(*[
        F.when(~_outcome(c).isin("iguales", "rotas"), F.struct(F.lit(c).alias("columna"), f"_{c}.cargado", f"_{c}.origen"))
        for c in SOURCE_FIELDS]))
    return (_source_values(landed_rows).select(*TABLE, "row_id", F.explode(found).alias("_d"))
            .select(*TABLE, "row_id", "_d.*").distinct())


def broken_lines(landed_rows: DataFrame) -> DataFrame:
    """Rows whose source line has too few fields."""
    return _source_values(landed_rows).filter("_broken").select(*TABLE, "row_id", "record").distinct()


# ------------------------------------------------------------------- profile

TEXT_COLUMNS = ["poliza_id", "rfc", "linea_negocio", "ramo", "subramo", "cve_producto"]
# Columns that are ordered by value, not as text.
VALUE_COLUMNS = ["fec_emision", "prima_centavos"]


def _only_spaces_tabs(c: str) -> Column:
    return F.coalesce(trim_spaces_tabs(c) == "", F.lit(False))


def landed_column_profile(landed_rows: DataFrame) -> DataFrame:
    """Per table and business column: rows, nulls, blanks, exact distinct values, and
    the smallest and largest value as text."""
    columns = TEXT_COLUMNS + VALUE_COLUMNS
    marks = [F.col(c).isNull().alias(f"{c}_null") for c in columns] + \
            [_only_spaces_tabs(c).alias(f"{c}_blank") for c in TEXT_COLUMNS]
    rows = landed_rows.select(*TABLE, "row_id", *VALUE_COLUMNS, *marks).distinct()
    bounds = {c: [f(c).cast("string") for f in (F.min, F.max)] for c in VALUE_COLUMNS}
    none = F.lit(None).cast("string")
    counts = [F.struct(F.lit(c).alias("columna"), F.count(F.lit(1)).alias("filas"), F.count_if(F.col(f"{c}_null")).alias("nulos"),
                       (F.count_if(F.col(f"{c}_blank")) if c in TEXT_COLUMNS else F.lit(0).cast("long")).alias("vacios"),
                       bounds.get(c, [none])[0].alias("_low"), bounds.get(c, [none])[-1].alias("_high")) for c in columns]
    per_column = (rows.groupBy(*TABLE).agg(F.array(*counts).alias("_c"))
                  .select(*TABLE, F.explode("_c").alias("_c")).select(*TABLE, "_c.*"))
    values = landed_rows.select(*TABLE, F.explode(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).cast("string").alias("valor")) for c in columns])).alias("_v"))
    distinct = (values.select(*TABLE, "_v.*").filter(F.col("valor").isNotNull()).distinct()
                .groupBy(*TABLE, "columna").agg(F.count(F.lit(1)).alias("distintos"), F.min("valor").alias("_min"),
                                                F.max("valor").alias("_max")))
    as_text = F.col("columna").isin(TEXT_COLUMNS)
    return per_column.join(distinct, [*TABLE, "columna"], "left").select(
        *TABLE, "columna", "filas", "nulos", "vacios", F.coalesce("distintos", F.lit(0)).cast("long").alias("distintos"),
        F.when(as_text, F.col("_min")).otherwise(F.col("_low")).alias("minimo"),
        F.when(as_text, F.col("_max")).otherwise(F.col("_high")).alias("maximo"))


# ------------------------------------------------------------------ policies

DESCRIBED = ["rfc", "linea_negocio", "ramo", "subramo", "cve_producto", "fec_emision"]


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() if c in VALUE_COLUMNS else F.col(c).isNotNull() & ~_only_spaces_tabs(c)


def _comparable(c: str) -> Column:
    """A filled value without what doesn't tell two values apart: case and outer blanks."""
    return F.when(_filled(c), F.col(c).cast("string") if c in VALUE_COLUMNS else F.lower(trim_spaces_tabs(c)))


def policy_master(landed_rows: DataFrame) -> DataFrame:
    """One record per policy; each field has the value of the latest row that fills it.

    A field is contradictory if its smallest and largest comparable values differ, so
    no list of values is gathered. All of it combines before the shuffle, and a repeated
    row changes none of it; only the row count needs distinct row ids."""
    rows = landed_rows.filter(F.col("poliza_id").isNotNull())
    latest = F.struct("esquema", "loaded_at", "row_id")
    fields = [F.max_by(c, F.when(_filled(c), latest)).alias(c) for c in DESCRIBED]
    differ = [F.coalesce(F.min(_comparable(c)) != F.max(_comparable(c)), F.lit(False)).cast("int") for c in DESCRIBED]
    described = rows.groupBy("poliza_id").agg(
        *fields, F.min("esquema").alias("primer_esquema"), F.max("esquema").alias("ultimo_esquema"),
        reduce(Column.__add__, differ).alias("contradicciones"))
    counted = (rows.select("poliza_id", "tabla", "row_id").distinct()
               .groupBy("poliza_id", "tabla").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("poliza_id").agg(F.sum("_n").alias("filas"), F.count(F.lit(1)).alias("tablas")))
    return described.join(counted, "poliza_id").select(
        "poliza_id", *DESCRIBED, "filas", "tablas", "primer_esquema", "ultimo_esquema", "contradicciones")


def policy_contradictions(landed_rows: DataFrame, master: DataFrame) -> DataFrame:
    """The values of each contradictory field, with the period and table each came from."""
    values = F.array_compact(F.array(*[
        F.when(_filled(c), F.struct(F.lit(c).alias("campo"), F.col(c).cast("string").alias("valor"), _comparable(c).alias("_same")))
        for c in DESCRIBED]))
    suspects = master.filter(F.col("contradicciones") > 0).select("poliza_id")
    found = (landed_rows.join(suspects, "poliza_id", "left_semi").select("poliza_id", *TABLE, F.explode(values).alias("_v"))
             .select("poliza_id", "_v.*", *TABLE).distinct())
    contradictory = (found.groupBy("poliza_id", "campo").agg(F.min("_same").alias("_a"), F.max("_same").alias("_b"))
                     .filter(F.col("_a") != F.col("_b")).select("poliza_id", "campo"))
    return found.join(contradictory, ["poliza_id", "campo"], "left_semi").drop("_same")


def premium_at_risk(landed_rows: DataFrame, open_incidents: DataFrame) -> DataFrame:
    """Per period and line: policies and premium, in all and with an open incident."""
    premium = F.coalesce(F.sum(F.col("prima_centavos").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
    group = ["esquema", "linea_negocio"]
    per_policy = (landed_rows.select(*group, "poliza_id", "row_id", "prima_centavos").distinct()
                  .groupBy(*group, "poliza_id").agg(premium.alias("_prima")))
    risky = open_incidents.select(F.col("poliza_id_nk").alias("poliza_id"), F.lit(True).alias("_risk")).distinct()
    at_risk = F.coalesce(F.col("_risk"), F.lit(False))

    def total(c: Column) -> Column:
        return F.sum(c).cast("decimal(38,0)")
    return per_policy.join(risky, "poliza_id", "left").groupBy(*group).agg(
        F.count("poliza_id").alias("polizas"), F.count_if(at_risk).alias("polizas_riesgo"),
        total(F.col("_prima")).alias("prima_total"),
        total(F.when(at_risk, F.col("_prima")).otherwise(F.lit(0))).alias("prima_riesgo"))
