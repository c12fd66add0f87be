"""Exports round-trip through CSV; appends are idempotent."""

from pyspark.sql.types import StringType, StructField, StructType

from cuadra.plans import registers as regs
from cuadra.sources.sinks import read_csv, write_csv


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    # Made-up values with commas, quotes, newlines, accents and padding.
    rows = [("a,b", 'dice "hola"', "línea1\nlínea2"), ("  espacios  ", "", "Ñandú|x"), ("", "", "")]
    schema = StructType([StructField(c, StringType()) for c in ("x", "y", "z")])
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, schema).fillna("")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "out").glob("part-*.csv"))
    assert not text.startswith("﻿")
    assert text.splitlines()[0] == "x,y,z"


def test_export_round_trip_equals_frame(spark, sf001):
    from cuadra.sources import registers as reg
    from cuadra.sources.exports import export_requests_frame
    from cuadra.sources.tables import Tables
    frame = export_requests_frame(reg.conform_requests(Tables(spark, sf001).work_requests))
    back = regs.run_export_requests(spark, sf001)
    assert back.columns == frame.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, frame.collect()))


def test_comment_append_is_idempotent(spark, sf001, tmp_path):
    from cuadra.sources.tables import Tables
    target = str(tmp_path / "comments")
    submitted = Tables(spark, sf001).request_comments
    first = regs.comment_append_job(spark, submitted, target, "2025-01-01 08:00:00").count()
    second = regs.comment_append_job(spark, submitted, target, "2025-01-01 08:00:00").count()
    assert first == second > 0
