"""Manifest line parsing: lenient counts, skips and rejects."""

from pyspark.sql import functions as F

from cuadra.operators.reconcile import manifest_parse, manifest_rejects

# Hand-written manifest lines and what each must become.
CASES = [
    ("a,t,1500", ("ok", 1500, False)),
    ('a,t,"1,500"', ("ok", 1500, False)),
    ("a,t,1,500", ("ok", 1, False)),
    ("a , t , 7", ("ok", 7, False)),
    ("\ta\t,\tt\t,\t7\t", ("ok", 7, False)),
    ("a,t,5,", ("ok", 5, False)),
    ("a,t,-5", ("ok", -5, False)),
    ("a,t,+7", ("ok", 7, False)),
    ("a,t,1_000", ("ok", 1000, False)),
    ("a,t,", ("ok", 0, True)),
    ("a,t,,x", ("ok", 0, True)),
    ("a,t,abc", ("ok", 0, True)),
    ("a,t,12.5", ("ok", 0, True)),
    ("a,t,99999999999999999999", ("ok", 0, True)),
    ("a,t,１２", ("ok", 0, True)),
    ("a,t", ("short_row", None, None)),
    (",t", ("short_row", None, None)),
    ('a,"t,5', ("short_row", None, None)),
    (",t,5", ("blank_key", None, None)),
    ("a,,5", ("blank_key", None, None)),
    ("  ,t,5", ("blank_key", None, None)),
    ("", ("skip", None, None)),
    ("   \t ", ("skip", None, None)),
    ("DATABASE,x,1", ("skip", None, None)),
    ("Database", ("skip", None, None)),
    (' database ,Tabla,Unloaded', ("skip", None, None)),
    ('"db,1",t,3', ("ok", 3, False)),
    ('a,"t ""x""",4', ("ok", 4, False)),
]


def _scan(spark):
    rows = [(i, "202401", line) for i, (line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_id long, periodo string, line string")


def test_accepted_lines(spark):
    got = {r["line_id"]: r for r in manifest_parse(_scan(spark)).collect()}
    for i, (line, (kind, value, coerced)) in enumerate(CASES):
        if kind == "ok":
            assert i in got, line
            assert got[i]["unloaded"] == value, line
            assert got[i]["count_coerced"] == coerced, line
        else:
            assert i not in got, line


def test_rejected_lines(spark):
    got = {r["line_id"]: r["reject_reason"] for r in manifest_rejects(_scan(spark)).collect()}
    for i, (line, (kind, _, _)) in enumerate(CASES):
        if kind in ("short_row", "blank_key"):
            assert got.get(i) == kind, line
        else:
            assert i not in got, line


def test_quoted_keys_are_unquoted(spark):
    got = {r["line_id"]: r for r in manifest_parse(_scan(spark)).collect()}
    quoted = [i for i, (line, _) in enumerate(CASES) if line.startswith('"db,1"')][0]
    assert got[quoted]["database"] == "db,1"
    escaped = [i for i, (line, _) in enumerate(CASES) if line.startswith('a,"t ""x"""')][0]
    assert got[escaped]["tabla"] == 't "x"'


def test_accepted_rejected_skipped_add_up(spark, sf001):
    from cuadra.sources.manifest import manifest_scan
    from cuadra.sources.tables import Tables
    scan = manifest_scan(Tables(spark, sf001).manifest_lines)
    n = scan.count()
    accepted = manifest_parse(scan).count()
    rejected = manifest_rejects(scan).count()
    from cuadra.operators.reconcile import classify_manifest_lines
    skipped = classify_manifest_lines(scan).filter(F.col("kind").isin("blank", "header")).count()
    assert accepted + rejected + skipped == n


def test_manifest_files_read_from_storage(spark, tmp_path):
    from cuadra.sources.manifest import manifest_scan, read_manifest_files
    # Two made-up manifest files as a source system would drop them.
    (tmp_path / "cifras_202401.csv").write_text("Database,Tabla,Unloaded\ncore,pol,10\ncore,prod,\"1,500\"\n")
    (tmp_path / "cifras_202402.csv").write_text("DATABASE,TABLA,UNLOADED\n\ndwh,facts,+7\n")
    lines = read_manifest_files(spark, [str(tmp_path / "cifras_202401.csv"), str(tmp_path / "cifras_202402.csv")])
    rows = sorted((r["file_name"], r["line_no"], r["line_id"], r["line"]) for r in lines.collect())
    assert [r[:2] for r in rows] == [("cifras_202401.csv", 1), ("cifras_202401.csv", 2), ("cifras_202401.csv", 3),
                                     ("cifras_202402.csv", 1), ("cifras_202402.csv", 2), ("cifras_202402.csv", 3)]
    assert [r[2] for r in rows] == [1, 2, 3, 4, 5, 6]
    parsed = {(r["periodo"], r["tabla"]): r["unloaded"]
              for r in manifest_parse(manifest_scan(lines)).collect()}
    assert parsed == {("202401", "pol"): 10, ("202401", "prod"): 1500, ("202402", "facts"): 7}
