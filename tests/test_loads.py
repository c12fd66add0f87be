"""Jobs over the landed rows: hand-written cases and laws."""

import datetime as dt

from conftest import data_dir
from cuadra.operators import loads
from cuadra.plans.loads import build_policy_master, purge_repeated_loads
from cuadra.sources.schemas import TABLE_SCHEMAS
from cuadra.sources.tables import Tables

ROWS, BATCHES = TABLE_SCHEMAS["landed_rows"], TABLE_SCHEMAS["landed_row_batches"]


def _row(row_id, day=1, esquema="insumos_202401", tabla="T", **values):
    known = {"row_id": row_id, "esquema": esquema, "tabla": tabla, "record": "", "loaded_at": dt.datetime(2024, 2, day)}
    return tuple((known | values).get(f.name) for f in ROWS)


def test_purge_keeps_what_the_first_load_sent(spark):
    # 1: sent twice by the first load, then loaded again; 2: loaded twice; 3: no load lists it; 4: landed once
    rows = spark.createDataFrame([_row(1)] * 3 + [_row(2)] * 2 + [_row(3)] * 2 + [_row(4)], ROWS)
    batches = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 9, 1), (4, 7, 2), (5, 8, 2), (6, 7, 4), (7, 7, 99)], BATCHES)
    counts = loads.copy_counts(rows, batches)
    assert [tuple(r) for r in loads.purge_summary(counts).collect()] == [("insumos_202401", "T", 8, 2, 2, 6)]
    clean, purged = loads.split_copies(rows, counts)
    assert sorted(r.row_id for r in clean.collect()) == [1, 1, 2, 3, 3, 4]
    assert sorted((r.row_id, r.copias_purgadas) for r in purged.collect()) == [(1, 1), (2, 1)]


def test_many_copies_of_one_row(spark):
    n = 2 * loads.COPIES_PER_STEP + 5
    rows = spark.createDataFrame([_row(1)], ROWS).crossJoin(spark.range(n + 3)).drop("id")
    batches = spark.range(n).selectExpr("id AS entry_id", "1L AS batch_id", "1L AS row_id")
    clean, purged = loads.split_copies(rows, loads.copy_counts(rows, batches))
    assert clean.count() == n
    assert [r.copias_purgadas for r in purged.collect()] == [3]


def test_purging_the_cleaned_table_changes_nothing(spark, tmp_path):
    for name in ("sf0.01", "odd"):
        t = Tables(spark, data_dir(name))
        purge_repeated_loads(spark, data_dir(name), str(tmp_path / name))
        clean = spark.read.schema(ROWS).option("recursiveFileLookup", True).parquet(str(tmp_path / name / "landed_rows"))
        again = loads.copy_counts(clean, t.landed_row_batches)
        assert again.filter("quedan < copias").count() == 0
        assert clean.select("row_id").distinct().count() == t.landed_rows.select("row_id").distinct().count()


def test_source_line_outcomes(spark):
    good = {"poliza_id": "P", "rfc": "R", "ramo": "VIDA", "prima_centavos": 5}
    rows = spark.createDataFrame([
        _row(1, **good, record="P|R|VIDA|5|free | text"), _row(1, **good, record="P|R|VIDA|5|free | text"),
        _row(2, **(good | {"rfc": None, "ramo": ""}), record="P|R||5|"), _row(3, **good, record="p||VIDA|05|x"),
        _row(4, **good, record="P|R|VIDA|5")], ROWS)
    got = {r.columna: tuple(r)[3:] for r in loads.value_reconciliation(rows).collect()}
    # rows, equal, lost, added, altered, broken
    assert got == {"poliza_id": (4, 2, 0, 0, 1, 1), "rfc": (4, 1, 1, 1, 0, 1),
                   "ramo": (4, 3, 0, 0, 0, 1), "prima_centavos": (4, 2, 0, 0, 1, 1)}
    differing = {(r.row_id, r.columna, r.cargado, r.origen) for r in loads.differing_values(rows).collect()}
    assert differing == {(2, "rfc", "", "R"), (3, "poliza_id", "P", "p"), (3, "rfc", "R", ""), (3, "prima_centavos", "5", "05")}
    assert [r.row_id for r in loads.broken_lines(rows).collect()] == [4]


def test_policy_fields_come_from_the_latest_row_that_fills_them(spark):
    rows = spark.createDataFrame([
        _row(1, poliza_id="P", rfc="ABC", ramo="VIDA", tabla="A"),
        _row(2, poliza_id="P", rfc=" abc\t", ramo="GMM", day=2), _row(2, poliza_id="P", rfc=" abc\t", ramo="GMM", day=2),
        _row(3, poliza_id="P", rfc=" \t", ramo=None, day=3), _row(4, rfc="no policy")], ROWS)
    master = loads.policy_master(rows)
    [got] = master.collect()
    assert (got.rfc, got.ramo, got.subramo, got.filas, got.tablas, got.contradicciones) == (" abc\t", "GMM", None, 3, 2, 1)
    found = {(r.campo, r.valor, r.tabla) for r in loads.policy_contradictions(rows, master).collect()}
    assert found == {("ramo", "VIDA", "A"), ("ramo", "GMM", "T")}


def test_contradictions_agree_with_the_policy_table(spark, tmp_path):
    master = build_policy_master(spark, data_dir("odd"), str(tmp_path))
    apart = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "contradictions"))
    want = {r.poliza_id: r.contradicciones for r in master.collect() if r.contradicciones}
    assert {r[0]: r[1] for r in apart.select("poliza_id", "campo").distinct().groupBy("poliza_id").count().collect()} == want


def test_profile_of_a_table_without_values(spark):
    rows = spark.createDataFrame([_row(1, prima_centavos=-20, rfc=" "), _row(2, prima_centavos=3)], ROWS)
    got = {r.columna: tuple(r)[3:] for r in loads.landed_column_profile(rows).collect()}
    assert got["prima_centavos"] == (2, 0, 0, 2, "-20", "3")
    assert got["rfc"] == (2, 1, 1, 1, " ", " ")
    assert got["ramo"] == (2, 2, 0, 0, None, None)
