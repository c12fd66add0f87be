"""A period reconciled from manifest files and separately stored tables."""

from pyspark.sql import functions as F

from cuadra.operators.rules import suggested_value
from cuadra.plans.reconciliation import reconcile_files_job
from cuadra.sources.catalog import LISTING_TASKS, separate_table_counts


def test_files_and_separate_tables(spark, tmp_path):
    # Made-up manifests: a correction in a later file, a short row, another period.
    files = {"cifras_202412.csv": "Database,Tabla,Unloaded\nd,polizas,7\nd,gone,1\nd,con espacio+,2\nd,short\n",
             "cifras_202412_02.csv": "header\nd,polizas,5\nd,Polizas,3\nd,empty,0\n",
             "cifras_202411.csv": "header\nd,polizas,99\n"}
    (tmp_path / "manifests").mkdir()
    for name, text in files.items():
        (tmp_path / "manifests" / name).write_text(text)
    # Each table has columns of its own.
    for name, n, column in (("polizas", 5, "a"), ("Polizas", 2, "b"), ("con espacio+", 2, "row_id"), ("empty", 0, "c")):
        spark.range(n).withColumnRenamed("id", column).repartition(2).write.parquet(f"{tmp_path}/tables/insumos_202412/{name}")
    out = reconcile_files_job(spark, f"{tmp_path}/tables", f"{tmp_path}/manifests", "202412")
    found = {r.tabla: (r.unloaded, r.copied, r.diferencia, r.estatus, r.observaciones) for r in out["reconciled"].collect()}
    missing = "Tabla no encontrada en insumos_202412"
    assert found == {"polizas": (5, 5, 0, "OK", None), "Polizas": (3, 2, 1, "DISCREPANCIA", None), "empty": (0, 0, 0, "OK", None),
                     "con espacio+": (2, 2, 0, "OK", None), "gone": (1, 0, 1, "DISCREPANCIA", missing)}
    assert [tuple(r) for r in out["rejects"].collect()] == [("cifras_202412.csv", 5, "d,short", "short_row")]
    none = reconcile_files_job(spark, f"{tmp_path}/nowhere", f"{tmp_path}/manifests", "202411")["reconciled"].collect()
    assert [(r.tabla, r.copied, r.observaciones) for r in none] == [("polizas", 0, "Tabla no encontrada en insumos_202411")]


def test_few_tasks_list_many_tables(spark, tmp_path):
    many = 2 * spark.sparkContext.defaultParallelism + 40
    spark.range(many).withColumn("t", F.col("id")).write.partitionBy("t").parquet(f"{tmp_path}/written")
    (tmp_path / "tables").mkdir()
    for i in range(many):
        (tmp_path / "written" / f"t={i}").rename(tmp_path / "tables" / f"t{i}")
    usual = spark.conf.get(LISTING_TASKS)
    spark.sparkContext.setJobGroup(str(tmp_path), "")
    counts = separate_table_counts(spark, str(tmp_path), "tables")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    known = spark.sparkContext.statusTracker()
    stages = [known.getStageInfo(s) for j in known.getJobIdsForGroup(str(tmp_path)) for s in known.getJobInfo(j).stageIds]
    assert 0 < sum(s.numTasks for s in stages) < many
    assert spark.conf.get(LISTING_TASKS) == usual
    assert {r.tabla: r.row_count for r in counts.collect()} == {f"t{i}": 1 for i in range(many)}


def test_suggested_values(spark):
    wanted = [("fn_ramo_catalogo", " vidda", "VIDA"), ("fn_ramo_catalogo", "danos", "DAÑOS"), ("fn_ramo_catalogo", "Gmm ", "GMM"),
              ("fn_ramo_catalogo", "", None), ("fn_ramo_catalogo", None, None), ("fn_ramo_catalogo", "hogar", None),
              ("fn_ramo_catalogo", "aos", None),                    # AUTOS and DAÑOS are equally near
              ("fn_rfc_longitud", "\txaxx010101000 ", "XAXX010101000"), ("fn_rfc_longitud", "abc", None),
              ("fn_poliza_formato", "pol-00000042", "POL-00000042"), ("fn_poliza_formato", "POL-42", None),
              ("fn_prima_positiva", "-5", None)]
    rows = spark.createDataFrame([(i, *w) for i, w in enumerate(wanted)], "i int, nombre_funcion string, valor_incorrecto string, want string")
    found = rows.withColumn("found", suggested_value()).filter(~F.col("found").eqNullSafe(F.col("want"))).collect()
    assert [(r.valor_incorrecto, r.found) for r in found] == []
