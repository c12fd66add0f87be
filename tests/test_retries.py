"""Interrupted writes, manifests with unusual names and lines, and repeated runs."""

import datetime

import pytest

from cuadra.operators import changes as chg
from cuadra.operators import reconcile
from cuadra.plans import reconciliation as rec
from cuadra.session import new_run_dir
from cuadra.sources.manifest import manifest_scan
from cuadra.sources.sinks import publish_snapshot, read_snapshot
from cuadra.streaming.versions import all_versions, latest, write_version

AT = datetime.datetime(2025, 1, 1, 8)


def test_files_of_an_interrupted_write_are_not_read(spark):
    rows, root = spark.range(5), new_run_dir(spark, "test")
    # What an attempt that was stopped leaves behind: files without the marker.
    for folder in ("state/batch=3", "snap/version=a"):
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/{folder}/attempt-0")
    assert latest(spark, root, "state", rows.schema) is None
    assert all_versions(spark, root, "state", rows.schema).count() == 0
    assert write_version(rows, root, "state", 3).count() == 5
    assert write_version(spark.range(9), root, "state", 3).count() == 5
    publish_snapshot(rows, f"{root}/snap", "a")
    assert read_snapshot(spark, f"{root}/snap", "a").count() == 5


@pytest.mark.parametrize("line,count", [
    ('d,t,"' + "7" * 5 + '",' + '"' + "x" * 100_000 + '"', 77777),   # a long quoted field
    ('"' + "y" * 100_000 + '",t,6', 6),
    ("d,t,5,note\u0085x", 5),                                        # a line break inside an ignored field
    ("d,t,-9223372036854775808", -(1 << 63)),
    ("d,t,9223372036854775807", (1 << 63) - 1),
])
def test_extreme_manifest_lines(spark, line, count):
    lines = spark.createDataFrame([(1, "core_cifras_202412.csv", 2, line, AT)],
                                  "line_id long, file_name string, line_no int, line string, received_at timestamp_ntz")
    parsed = reconcile.manifest_parse(manifest_scan(lines))
    counts = spark.createDataFrame([("insumos_202412", "t", 3)], "esquema string, tabla string, row_count long")
    found = reconcile.reconcile_counts(parsed, counts).collect()
    assert [(r.unloaded, r.copied, r.estatus) for r in found] == [(count, 3, "DISCREPANCIA")]


def test_preparing_a_reconciled_period_changes_nothing(spark, sf001):
    target = new_run_dir(spark, "control")
    before = rec.monthly_reconciliation_job(spark, sf001, "202412", "run", "2025-01-01 08:00:00", target)["published"]
    wanted = sorted(map(str, before.collect()))
    again = rec.control_table_write_job(spark, sf001, "202412", "2025-01-02 08:00:00", target)
    assert sorted(map(str, again.collect())) == wanted


def test_a_refused_rule_is_not_an_existing_rule(spark, sf001):
    good = '{"nombre_funcion": "f", "severidad": "ALTA", "tags_config": "a"}'
    bad = '{"nombre_funcion": "f", "severidad": "ALTA", "tags_config": ["a"]}'
    feed = [(1, "reglas", "CREATE", "VAL-X", AT, bad), (2, "reglas", "UPDATE", "VAL-X", AT, good),
            (3, "reglas", "CREATE", "VAL-X", AT, good)]
    changes = spark.createDataFrame(
        feed, "change_id long, register string, action string, doc_id string, received_at timestamp_ntz, payload string")
    stored = spark.createDataFrame([], chg.RULES.model)
    reasons = {r.change_id: r.reason for r in chg.decide_keyed(chg.RULES, stored, changes).collect()}
    assert reasons == {1: "bad_field_type", 2: "unknown_key", 3: None}
