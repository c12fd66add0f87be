"""Control upsert laws on generated control tables and change lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cuadra.operators import control as ctl

KEYS = st.tuples(st.sampled_from(["insumos_202401", "insumos_202402"]), st.sampled_from(["a", "b", "A"]),
                 st.sampled_from(["t1", "t2", "T1", "t3"]))
STORED = st.dictionaries(KEYS, st.tuples(st.integers(0, 50), st.integers(0, 50)), max_size=8)
LINES = st.lists(st.tuples(KEYS, st.integers(0, 50), st.integers(0, 50)), max_size=8)
SCHEMA_STORED = ("esquema string, database string, tabla string, unloaded long, copied long, diferencia long, "
                 "estatus string, fecha_ejecucion timestamp_ntz, pipeline_run_id string, observaciones string")
SCHEMA_LINES = ("line_id long, esquema string, database string, tabla string, unloaded long, copied long, "
                "diferencia long, estatus string, observaciones string")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(stored=STORED, lines=LINES)
def test_upsert_laws(spark, stored, lines):
    stored_df = spark.createDataFrame(
        [(e, d, t, u, c, u - c, "OK" if u == c else "DISCREPANCIA", None, "old", None)
         for (e, d, t), (u, c) in stored.items()], SCHEMA_STORED)
    lines_df = spark.createDataFrame(
        [(i, e, d, t, u, c, u - c, "OK" if u == c else "DISCREPANCIA", None)
         for i, ((e, d, t), u, c) in enumerate(lines)], SCHEMA_LINES)
    once = ctl.control_upsert(stored_df, lines_df, "run", "2025-01-01 08:00:00")
    rows = sorted(map(tuple, once.collect()))
    twice = ctl.control_upsert(once, lines_df, "run", "2025-01-01 08:00:00")
    assert sorted(map(tuple, twice.collect())) == rows
    keys = [r[:3] for r in rows]
    assert len(keys) == len(set(keys)) == len(set(stored) | {k for k, _, _ in lines})
    last = {}
    for i, (k, u, c) in enumerate(lines):
        last[k] = (u, c)
    for r in rows:
        want = last.get(r[:3], stored.get(r[:3]))
        assert (r[3], r[4]) == want and r[5] == r[3] - r[4]
        assert r[8] == ("run" if r[:3] in last else "old")
