"""Daily and monthly figures equal those of registers rebuilt for the day or month."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from cuadra.operators import changes as chg
from cuadra.operators import metrics
from cuadra.plans.history import extend_daily_series, run_owner_backlog_trend
from cuadra.sources import registers as reg
from cuadra.sources.tables import Tables


def _rebuilt(t, end):
    """Both registers after every change before ``end``, in the order of arrival."""
    order = Window.orderBy("received_at", "change_id")
    changes = t.register_changes.filter(F.col("received_at") < F.lit(str(end)).cast("timestamp_ntz"))
    changes = changes.withColumn("change_id", F.row_number().over(order).cast("long"))
    return (chg.apply_keyed(chg.REQUESTS, reg.conform_requests(t.work_requests), changes),
            chg.apply_keyed(chg.INCIDENTS, reg.conform_incidents(t.incidents), changes))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_days_match_rebuilt_registers(spark, name):
    t = Tables(spark, data_dir(name))
    series = {r.dia: tuple(r)[1:] for r in extend_daily_series(spark, data_dir(name)).collect()}
    days = sorted(series)
    assert len(days) == (days[-1] - days[0]).days + 1
    for day in {days[0], days[len(days) // 3], days[len(days) // 2], days[-1]}:
        requests, incidents = _rebuilt(t, day + dt.timedelta(days=1))
        kpis = metrics.dashboard_kpis(requests["snapshot"], incidents["snapshot"], f"{day} 12:00:00").first()
        opened = incidents["snapshot"].filter(metrics.open_incident()).count()
        assert series[day][:4] == (kpis[0], kpis[1], opened, kpis[2]), day
    applied = sum(r["stats"].agg(F.sum("applied")).first()[0] or 0 for r in _rebuilt(t, days[-1] + dt.timedelta(days=1)))
    assert sum(row[4] for row in series.values()) == applied


def test_series_grows_in_parts(spark, sf001, tmp_path):
    whole = sorted(map(tuple, extend_daily_series(spark, sf001).collect()))
    days = [row[0] for row in whole]
    target = str(tmp_path / "series")
    for until in (days[0], days[1], days[60], None):
        extend_daily_series(spark, sf001, target, until)
    assert sorted(map(tuple, extend_daily_series(spark, sf001, target).collect())) == whole


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_backlog_matches_rebuilt_register(spark, name):
    t = Tables(spark, data_dir(name))
    rows = run_owner_backlog_trend(spark, data_dir(name)).collect()
    months = sorted({r.mes for r in rows})
    for month in (months[0], months[-1]):
        start = dt.date.fromisoformat(f"{month}-01")
        snapshot = _rebuilt(t, (start + dt.timedelta(days=32)).replace(day=1))[0]["snapshot"]
        owners = snapshot.filter(metrics.open_request() & (F.col("id_responsable") != "")).groupBy("id_responsable").count()
        assert {r.responsable: r.abiertos for r in rows if r.mes == month and r.abiertos} == {r[0]: r[1] for r in owners.collect()}
    by_key = {(r.responsable, r.mes): r for r in rows}
    for r in rows:
        if r.mes == months[0]:
            assert r.cambio is None
        else:
            assert r.cambio == r.abiertos - by_key[r.responsable, months[months.index(r.mes) - 1]].abiertos
