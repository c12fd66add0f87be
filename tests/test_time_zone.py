"""Wall-clock results do not depend on the session time zone, also for
times that fall in a daylight-saving gap."""

import datetime as dt

import pytest
from cuadra.functions.dates import wall_text, whole_days
from jobs import JOBS

ZONE_SENSITIVE = ["attention_time_trend", "incident_age", "export_incidents", "export_rules",
                  "time_stamped_ids", "remediation_rate", "late_arrivals", "stale_pending_controls"]


@pytest.fixture()
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def test_gap_times_keep_their_wall_clock(new_york):
    df = new_york.createDataFrame([(dt.datetime(2023, 3, 12, 2, 29, 10, 500000), dt.datetime(2023, 3, 13, 1, 0))],
                                  "a timestamp_ntz, b timestamp_ntz")
    row = df.select(wall_text("a", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"),
                    whole_days("a", "b").alias("d"), whole_days("b", "a").alias("back")).first()
    assert row["t"] == "2023-03-12 02:29:10.500000"
    assert (row["d"], row["back"]) == (0, 0)
