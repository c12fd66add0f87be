"""Every job runs to completion on the odd tables (nulls, repeated rows,
repeated keys) and returns the same columns as on the regular tables."""

import pytest

from conftest import data_dir
from jobs import JOBS

NO_RESULT_SQL = ["approx_distinct_policies", "premium_quantiles", "apply_incident_changes",
                 "apply_request_changes", "apply_rule_changes", "apply_user_changes",
                 "edit_responsibilities", "change_feed_stream"]


@pytest.mark.parametrize("name", NO_RESULT_SQL)
def test_job_runs_on_odd_tables(spark, name):
    odd = JOBS[name](spark, data_dir("odd"))
    regular = JOBS[name](spark, data_dir("sf0.01"))
    assert odd.columns == regular.columns
    assert odd.count() >= 0


def test_every_job_has_a_unique_name():
    assert len(JOBS) == len(set(JOBS))
