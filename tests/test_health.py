import datetime as dt

import pytest

from hammerprice.operators import health
from hammerprice.plans import health as jobs
from tests.helpers import assert_matches_sql, data_root


@pytest.mark.parametrize("name", ["partition_health", "health_summary"])
def test_matches_reference_sql(spark, name):
    root = data_root()
    assert_matches_sql(getattr(jobs, name)(spark, root), getattr(jobs, name.upper() + "_SQL"), root)


def test_statuses_hand_case(spark):
    d = dt.date(2025, 1, 10)
    files = spark.createDataFrame(
        [("a", d, 500, 10, 5), ("a", d, 500, 10, 5),          # a repeated row counts once
         ("a", d - dt.timedelta(days=1), 500, 1, 5),           # header only: fail
         ("b", d, 0, 0, 0), ("b", d - dt.timedelta(days=1), 10, 0, 9)],
        "site string, dt date, csv_size long, csv_line_count long, log_size long")
    got = {(r.site, r.dt): r.status for r in health.partition_health(files, d, 3).collect()}
    assert got == {("a", d): "pass", ("a", d - dt.timedelta(days=1)): "fail", ("a", d - dt.timedelta(days=2)): "miss",
                   ("b", d): "miss", ("b", d - dt.timedelta(days=1)): "fail", ("b", d - dt.timedelta(days=2)): "miss"}
    summary = {r.site: (r["pass"], r.fail, r.miss, r.statuses)
               for r in health.health_summary(health.partition_health(files, d, 3)).collect()}
    assert summary["a"] == (1, 1, 1, ["miss", "fail", "pass"])
    assert summary["ALL"] == (1, 2, 3, [])
