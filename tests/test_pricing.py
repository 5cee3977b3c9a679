import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import functions as F

from hammerprice.config import CAP_OPTION_TYPES, CapOptions
from hammerprice.operators import pricing
from hammerprice.plans import pricing as jobs
from hammerprice.sources.tables import Tables
from tests.helpers import assert_matches_sql, data_root


@pytest.mark.parametrize("name", ["exclude_month", "binned_cells", "trim_outliers", "cap_levels",
                                  "nearest_price_cell", "bid_caps", "upcoming_lots"])
def test_matches_reference_sql(spark, name):
    root = data_root()
    sdf = getattr(jobs, name)(spark, root)
    assert_matches_sql(sdf, getattr(jobs, name.upper() + "_SQL"), root)


def _hist(spark, prices, **kw):
    rows = [(i, kw.get("brand", "B"), kw.get("model", "M"), 2020, 1600, 30000, p, "h", dt.date(2024, 1, 1))
            for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "result_id long, brand string, model string, year int, displacement_cc int, "
                                       "mileage_km int, winning_price long, auction_house string, auction_date date")


def test_trim_cases(spark):
    def kept(prices):
        df = pricing.with_bins(_hist(spark, prices))
        return sorted(r.winning_price for r in pricing.trim_outliers(df).collect())
    assert kept([100]) == [100]
    assert kept([100, 200]) == []
    assert kept([100, 100]) == [100, 100]
    assert kept([100, 200, 300, 400, 500]) == [200, 300, 400]


def test_cap_of_trimmed_cell(spark):
    lv = pricing.cap_levels(_hist(spark, [100, 200, 300, 400, 500])).filter("level = 'cell'").collect()
    assert len(lv) == 1 and abs(lv[0].cap - 370.0) < 1e-9 and lv[0].cap_n == 3


def test_fallback_levels(spark):
    hist = _hist(spark, [100, 120, 140])
    sched = spark.createDataFrame(
        [(1, "L1", "B", "M", 2020, 1600, 30000), (2, "L2", "B", "X", 2020, 1600, 30000),
         (3, "L3", "Z", "M", 2020, 1600, 30000), (4, "L4", "B", "M", 2010, 1600, 30000)],
        "schedule_id long, listing_id string, brand string, model string, year int, displacement_cc int, "
        "mileage_km int")
    got = {r.schedule_id: (r.cap_level, r.cap_n) for r in pricing.bid_caps(hist, sched).collect()}
    # Trimming keeps only the middle price of 100, 120, 140.
    assert got == {1: ("tolerance", 1), 2: ("b", 1), 3: ("global", None), 4: ("bm", 1)}


def test_nearest_prefers_larger_count_then_lower_year(spark):
    cells = spark.createDataFrame(
        [("B", "M", 2019, 1500, 30000, [1.0], 3), ("B", "M", 2021, 1500, 30000, [2.0], 5)],
        "brand string, model string, year int, disp_bin int, mile_bin int, caps array<double>, cap_n long")
    lots = spark.createDataFrame([(1, "B", "M", 2020, 1500, 30000)],
                                 "schedule_id long, brand string, model string, year int, disp_bin int, mile_bin int")
    r = pricing.nearest_cells(lots, cells).collect()[0]
    assert (r.cell_year, r.cap_n) == (2021, 5)
    cells2 = cells.withColumn("cap_n", F.lit(4).cast("long"))
    r2 = pricing.nearest_cells(lots, cells2).collect()[0]
    assert r2.cell_year == 2019


def test_options_change_result(spark):
    root = data_root("sf0.001")
    a = jobs.bid_caps(spark, root).agg(F.sum("bid_cap")).first()[0]
    b = jobs.bid_caps(spark, root, CapOptions(quantile=0.5)).agg(F.sum("bid_cap")).first()[0]
    assert a > b


def test_backtest_covers_the_held_out_month(spark):
    root = data_root("sf0.001")
    rows = jobs.bid_cap_backtest(spark, root).collect()
    month = spark.read.parquet(f"{root}/auction_results.parquet").filter("date_format(auction_date, 'yyyyMM') = '202508'")
    assert sum(r.lots for r in rows) == month.count() > 0
    assert all(r.win_rate == r.won_lots / r.lots and (r.mean_margin is None) == (r.won_lots == 0) for r in rows)


def test_caps_of_several_option_sets_at_once(spark):
    """Each set's near cells are those that the search for a single set finds."""
    t = Tables(spark, data_root("sf0.001"))
    sets = [CapOptions(), CapOptions(quantile=0.5), CapOptions(quantile=0.3, disp_bin=300, mile_bin=7000, year_tol=1, clip_lower=None),
            CapOptions(exclude_month=None, mile_tol=2_000_000_000, year_tol=0)]
    options = reduce(lambda a, b: a.union(b), [pricing.option_row(spark, o) for o in [*sets, sets[0]]])
    caps = pricing.caps_by_options(t.auction_results, t.auction_schedule, options).select("*", "options.*").collect()
    assert len(caps) == len(sets) * t.auction_schedule.count()
    for opts in sets[:3]:
        levels = pricing.cap_levels_multi(pricing.prepared_history(t.auction_results, opts), [opts.quantile])
        lots = pricing.with_bins(t.auction_schedule, opts.disp_bin, opts.mile_bin)
        near = pricing.nearest_cells(lots, levels.filter(F.col("level") == "cell"), opts).collect()
        got = {r.schedule_id: (r.bid_cap, r.cap_n) for r in caps
               if r.cap_level == "tolerance" and all(r[k] == getattr(opts, k) for k in CAP_OPTION_TYPES)}
        assert near and got == {r.schedule_id: (r.caps[0], r.cap_n) for r in near}


def test_places_around_lots_are_not_broadcast(spark, capsys):
    keys = "brand string, model string, year int, disp_bin int, mile_bin int"
    lots = spark.createDataFrame([(i, "B", "M", 2020, 1500, 30000) for i in (1, 2, 2, None)] + [(3, "B", None, 2020, 1500, 30000)],
                                 f"schedule_id long, {keys}")
    cells = spark.createDataFrame([("B", "M", 2021, 1500, 30000, [5.0], 2), ("B", "M", 2020, 2000, 30000, [6.0], 3)],
                                  f"{keys}, caps array<double>, cap_n long")
    near = pricing.nearest_cells(lots, cells)
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted((r.schedule_id or 0, r.distance, r.caps[0]) for r in near.collect()) == [(i, 1.0, 6.0) for i in (0, 1, 2)]
