import statistics

import pytest
from pyspark.sql import functions as F
from hammerprice.operators import segments as seg
from hammerprice.plans import features as fjobs
from hammerprice.plans import segments as sjobs
from tests.helpers import assert_matches_sql, data_root


@pytest.mark.parametrize("mod,name", [(sjobs, "segment_labels"), (sjobs, "dynamic_segments"),
                                      (fjobs, "calendar_age_features"), (fjobs, "category_crosses"),
                                      (fjobs, "collapse_rare"), (fjobs, "time_split"), (fjobs, "quantile_bins")])
def test_matches_reference_sql(spark, mod, name):
    root = data_root()
    assert_matches_sql(getattr(mod, name)(spark, root), getattr(mod, name.upper() + "_SQL"), root)


def test_dynamic_pooling(spark):
    rows = ([("A", "x")] * 40 + [("A", "y")] * 20 + [("A", "z")] * 15 + [("B", "x")] * 5)
    df = spark.createDataFrame([(i, b, m) for i, (b, m) in enumerate(rows)], "result_id long, brand string, model string")
    got = {r.segment: r.c for r in seg.dynamic_segments(df).groupBy("segment").agg(F.count("*").alias("c")).collect()}
    assert got == {"A/x": 40, "A": 35, "Others": 5}


def test_rank_segmentations_and_coverage(spark):
    root = data_root()
    r = sjobs.rank_segmentations(spark, root).collect()
    assert len(r) == 7 and sorted(x["rank"] for x in r) == list(range(1, 8))
    cov = {x.criterion: x for x in sjobs.segment_coverage(spark, root).collect()}
    assert set(cov) == {"tier", "size_class", "age_segment", "brand", "model"}
    cmp = sjobs.compare_segments(spark, root).collect()
    assert all(len(x.bin_counts) == 30 and sum(x.bin_counts) == x["count"] for x in cmp)


def test_winsorized_and_label_codes(spark):
    root = data_root("sf0.001")
    w = fjobs.winsorized_features(spark, root)
    b = w.agg(F.min("km_w"), F.max("km_w"), F.min("annual_km")).first()
    assert b[0] <= b[1] and b[2] >= 0
    codes = fjobs.label_encode(spark, root).collect()
    per = {}
    for c in codes:
        per.setdefault(c.column, []).append((c.value, c.code))
    for col, vals in per.items():
        assert [code for _, code in sorted(vals, key=lambda v: v[0].encode())] == list(range(len(vals)))


@pytest.mark.parametrize("query", [seg.segment_labels, seg.segment_coverage, seg.rank_segmentations])
def test_history_is_not_shuffled_for_its_segments(spark, query):
    results = spark.read.parquet(f"{data_root('sf0.001')}/auction_results.parquet")
    plan = query(results)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [step for step in plan if "Aggregate [brand" in step or ("Join" in step and "(result_id" in step)]
