"""Both plans of the substring join give the same pairs as a brute-force check."""

from hammerprice.operators.joins import contains_join


def _pairs(df):
    return sorted((r.t, r.k) for r in df.select("t", "k").collect())


def test_contains_join_plans_agree(spark):
    texts = spark.createDataFrame(
        [("KGN 2019",), ("소린 소린",), ("",), (None,), ("abc",), ("GN",), ("x" * 300 + "GN",)], "t string")
    keys = spark.createDataFrame([("GN",), ("KGN",), ("소린",), ("abcd",), ("c",)], "k string")
    want = sorted((t, k) for (t,) in texts.collect() for (k,) in keys.collect() if t is not None and k in t)
    assert _pairs(contains_join(texts, "t", keys, "k")) == want
    assert _pairs(contains_join(texts, "t", keys, "k", max_broadcast_keys=0)) == want


def test_contains_join_with_equal_keys(spark):
    texts = spark.createDataFrame([("a", "GN car"), ("b", "GN car"), ("a", "none")], "g string, t string")
    keys = spark.createDataFrame([("a", "GN"), ("b", "car"), ("b", "zz")], "kg string, k string")
    for limit in (10, 0):
        got = sorted((r.g, r.t, r.k) for r in contains_join(texts, "t", keys, "k", equal=[("g", "kg")],
                                                             max_broadcast_keys=limit).collect())
        assert got == [("a", "GN car", "GN"), ("b", "GN car", "car")]


def test_contains_join_without_keys(spark):
    texts = spark.createDataFrame([("a",), (None,)], "t string")
    assert _pairs(contains_join(texts, "t", spark.createDataFrame([], "k string"), "k")) == []
