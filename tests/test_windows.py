import random

from pyspark.sql import functions as F

from hammerprice.operators.windows import global_running_total, prefix_join, top_k_per_group


def test_global_running_total_matches_python(spark):
    rng = random.Random(7)
    vals = [(i, rng.randint(1, 50)) for i in range(300)]
    df = spark.createDataFrame(vals, "id long, v long")
    got = {r.id: (r.running_total, r.pos) for r in
           global_running_total(df, [F.col("v"), F.col("id")], "v", partitions=5).collect()}
    acc = 0
    for p, (i, v) in enumerate(sorted(vals, key=lambda x: (x[1], x[0])), 1):
        acc += v
        assert got[i] == (acc, p)


def test_running_total_of_many_rows_with_other_columns(spark):
    n = 300_000
    rows = spark.range(n).select("id", F.lit(2).alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    got = global_running_total(rows.orderBy("note"), ["id"], "v")
    assert got.filter("pos = id + 1 and running_total = 2 * pos").select("note").distinct().count() == n


def test_prefix_join_equals_comparison_join(spark):
    rng = random.Random(11)
    vals = [(i, rng.randint(1, 20)) for i in range(500)]
    df = global_running_total(spark.createDataFrame(vals, "id long, v long"), [F.col("v"), F.col("id")], "v",
                              out="tot", partitions=4)
    totals = sorted(r.tot for r in df.collect())
    # Limits below the first total, equal to a total, between totals, past the end, and null.
    limits = [0, totals[0], totals[100], totals[100] + 1, totals[-1] + 5, None, totals[37]]
    probes = spark.createDataFrame([(f"p{i}", x) for i, x in enumerate(limits)], "pid string, lim long")
    for block in (1, 7, 64, 10_000):
        got = sorted((r.pid, r.id) for r in prefix_join(df, "tot", "pos", probes, "lim", block).collect())
        want = sorted((r.pid, r.id) for r in probes.join(df, F.col("tot") <= F.col("lim")).collect())
        assert got == want, block


def test_top_k_per_group_with_hot_key(spark):
    rows = [("hot", i, i % 13) for i in range(400)] + [("cold", i, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = top_k_per_group(df.withColumn("k", F.lit(5)), ["g"], [F.col("v"), F.col("id")], "k", salt_col="id")
    hot = sorted((r.v, r.id) for r in got.filter("g = 'hot'").collect())
    assert hot == sorted((v, i) for _, i, v in rows if _ == "hot")[:5]
    assert got.filter("g = 'cold'").count() == 3
