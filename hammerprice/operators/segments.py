"""Segmentation of the history: price tier, size class and age segment, their coverage,
candidate key sets scored for price homogeneity, and pooled dynamic segments."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.operators.windows import with_one_row
from hammerprice.session import ensure_checkpoint_dir

PRICE = "winning_price"
SEGMENT_CRITERIA = ["tier", "size_class", "age_segment"]


def segment_labels(results: DataFrame, *others: str) -> DataFrame:
    """result_id and ``others`` with tier (brand median vs quantiles of brand medians), size class and age segment.

    The tiers, one row per brand, are stored, so that the join sees their size and the history stays where it is.
    """
    ensure_checkpoint_dir(results.sparkSession)
    medians = results.groupBy("brand").agg(F.median(PRICE).alias("_bm"))
    cuts = medians.agg(F.percentile("_bm", [0.8, 0.6, 0.4]).alias("_c"))
    tiers = with_one_row(medians, cuts).select(
        "brand", F.when(F.col("_bm") >= F.col("_c")[0], "Luxury").when(F.col("_bm") >= F.col("_c")[1], "Premium")
        .when(F.col("_bm") >= F.col("_c")[2], "Mid-range").otherwise("Economy").alias("tier")).checkpoint()
    newest = results.agg(F.max("year").alias("_newest"))
    cc = F.col("displacement_cc")
    size = (F.when(cc.isNull(), "Unknown").when(cc < 1000, "Mini").when(cc < 1600, "Compact")
            .when(cc < 2000, "Mid-size").when(cc < 3000, "Full-size").otherwise("Large"))
    age = F.col("_newest") - F.col("year")
    age_seg = F.when(age <= 3, "New").when(age <= 7, "Recent").when(age <= 15, "Mature").otherwise("Classic")
    rows = with_one_row(results, newest).join(tiers, "brand", "left")
    return rows.select("result_id", *others, "tier", size.alias("size_class"), age_seg.alias("age_segment"))


def segment_coverage(results: DataFrame, min_samples: int = 30) -> DataFrame:
    labels = segment_labels(results, "brand", "model")
    crit = SEGMENT_CRITERIA + ["brand", "model"]
    long = labels.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("criterion"), F.col(c).alias("category")) for c in crit])).alias("_c")).select("_c.*")
    sizes = long.groupBy("criterion", "category").agg(F.count(F.lit(1)).alias("n"))
    return sizes.groupBy("criterion").agg(
        F.count(F.lit(1)).alias("categories"), F.count_if(F.col("n") >= min_samples).alias("sufficient"),
        F.avg("n").alias("mean_size"), F.min("n").alias("min_size"))


def key_sets() -> list[tuple[str, list[str]]]:
    out = []
    for k in range(1, len(SEGMENT_CRITERIA) + 1):
        for combo in combinations(SEGMENT_CRITERIA, k):
            out.append(("+".join(combo), list(combo)))
    return out


def rank_segmentations(results: DataFrame, min_samples: int = 30, min_cv_rows: int = 5) -> DataFrame:
    """Score = sufficient groups * mean group size / (1 + mean CV over groups of 5+ rows)."""
    rows = segment_labels(results, PRICE)
    sets = key_sets()
    g = rows.groupingSets([[F.col(c) for c in keys] for _, keys in sets], *SEGMENT_CRITERIA).agg(
        F.grouping_id(*SEGMENT_CRITERIA).alias("_gid"), F.count(F.lit(1)).alias("n"),
        F.try_divide(F.stddev_samp(PRICE), F.avg(PRICE)).alias("cv"))
    name = None
    for set_name, keys in sets:
        bits = sum(1 << (len(SEGMENT_CRITERIA) - 1 - i) for i, c in enumerate(SEGMENT_CRITERIA) if c not in keys)
        name = F.when(F.col("_gid") == bits, F.lit(set_name)) if name is None else name.when(
            F.col("_gid") == bits, F.lit(set_name))
    per = g.withColumn("key_set", name).groupBy("key_set").agg(
        F.count_if(F.col("n") >= min_samples).alias("sufficient"), F.avg("n").alias("avg_size"),
        F.avg(F.when(F.col("n") >= min_cv_rows, F.col("cv"))).alias("avg_cv"),
        F.count_if(F.col("n") >= min_cv_rows).alias("_cv_groups"))
    score = F.when(F.col("_cv_groups") == 0, F.lit(0.0)).otherwise(
        F.col("sufficient") * F.col("avg_size") / (1 + F.col("avg_cv")))
    scored = per.withColumn("score", score)
    # Seven key sets: ranking them in one window is bounded.
    return scored.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("score").desc(), F.col("key_set"))).cast("int")).drop("_cv_groups")


def dynamic_segments(results: DataFrame, min_rows: int = 30) -> DataFrame:
    """'brand/model' for large groups; small groups pool per brand, else 'Others'."""
    sizes = results.groupBy("brand", "model").agg(F.count(F.lit(1)).alias("_n"))
    pooled = sizes.filter(F.col("_n") < min_rows).groupBy("brand").agg(F.sum("_n").alias("_pool"))
    seg = sizes.join(pooled, "brand", "left").select(
        "brand", "model",
        F.when(F.col("_n") >= min_rows, F.concat_ws("/", "brand", "model"))
        .when(F.col("_pool") >= min_rows, F.col("brand")).otherwise(F.lit("Others")).alias("segment"))
    return results.join(seg, ["brand", "model"]).select("result_id", "segment")


def compare_segments(results: DataFrame, bins: int = 30) -> DataFrame:
    """Statistics and a 30-bin price histogram per dynamic segment."""
    rows = dynamic_segments(results).join(results.select("result_id", PRICE, "mileage_km", "year"), "result_id")
    stats = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("count"), F.avg(PRICE).alias("mean_price"), F.median(PRICE).alias("median_price"),
        F.stddev_samp(PRICE).alias("std_price"), F.avg("mileage_km").alias("mean_mileage"),
        F.avg("year").alias("mean_year"), F.min(PRICE).alias("_lo"), F.max(PRICE).alias("_hi"))
    j = rows.join(stats.select("segment", "_lo", "_hi"), "segment")
    w = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(w <= 0, F.lit(0)).otherwise(F.least(F.floor((F.col(PRICE) - F.col("_lo")) / w), F.lit(bins - 1)))
    counts = j.groupBy("segment", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("c"))
    grid = stats.select("segment", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    filled = grid.join(counts, ["segment", "bin"], "left").groupBy("segment").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("bin", F.coalesce("c", F.lit(0)).alias("c")))),
                    lambda x: x["c"].cast("long")).alias("bin_counts"))
    return stats.join(filled, "segment").select(
        "segment", "count", "mean_price", "median_price", "std_price",
        F.try_divide(F.col("std_price"), F.col("mean_price")).alias("cv"), "mean_mileage", "mean_year", "bin_counts")
