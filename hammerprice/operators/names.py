"""Name normalisation: canonical brand, model and vehicle class from free listing text.

Dictionaries (brand aliases, model aliases, model classes) are small fixed-size
tables; their order is the row order of their files. Listing texts are reduced to
distinct values first, each is searched once for all dictionary keys it contains
(longest key wins, then the earliest dictionary position), and the result is joined back to
the rows. The work grows with the length of the distinct texts, not with the dictionary.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.functions.text import collapse_spaces, match_key, strip
from hammerprice.operators.joins import contains_join
from hammerprice.session import ensure_checkpoint_dir

UNCLASSIFIED = "미분류"
# Stands in for a null text or hint in join keys, so null keys still find their match rows.
NULL_KEY = "\u0000"


def hint_join_key(c: Column) -> Column:
    return F.coalesce(c, F.lit(NULL_KEY))


def trimmed_or_null(c: Column, nan_is_blank: bool = False) -> Column:
    """Text with surrounding white space removed; null when blank (or 'nan' if asked)."""
    t = strip(c)
    cond = t == ""
    if nan_is_blank:
        cond = cond | (F.lower(t) == "nan")
    return F.when(cond, F.lit(None).cast("string")).otherwise(t)


def with_row_order(df: DataFrame, col: str = "_row") -> DataFrame:
    """Attach the physical row order of a Parquet table as a sortable struct."""
    return df.withColumn(col, F.struct(F.col("_metadata.file_name").alias("f"),
                                       F.col("_metadata.row_index").alias("i")))


def _expanded(entries: DataFrame, target: list[str]) -> DataFrame:
    """Aliases plus each target's own name just before its first listed alias, with
    zero-based positions over the expanded sequence."""
    w_all = Window.orderBy("_row")
    rows = entries.withColumn("_rank", F.row_number().over(w_all) - 1)
    first = rows.groupBy(*target).agg(F.min("_rank").alias("_first"))
    first = first.withColumn("_before", F.row_number().over(Window.orderBy("_first")) - 1)
    # Own names sit before their target's first row; every row shifts by the own names before it.
    own = first.select(*target, (F.col("_first") + F.col("_before")).alias("pos"),
                       F.col(target[-1]).alias("alias"))
    shifted = rows.join(first.select("_first", "_before"), rows["_rank"] >= first["_first"]) \
        .groupBy(*target, "alias", "_rank").agg(F.count(F.lit(1)).alias("_shift")) \
        .select(*target, "alias", (F.col("_rank") + F.col("_shift")).alias("pos"))
    return own.unionByName(shifted)


def alias_entries(brand_aliases: DataFrame, model_aliases: DataFrame) -> DataFrame:
    """Expanded dictionary entries: kind, brand, model, raw alias, alias_key, pos."""
    b = _expanded(with_row_order(brand_aliases), ["brand"]).withColumn("model", F.lit(None).cast("string")) \
        .withColumn("kind", F.lit("brand"))
    m = _expanded(with_row_order(model_aliases), ["brand", "model"]).withColumn("kind", F.lit("model"))
    return b.unionByName(m).withColumn("alias_key", match_key(F.col("alias")))


def alias_tables(brand_aliases: DataFrame, model_aliases: DataFrame) -> DataFrame:
    """One row per (kind, alias_key): first position, last target, key length."""
    e = alias_entries(brand_aliases, model_aliases).filter(F.col("alias_key") != "")
    return e.groupBy("kind", "alias_key").agg(
        F.min("pos").cast("int").alias("pos"),
        F.max_by(F.struct("brand", "model"), "pos").alias("_t"),
    ).select("kind", "alias_key", F.col("_t.brand").alias("brand"), F.col("_t.model").alias("model"), "pos",
             F.length("alias_key").alias("len"))


def match_brand_keys(texts: DataFrame, keys: DataFrame, text_col: str = "text") -> DataFrame:
    """For distinct texts, the brand with the longest contained alias key (ties: lowest pos)."""
    brand_keys = keys.filter(F.col("kind") == "brand").select("alias_key", "brand", "pos", "len")
    t = texts.select(text_col).distinct().withColumn("_k", match_key(F.col(text_col)))
    hits = contains_join(t, "_k", brand_keys, "alias_key")
    best = hits.groupBy(text_col).agg(F.min(F.struct(-F.col("len"), F.col("pos"), F.col("brand"),
                                                     F.col("alias_key"))).alias("_b"))
    return t.join(best, text_col, "left").select(
        text_col, F.col("_b.brand").alias("brand"), F.col("_b.alias_key").alias("alias_key"))


def match_model_keys(pairs: DataFrame, keys: DataFrame, model_aliases: DataFrame) -> DataFrame:
    """For distinct (name_text, hint_brand) pairs, the model by longest contained alias key,
    searching the hinted brand's models first (ties: model listed first), then all model keys."""
    ensure_checkpoint_dir(pairs.sparkSession)
    entries = _expanded(with_row_order(model_aliases), ["brand", "model"]).withColumn(
        "alias_key", match_key(F.col("alias"))).filter(F.col("alias_key") != "").checkpoint()
    model_order = entries.groupBy("brand", "model").agg(F.min("pos").alias("_morder"))
    in_brand = entries.join(model_order, ["brand", "model"]).select(
        F.col("brand").alias("hint_brand"), "model", "alias_key", F.length("alias_key").alias("len"), "_morder")
    p = pairs.select("name_text", "hint_brand").distinct().withColumns({
        "_k": match_key(F.col("name_text")), "_hb": hint_join_key(F.col("hint_brand")),
        "_nt": F.coalesce(F.col("name_text"), F.lit(NULL_KEY))})
    hb = contains_join(p, "_k", in_brand, "alias_key", equal=[("hint_brand", "hint_brand")]) \
        .drop(in_brand["hint_brand"])
    best_b = hb.groupBy("_nt", "_hb").agg(
        F.min(F.struct(-F.col("len"), F.col("_morder"), F.col("model"))).alias("_b"))
    gkeys = keys.filter(F.col("kind") == "model").select("alias_key", "brand", "model", "pos", "len")
    hg = contains_join(p, "_k", gkeys, "alias_key")
    best_g = hg.groupBy("_nt", "_hb").agg(
        F.min(F.struct(-F.col("len"), F.col("pos"), F.col("brand"), F.col("model"))).alias("_g"))
    j = p.join(best_b, ["_nt", "_hb"], "left").join(best_g, ["_nt", "_hb"], "left")
    in_b = F.col("_b").isNotNull()
    return j.select(
        "name_text", "hint_brand",
        F.when(in_b, F.col("hint_brand")).otherwise(F.col("_g.brand")).alias("brand"),
        F.when(in_b, F.col("_b.model")).otherwise(F.col("_g.model")).alias("model"),
        F.when(in_b, F.lit("brand")).when(F.col("_g").isNotNull(), F.lit("global")).alias("scope"),
    )


def class_table(model_classes: DataFrame) -> DataFrame:
    """model -> vehicle_class, the last row of a repeated model winning."""
    return with_row_order(model_classes).groupBy("model").agg(
        F.max_by("vehicle_class", "_row").alias("vehicle_class"))


def vehicle_class(models: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Class of each distinct model string; '미분류' when unknown. Exact, brand-free."""
    classes = class_table(model_classes)
    return models.select("model").distinct().join(F.broadcast(classes), "model", "left").select(
        "model", F.coalesce("vehicle_class", F.lit(UNCLASSIFIED)).alias("vehicle_class"))


def column_hint_text(brand_hint: Column) -> Column:
    """The brand column counts as a hint only when non-blank and not 'nan'."""
    return trimmed_or_null(brand_hint, nan_is_blank=True)


def normalize_names(raw: DataFrame, brand_aliases: DataFrame, model_aliases: DataFrame,
                    model_classes: DataFrame) -> DataFrame:
    """Raw listing rows with canonical brand, model and vehicle_class added.

    The dictionary keys and the brands found are stored, as several joins read them.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    keys = alias_tables(brand_aliases, model_aliases).checkpoint()
    rows = raw.withColumn("_hint_text", F.when(column_hint_text(F.col("brand_hint")).isNotNull(), F.col("brand_hint")))
    texts = rows.select(F.col("_hint_text").alias("text")).unionByName(rows.select(F.col("name_text").alias("text"))) \
        .filter(F.col("text").isNotNull())
    brands = match_brand_keys(texts, keys).select("text", "brand").checkpoint()
    rows = (rows.join(brands.select(F.col("text").alias("_hint_text"), F.col("brand").alias("_col_hint")),
                      "_hint_text", "left")
            .join(brands.select(F.col("text").alias("name_text"), F.col("brand").alias("_text_hint")),
                  "name_text", "left")
            .withColumn("hint_brand", F.coalesce("_col_hint", "_text_hint")))
    pairs = rows.select("name_text", "hint_brand")
    models = match_model_keys(pairs, keys, model_aliases).select(
        F.coalesce(F.col("name_text"), F.lit(NULL_KEY)).alias("_nt"), hint_join_key(F.col("hint_brand")).alias("_hb"),
        F.col("brand").alias("_m_brand"), F.col("model").alias("_m_model"))
    rows = rows.withColumns({"_nt": F.coalesce(F.col("name_text"), F.lit(NULL_KEY)),
                             "_hb": hint_join_key(F.col("hint_brand"))}).join(models, ["_nt", "_hb"], "left")
    rows = rows.withColumn("brand", F.when(F.col("_m_model").isNotNull(), F.col("_m_brand")).otherwise(F.col("_col_hint"))) \
        .withColumn("model", F.col("_m_model"))
    classes = class_table(model_classes)
    rows = rows.join(F.broadcast(classes), "model", "left").withColumn(
        "vehicle_class", F.coalesce("vehicle_class", F.lit(UNCLASSIFIED)))
    return rows.drop("_hint_text", "_col_hint", "_text_hint", "hint_brand", "_m_brand", "_m_model", "_nt", "_hb")


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(col: Column) -> Column:
    """Unicode NFC normal form, which Spark SQL has no function for (Arrow-batched)."""
    return F.pandas_udf(_nfc_series, "string")(col)


def fuzzy_names(texts: DataFrame, model_aliases: DataFrame, agg: str = "mean") -> DataFrame:
    """Best model per distinct trimmed text by similarity among contained raw aliases.

    A contained alias of length a in a text of length t scores 200 * a / (a + t), which is
    the edit-based ratio when the alias is a substring. Candidates are scored by the mean
    (or max) over their contained aliases; ties go to the model entry listed first.
    """
    t = texts.select(strip(F.col("name_text")).alias("_t")).filter(F.col("_t").isNotNull()).distinct() \
        .withColumn("_n", nfc(F.col("_t")))
    ordered = with_row_order(model_aliases)
    entry_order = ordered.groupBy("brand", "model").agg(F.min("_row").alias("_order"))
    aliases = ordered.select("brand", "model", nfc(F.col("alias")).alias("_a")).filter(F.col("_a") != "") \
        .join(entry_order, ["brand", "model"])
    hits = contains_join(t, "_n", aliases, "_a").withColumn(
        "_s", F.lit(200.0) * F.length("_a") / (F.length("_a") + F.length("_n")))
    score = F.avg("_s") if agg == "mean" else F.max("_s")
    per = hits.groupBy("_t", "brand", "model", "_order").agg(score.alias("score"))
    best = per.groupBy("_t").agg(F.min(F.struct(-F.col("score"), F.col("_order"), F.col("brand"),
                                                F.col("model"), F.col("score"))).alias("_b"))
    return t.join(best, "_t", "left").select(
        F.col("_t").alias("text"), F.col("_b.brand").alias("brand"), F.col("_b.model").alias("model"),
        F.col("_b.score").alias("score"))


def clean_text_columns(raw: DataFrame) -> DataFrame:
    """Match keys and tidy labels of the raw listing text columns."""
    return raw.select(
        "file_name", "row_no",
        match_key(F.col("name_text")).alias("name_key"),
        match_key(F.col("brand_hint")).alias("hint_key"),
        collapse_spaces(F.col("name_text")).alias("name_clean"),
        trimmed_or_null(F.col("brand_hint"), nan_is_blank=True).alias("hint"),
        trimmed_or_null(F.col("color")).alias("color_clean"),
    ).dropDuplicates(["file_name", "row_no"])
