"""Bid caps: the highest price worth bidding on each scheduled lot.

History is cut to exclude one month, binned into cells of (brand, model, year,
displacement bin, mileage bin), trimmed of each cell's price extremes, and
aggregated to an interpolated price quantile at five levels, from the full cell
to the whole market. Each lot takes the nearest cell within tolerance, else the
first coarser level that has history.

Scale notes: caps come from running counts of rows by price, so a hot key costs one sorted
pass over its distinct prices, which spills, and all option sets share one plan. The
tolerance search is an equi-join on blocks of neighbouring cells, never a join of every lot
with every cell of its model.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hammerprice.config import CAP_OPTION_TYPES, CapOptions
from hammerprice.operators.windows import with_one_row
from hammerprice.session import ensure_checkpoint_dir

CELL = ["brand", "model", "year", "disp_bin", "mile_bin"]
# Grouping levels from the full cell to the whole market, most specific first.
LEVELS = [
    ("cell", CELL),
    ("bmy", ["brand", "model", "year"]),
    ("bm", ["brand", "model"]),
    ("b", ["brand"]),
    ("global", []),
]
LEVEL_NAMES = [name for name, _ in LEVELS]


def exclude_month(df: DataFrame, year: int | None = 2025, month: int | None = 8,
                  date_col: str = "auction_date") -> DataFrame:
    """Drop rows dated in one calendar month; null dates stay. A null year or month disables it."""
    if year is None or month is None:
        return df
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    d = F.col(date_col)
    return df.filter(d.isNull() | (d < F.lit(start)) | (d >= F.lit(end)))


def bin_expr(col: str, width: int | Column) -> Column:
    width = F.lit(width) if isinstance(width, int) else width
    return (F.floor(F.col(col) / width) * width).cast("int")


def with_bins(df: DataFrame, disp_bin: int = 500, mile_bin: int = 5000) -> DataFrame:
    """Add disp_bin = floor(cc / w1) * w1 and mile_bin = floor(km / w2) * w2; null stays null."""
    return df.withColumns({"disp_bin": bin_expr("displacement_cc", disp_bin),
                           "mile_bin": bin_expr("mileage_km", mile_bin)})


def trim_outliers(binned: DataFrame, lower: float = 0.01, upper: float = 0.99,
                  price: str = "winning_price") -> DataFrame:
    """Keep rows whose price lies within its cell's [lower, upper] quantiles, bounds included.

    Rows with a null year or bin are dropped. Cells of one row are kept whole, so a
    two-row cell with different prices loses both rows. Bounds are rounded to 4 decimals
    so a price equal to an interpolated bound is kept whatever the float formula.
    Bounds are aggregated per cell (partial aggregation map-side) and joined back on the
    cell key; adaptive execution broadcasts them when small and splits skewed cells.
    """
    rows = binned.filter(F.col("year").isNotNull() & F.col("disp_bin").isNotNull()
                         & F.col("mile_bin").isNotNull())
    bounds = rows.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("_cell_n"),
        F.percentile(F.col(price), [lower, upper]).alias("_bounds"),
    )
    lo = F.round(F.col("_bounds")[0], 4)
    hi = F.round(F.col("_bounds")[1], 4)
    keep = (F.col("_cell_n") < 2) | ((F.col(price) >= lo) & (F.col(price) <= hi))
    return rows.join(bounds, CELL).filter(keep).drop("_cell_n", "_bounds")


def prepared_history(results: DataFrame, opts: CapOptions = CapOptions()) -> DataFrame:
    """History after month exclusion, binning and (when both clip bounds are set) trimming."""
    hist = with_bins(exclude_month(results, opts.exclude_year, opts.exclude_month),
                     opts.disp_bin, opts.mile_bin)
    if opts.trim:
        return trim_outliers(hist, opts.clip_lower, opts.clip_upper)
    return hist


def _level_name(gid: Column) -> Column:
    # grouping_id bits follow CELL order, most significant first; a set bit means rolled up.
    expr = None
    for name, keys in LEVELS:
        bits = sum(1 << (len(CELL) - 1 - i) for i, c in enumerate(CELL) if c not in keys)
        expr = F.when(gid == bits, F.lit(name)) if expr is None else expr.when(gid == bits, F.lit(name))
    return expr


def cap_levels_multi(history: DataFrame, quantiles: Sequence[float],
                     price: str = "winning_price") -> DataFrame:
    """Quantiles and counts at the five levels in one grouping-sets pass.

    Returns level, the five key columns (null where not in the level), caps (one per
    requested quantile, in order) and cap_n. Groups whose own key holds a null are
    dropped, as a key-wise group-by would.
    """
    sets = [[F.col(c) for c in keys] for _, keys in LEVELS]
    agg = history.groupingSets(sets, *CELL).agg(
        F.grouping_id(*CELL).alias("_gid"),
        F.percentile(F.col(price), list(quantiles)).alias("caps"),
        F.count(F.col(price)).alias("cap_n"),
    )
    return agg.withColumn("level", _level_name(F.col("_gid"))).filter(_own_key_known()).select("level", *CELL, "caps", "cap_n")


def _own_key_known() -> Column:
    """No key of the row's own level is null."""
    return reduce(lambda a, b: a & b, [
        (F.col("level") != name) | reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]) for name, keys in LEVELS if keys])


def cap_levels(results: DataFrame, opts: CapOptions = CapOptions()) -> DataFrame:
    """The opts.quantile price quantile and trade count per level and group."""
    lv = cap_levels_multi(prepared_history(results, opts), [opts.quantile])
    return lv.select("level", *CELL, F.col("caps")[0].alias("cap"), "cap_n")


def nearest_cells(lots: DataFrame, cells: DataFrame, opts: CapOptions = CapOptions()) -> DataFrame:
    """For each binned lot, the nearest cell of its brand and model within tolerance.

    ``lots`` has schedule_id and the CELL columns; ``cells`` the cell-level rows with
    caps and cap_n. Distance is |dyear| + |ddisp|/disp_bin + |dmile|/mile_bin; ties go to
    the larger cap_n, then the lowest (year, disp_bin, mile_bin). Lots of equal cells are looked up once. The places
    around them are shuffled: they are many times more than the lots, too many for a broadcast.
    """
    kd = opts.disp_tol // opts.disp_bin
    km = opts.mile_tol // opts.mile_bin
    own = [F.col(c).alias(f"lot_{c}") for c in CELL]
    probes = (
        lots.select(*CELL).distinct()
        .filter(F.col("year").isNotNull() & F.col("disp_bin").isNotNull() & F.col("mile_bin").isNotNull())
        .withColumn("_dy", F.explode(F.sequence(F.lit(-opts.year_tol), F.lit(opts.year_tol))))
        .withColumn("_dd", F.explode(F.sequence(F.lit(-kd), F.lit(kd))))
        .withColumn("_dm", F.explode(F.sequence(F.lit(-km), F.lit(km))))
        .select(
            *own, "brand", "model",
            (F.col("year") + F.col("_dy")).alias("year"),
            (F.col("disp_bin") + F.col("_dd") * opts.disp_bin).alias("disp_bin"),
            (F.col("mile_bin") + F.col("_dm") * opts.mile_bin).alias("mile_bin"),
            (F.abs(F.col("_dy")) + F.abs(F.col("_dd")) + F.abs(F.col("_dm"))).cast("double").alias("distance"),
        )
    )
    joined = probes.hint("merge").join(cells.select(*CELL, "caps", "cap_n"), CELL)
    nearest = joined.groupBy(*[f"lot_{c}" for c in CELL]).agg(
        F.min(F.struct(
            F.col("distance"), (-F.col("cap_n")).alias("neg_n"), F.col("year"), F.col("disp_bin"),
            F.col("mile_bin"), F.col("caps"), F.col("cap_n"),
        )).alias("b")
    )
    best = (lots.select("schedule_id", *own).hint("merge").join(nearest, [f"lot_{c}" for c in CELL])
            .groupBy("schedule_id").agg(F.min("b").alias("b")))
    return best.select(
        "schedule_id",
        F.col("b.year").alias("cell_year"),
        F.col("b.disp_bin").alias("cell_disp_bin"),
        F.col("b.mile_bin").alias("cell_mile_bin"),
        F.col("b.distance").alias("distance"),
        F.col("b.caps").alias("caps"),
        F.col("b.cap_n").alias("cap_n"),
    )


# Options that decide how the history is cut, binned and trimmed, and those that decide which cells are near.
HISTORY_OPTIONS = ["disp_bin", "mile_bin", "clip_lower", "clip_upper", "exclude_year", "exclude_month"]
NEAR_OPTIONS = ["year_tol", "disp_tol", "mile_tol"]


def option_row(spark: SparkSession, opts: CapOptions) -> DataFrame:
    """One option set as a table with the struct column ``options``."""
    return spark.range(1).select(F.struct(*[F.lit(getattr(opts, k)).cast(t).alias(k) for k, t in CAP_OPTION_TYPES.items()])
                                 .alias("options"))


def numbered_options(options: DataFrame) -> DataFrame:
    """Every different option set with two numbers: sets with the same ``hist_id`` read the history alike, and those
    with the same ``near_id`` also agree on which cells are near."""
    ensure_checkpoint_dir(options.sparkSession)
    history = [F.col(f"options.{k}") for k in HISTORY_OPTIONS]
    near = history + [F.col(f"options.{k}") for k in NEAR_OPTIONS]
    return options.select("options").distinct().withColumns({
        "hist_id": F.dense_rank().over(Window.orderBy(*history)), "near_id": F.dense_rank().over(Window.orderBy(*near))}).checkpoint()


def for_each_set(df: DataFrame, sets: DataFrame, number: str) -> DataFrame:
    """Every row once for each different ``number`` of the option sets, with the options as struct column ``o``.

    The sets travel as one row. Each of them reads all rows, so they are few long before their size matters.
    """
    one_of_each = sets.dropDuplicates([number]).select("hist_id", "near_id", F.col("options").alias("o"))
    return with_one_row(df, one_of_each.agg(F.collect_list(F.struct("*")).alias("_sets"))).select(*df.columns, F.inline("_sets"))


def with_own_bins(df: DataFrame) -> DataFrame:
    """As :func:`with_bins`, with the bin widths of each row's options ``o``."""
    return df.withColumns({"disp_bin": bin_expr("displacement_cc", F.col("o.disp_bin")),
                           "mile_bin": bin_expr("mileage_km", F.col("o.mile_bin"))})


def interpolated(share: Column, n: Column, up_to: Column, price: Column, over: WindowSpec | None = None) -> Column:
    """The quantile ``share`` of a group's ``n`` prices; ``up_to`` counts those that are not above the row's price."""
    place = (n - 1) * share
    below, above = F.floor(place), F.ceil(place)
    low, high = (F.min(F.when(up_to > edge, price)) for edge in (below, above))
    if over is not None:
        low, high = low.over(over), high.over(over)
    return F.when(below == above, low.cast("double")).otherwise((above - place) * low + (place - below) * high)


def with_running_counts(counts: DataFrame, group: list[str]) -> DataFrame:
    """Add ``priced``, the group's number of prices, and ``up_to``, how many of them are not above the row's price."""
    n = F.when(F.col("price").isNotNull(), F.col("n")).otherwise(0)
    whole = Window.partitionBy(*group)
    return counts.withColumns({"priced": F.sum(n).over(whole), "up_to": F.sum(n).over(whole.orderBy("price"))})


def price_counts(results: DataFrame, sets: DataFrame, price: str = "winning_price") -> DataFrame:
    """(hist_id, cell, price, n): :func:`prepared_history` for every option set at once, counted by price."""
    rows = for_each_set(results.select("auction_date", "brand", "model", "year", "displacement_cc", "mileage_km",
                                       F.col(price).alias("price")), sets, "hist_id")
    day = F.col("auction_date")
    excluded = (F.year(day) == F.col("o.exclude_year")) & (F.month(day) == F.col("o.exclude_month"))
    trims = F.col("o.clip_lower").isNotNull() & F.col("o.clip_upper").isNotNull()
    complete = F.col("year").isNotNull() & F.col("disp_bin").isNotNull() & F.col("mile_bin").isNotNull()
    cell = ["hist_id", *CELL]
    counts = (with_own_bins(rows.filter(~F.coalesce(excluded, F.lit(False)))).filter(~trims | complete)
              .groupBy(*cell, "price").agg(F.count(F.lit(1)).alias("n"), F.first("o").alias("o")))
    group = Window.partitionBy(*cell)
    low, high = (F.round(interpolated(F.col(f"o.{k}"), F.col("priced"), F.col("up_to"), F.col("price"), group), 4)
                 for k in ("clip_lower", "clip_upper"))
    bounded = with_running_counts(counts, cell).withColumns({"_n": F.sum("n").over(group), "_low": low, "_high": high})
    return bounded.filter(~trims | (F.col("_n") < 2) | F.col("price").between(F.col("_low"), F.col("_high"))).select(*cell, "price", "n")


def cap_levels_by_set(results: DataFrame, sets: DataFrame) -> DataFrame:
    """The five levels for every way to read the history; ``caps`` maps each quantile asked for to its price."""
    group = ["hist_id", "level", *CELL]
    counts = (price_counts(results, sets)
              .groupingSets([[F.col(c) for c in ["hist_id", "price", *keys]] for _, keys in LEVELS], "hist_id", "price", *CELL)
              .agg(F.grouping_id("hist_id", "price", *CELL).alias("_gid"), F.sum("n").alias("n"))
              .withColumn("level", _level_name(F.col("_gid"))).filter(_own_key_known()))
    quantiles = sets.select("hist_id", F.col("options.quantile").alias("quantile")).distinct()
    caps = (with_running_counts(counts, group).join(quantiles, "hist_id").groupBy(*group, "quantile", "priced")
            .agg(interpolated(F.col("quantile"), F.col("priced"), F.col("up_to"), F.col("price")).alias("cap")))
    return caps.groupBy(*group, F.col("priced").alias("cap_n")).agg(
        F.map_from_entries(F.collect_list(F.struct("quantile", "cap"))).alias("caps"))


def nearest_by_set(lots: DataFrame, cells: DataFrame, sets: DataFrame) -> DataFrame:
    """:func:`nearest_cells` for every option set: schedule_id, near_id, caps and cap_n.

    Cells lie in blocks one bin wider than the tolerance, so a lot looks into three blocks each way, however
    large its tolerance is.
    """
    def steps(df: DataFrame) -> DataFrame:
        widths = {"y": F.col("o.year_tol").cast("long"), "d": F.floor(F.col("o.disp_tol") / F.col("o.disp_bin")),
                  "m": F.floor(F.col("o.mile_tol") / F.col("o.mile_bin"))}
        places = {"y": F.col("year").cast("long"), "d": F.floor(F.col("disp_bin") / F.col("o.disp_bin")),
                  "m": F.floor(F.col("mile_bin") / F.col("o.mile_bin"))}
        return df.withColumns({f"{k}_tol": v for k, v in widths.items()} | places).withColumns(
            {f"{k}_block": F.floor(F.col(k) / (F.col(f"{k}_tol") + 1)) for k in "ydm"})

    blocks = ["near_id", "brand", "model", "y_block", "d_block", "m_block"]
    ways = sets.groupBy("near_id", "hist_id").agg(F.first("options").alias("o"))
    placed = steps(cells.join(ways, "hist_id")).select(*blocks, *[F.col(k).alias(f"cell_{k}") for k in "ydm"], "caps", "cap_n")
    probes = steps(lots)
    for k in "ydm":
        probes = probes.withColumn(f"{k}_block", F.explode(F.array(*[F.col(f"{k}_block") + i for i in (-1, 0, 1)])))
    away = {k: F.abs(F.col(k) - F.col(f"cell_{k}")) for k in "ydm"}
    near = probes.select("schedule_id", *blocks, *"ydm", *[f"{k}_tol" for k in "ydm"]).join(placed, blocks)
    for k in "ydm":
        near = near.filter(away[k] <= F.col(f"{k}_tol"))
    order = F.struct(sum(away.values()), -F.col("cap_n"), "cell_y", "cell_d", "cell_m")
    return near.groupBy("schedule_id", "near_id").agg(F.min_by(F.struct("caps", "cap_n"), order).alias("l_tolerance"))


def caps_by_options(results: DataFrame, schedule: DataFrame, options: DataFrame) -> DataFrame:
    """schedule_id, options, bid_cap, cap_n and cap_level of every lot under every different set in ``options``.

    All sets are rows of one plan: the history is read once, and binned once for each way that the sets ask for. The levels,
    far fewer rows than the history, are stored and then joined once each.
    """
    sets = numbered_options(options)
    levels = cap_levels_by_set(results, sets).checkpoint()
    lots = with_own_bins(for_each_set(schedule.select("schedule_id", "brand", "model", "year", "displacement_cc", "mileage_km"),
                                      sets, "near_id"))
    near = nearest_by_set(lots, levels.filter(F.col("level") == "cell"), sets)
    tagged = lots.join(near, ["schedule_id", "near_id"], "left")
    for name, keys in LEVELS[1:]:
        n = F.col("cap_n") if keys else F.lit(None).cast("long").alias("cap_n")
        own = levels.filter(F.col("level") == name).select("hist_id", *keys, F.struct("caps", n).alias(f"l_{name}"))
        tagged = tagged.join(own, ["hist_id", *keys], "left")
    found = F.coalesce(*[F.when(F.col(f"l_{n}").isNotNull(), F.struct(f"l_{n}.caps", f"l_{n}.cap_n", F.lit(n).alias("cap_level")))
                         for n in ["tolerance", *LEVEL_NAMES[1:]]])
    return tagged.select("schedule_id", "near_id", found.alias("c")).join(sets.select("near_id", "options"), "near_id").select(
        "schedule_id", "options", F.col("c.caps")[F.col("options.quantile")].alias("bid_cap"), F.col("c.cap_n").alias("cap_n"),
        F.coalesce("c.cap_level", F.lit("global")).alias("cap_level"))


def bid_caps(results: DataFrame, schedule: DataFrame, opts: CapOptions = CapOptions()) -> DataFrame:
    """Every scheduled lot with bid_cap, cap_n and cap_level under one option set."""
    caps = caps_by_options(results, schedule, option_row(results.sparkSession, opts)).drop("options")
    return schedule.join(caps, "schedule_id", "left")
