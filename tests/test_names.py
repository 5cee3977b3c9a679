import pytest
from pyspark.sql import functions as F

from hammerprice.operators import names
from hammerprice.plans import names as jobs
from tests.helpers import assert_matches_sql, data_root


@pytest.mark.parametrize("name", ["vehicle_class", "clean_text_columns"])
def test_matches_reference_sql(spark, name):
    root = data_root()
    assert_matches_sql(getattr(jobs, name)(spark, root), getattr(jobs, name.upper() + "_SQL"), root)


def _dicts(spark, tmp_path, brands, models, classes):
    paths = {}
    for name, rows, schema in [("b", brands, "brand string, alias string, ord int"),
                               ("m", models, "brand string, model string, alias string, ord int"),
                               ("c", classes, "model string, vehicle_class string")]:
        p = str(tmp_path / name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(p)
        paths[name] = spark.read.parquet(p)
    return paths["b"], paths["m"], paths["c"]


def test_longest_brand_alias_wins(spark, tmp_path):
    b, m, _ = _dicts(spark, tmp_path, [("GN", "GN", 0), ("KGN", "KGN", 0)], [("KGN", "토레", "토레", 0)], [])
    keys = names.alias_tables(b, m)
    texts = spark.createDataFrame([("kgn torres",), ("g n",), ("없음",)], "text string")
    got = {r.text: r.brand for r in names.match_brand_keys(texts, keys).collect()}
    assert got == {"kgn torres": "KGN", "g n": "GN", "없음": None}


def test_alias_positions_and_repeats(spark, tmp_path):
    b, m, _ = _dicts(spark, tmp_path, [("A", "A", 0), ("A", "AX", 1), ("B", "B", 0), ("B", "AX", 9), ("A", "", 9)],
                     [("A", "m1", "M1", 0)], [])
    keys = {(r.kind, r.alias_key): (r.brand, r.pos) for r in names.alias_tables(b, m).collect()}
    # Expanded order: A(own) A AX B(own) B AX ''; repeats keep the first position and the last target.
    assert keys[("brand", "A")] == ("A", 0)
    assert keys[("brand", "AX")] == ("B", 2)
    assert keys[("brand", "B")] == ("B", 3)
    assert ("brand", "") not in keys


def test_normalize_rules(spark, tmp_path):
    b, m, c = _dicts(spark, tmp_path,
                     [("한울", "한울", 0), ("한울", "HANUL", 1), ("대륙", "대륙", 0)],
                     [("한울", "소린", "소린", 0), ("한울", "소린", "SORIN", 1), ("대륙", "라온", "라온", 0)],
                     [("소린", "준중형"), ("소린", "중형")])
    raw = spark.createDataFrame([
        ("f", 1, "s", "hanul", "sorin 2.0"),
        ("f", 2, "s", None, "대륙 없는차"),
        ("f", 3, "s", "한울", "없는차"),
        ("f", 4, "s", "대륙", "라온 SORIN"),
        ("f", 5, "s", "nan", None),
    ], "file_name string, row_no int, source string, brand_hint string, name_text string")
    got = {r.row_no: (r.brand, r.model, r.vehicle_class)
           for r in names.normalize_names(raw, b, m, c).collect()}
    assert got[1] == ("한울", "소린", "중형")
    assert got[2] == (None, None, "미분류")
    assert got[3] == ("한울", None, "미분류")
    # Within the hinted brand the model is found first, even if a longer key exists elsewhere.
    assert got[4] == ("대륙", "라온", "미분류")
    assert got[5] == (None, None, "미분류")


def test_fuzzy_score(spark, tmp_path):
    _, m, _ = _dicts(spark, tmp_path, [], [("X", "K5", "K5", 0), ("X", "K7", "K7", 0)], [])
    texts = spark.createDataFrame([("K5 2.0",), ("nothing",)], "name_text string")
    got = {r.text: (r.model, r.score) for r in names.fuzzy_names(texts, m).collect()}
    assert got["K5 2.0"][0] == "K5" and abs(got["K5 2.0"][1] - 50.0) < 1e-9
    assert got["nothing"] == (None, None)


def test_jobs_run(spark):
    root = data_root()
    n = jobs.normalize_listing_names(spark, root)
    raw = spark.read.parquet(f"{root}/raw_listings.parquet").dropDuplicates(["file_name", "row_no"])
    assert n.count() == raw.count()
    assert n.filter(F.col("model").isNotNull()).count() > 0.5 * raw.count()
    mm = jobs.match_model(spark, root)
    assert mm.count() == mm.select("name_text", "hint_brand").distinct().count()
