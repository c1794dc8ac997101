"""Parsing of claim rows."""

from pyspark.sql import functions as F

from claimcheck import config
from claimcheck.operators import headers


def test_claim_cells_are_matched_once_and_placeholder_styles_dropped(spark):
    styles = {" 12 ": "12", "9": None, "99.7": None, "-99": "-99", "9" * 15: None, "9" * 16: "1" + "0" * 16, "N/A": "", "9.99e2": None}
    texts = ["department_number", "manufacturer_number", "static_skn", "upc", "change_perc", "new_retail_price", "new_cost_price"]
    assert {*texts, "fashion_style_number"} == set(config.REQUIRED_COLUMNS)
    raw = spark.createDataFrame([(s, i) for i, s in enumerate(styles)], "fashion_style_number string, row_no int").select(
        "*", *(F.lit("1").alias(c) for c in [*texts, "file"]), *(F.lit(1).alias(c) for c in ["ticket_id", "attachment_id", "sheet_no", "filled_cols"]))
    out = headers.normalize_claim_rows(raw.repartition(1))
    assert sorted(r[0] or "" for r in out.select("fashion_style_number").collect()) == sorted(v for v in styles.values() if v is not None)
    plan = headers.normalize_claim_rows(spark.createDataFrame([], raw.select(*(F.col(c) for c in raw.columns)).schema).repartition(1))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= len(config.REQUIRED_COLUMNS)
