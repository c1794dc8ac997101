"""Header column classifier: held-out accuracy and the shape of its suggestions."""

import re
from claimcheck.plans import jobs


def test_suggestions_cover_unmapped_header_cells(spark, sf001):
    out = jobs.header_column_classifier(spark, sf001)
    synonyms = {r["canonical"] for r in spark.read.parquet(f"{sf001}/header_synonyms.parquet").collect()}
    rows = out.collect()
    assert rows
    assert len({(r["file"], r["sheet_no"], r["col_no"]) for r in rows}) == len(rows)
    assert all(r["predicted"] in synonyms for r in rows)
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)
    # A header spelled in a way no synonym covers still gets a name from its values.
    gtin = [r for r in rows if r["header"] == "GTIN"]
    assert gtin and all(r["predicted"] == "upc" for r in gtin)
