"""Claim lines built from streamed cells equal those of a batch run."""

from pyspark.sql import functions as F

from claimcheck import config
from claimcheck.sources.schemas import SHEET_CELLS
from claimcheck.streaming.cells import claim_line_stream, claim_lines_from_cells, read_claim_lines


def workbook(file: str, rows: range) -> list[dict]:
    """Cells of a made-up workbook: its header in row 0, numbers below."""
    return [{"file": file, "sheet_no": 0, "row_no": r, "col_no": c, "cell_value": str(10 * r + c) if r else name}
            for r in rows for c, name in enumerate(config.REQUIRED_COLUMNS)]


def test_a_batch_rebuilds_only_its_workbooks(spark, tmp_path):
    whole, split = "att_1_11.xlsx", "att_2_239.xlsx"
    synonyms = spark.createDataFrame([(c.replace("_", ""), c) for c in config.REQUIRED_COLUMNS], "synonym string, canonical string")
    # The header of the second workbook comes after its data rows.
    deliveries = [workbook(whole, range(4)) + workbook(split, range(1, 4)), workbook(split, range(1)), workbook(split, range(4, 6))]
    for cells in deliveries:
        spark.createDataFrame(cells, SHEET_CELLS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        claim_line_stream(spark, str(tmp_path / "in"), synonyms, str(tmp_path / "state"), str(tmp_path / "cp")).awaitTermination()
    expected = claim_lines_from_cells(spark.createDataFrame(sum(deliveries, []), SHEET_CELLS), synonyms)
    found = read_claim_lines(spark, str(tmp_path / "state"))
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) and found.count() == 8
    versions = spark.read.parquet(str(tmp_path / "state" / "lines")).groupBy("v").agg(F.collect_set("source_file")).collect()
    assert {v: files for v, files in versions} == {0: [whole], 1: [split], 2: [split]}
