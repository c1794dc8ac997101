"""Claim lines maintained while attachment cells arrive as a stream.

Every micro-batch lands as it came. Then the claim lines of the workbooks it touched, and only of
these, are built again from all of their cells, so a header arriving after its data rows, or a
file split over many batches, still ends in the same lines as a batch run. The lines are stored as
a new version of these workbooks, and a manifest names the batches that hold cells of a workbook,
the last of which is its current version; a replayed batch rewrites exactly the folders it wrote before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimcheck.operators import headers
from claimcheck.sources.schemas import SHEET_CELLS
from claimcheck.sources.storage import exists

VERSIONS = "file string, v bigint"  # of workbooks, by batch


def claim_lines_from_cells(cells: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Batch form: normalised claim lines of every usable file among ``cells``."""
    status = headers.file_status(headers.header_discovery(cells, synonyms))
    cmap = headers.column_map(cells, synonyms, status.where(F.col("found")))
    raw = headers.raw_claim_rows(cells, cmap).where(F.col("ticket_id").isNotNull())
    return headers.normalize_claim_rows(raw)


def claim_line_stream(spark: SparkSession, source_dir: str, synonyms: DataFrame, state_dir: str,
                      checkpoint_path: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Start the stream; the lines are read back with ``read_claim_lines(state_dir)``."""
    landed, lines_dir, manifest = (os.path.join(state_dir, name) for name in ("cells", "lines", "manifest"))
    stream = spark.readStream.schema(SHEET_CELLS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        source_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        part = f"v={batch_id}"
        batch.write.mode("overwrite").parquet(os.path.join(landed, part))
        touched = spark.read.schema(SHEET_CELLS).parquet(os.path.join(landed, part)).select("file").distinct()
        earlier = []
        if exists(spark, manifest):
            known = spark.read.schema(VERSIONS).parquet(manifest).where(F.col("v") < batch_id)
            earlier = [f"v={v}" for v, in known.join(touched, "file", "left_semi").select("v").distinct().collect()]
        # Only batches with cells of these workbooks are read.
        cells = spark.read.schema(SHEET_CELLS).parquet(*(os.path.join(landed, p) for p in [*earlier, part]))
        if earlier:
            cells = cells.join(F.broadcast(touched), "file", "left_semi")
        claim_lines_from_cells(cells, synonyms).write.mode("overwrite").parquet(os.path.join(lines_dir, part))
        touched.write.mode("overwrite").parquet(os.path.join(manifest, part))

    return stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(apply).trigger(
        availableNow=True).start()


def read_claim_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current claim lines: for every workbook, the rows of its latest version."""
    nothing = claim_lines_from_cells(
        spark.createDataFrame([], SHEET_CELLS), spark.createDataFrame([], "synonym string, canonical string"))
    if not exists(spark, os.path.join(state_dir, "manifest")):
        return nothing
    current = spark.read.schema(VERSIONS).parquet(os.path.join(state_dir, "manifest")).groupBy(
        F.col("file").alias("source_file")).agg(F.max("v").alias("v"))
    lines = spark.read.schema(f"{nothing.schema.toDDL()}, v bigint").parquet(os.path.join(state_dir, "lines"))
    return lines.join(current, ["source_file", "v"], "left_semi").select(nothing.columns)
