"""Deduplicated mirror of replicated cost change lines, fed by deliveries as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimcheck.sources.schemas import COST_CHANGE_LINES

MIRROR_COLUMNS = ["sync_id", "cost_change", "dept_no", "mfg_no", "class_no", "fashion_style_no", "cost_at_req",
                  "cost_amount_dol2", "po_update_ind"]


def mirror_stream(spark: SparkSession, source_dir: str, mirror_path: str, checkpoint_path: str,
                  max_files_per_trigger: int = 1) -> StreamingQuery:
    """Merge delivered batches into the mirror, inserting only unseen sync_ids.

    ``dropDuplicates`` keeps the seen sync_ids in checkpointed state, so a redelivered row
    or a replayed batch inserts nothing. Every micro-batch lands in its own folder
    (``batch=<id>``), rewritten whole on replay, so a restart never doubles a batch.
    """
    stream = spark.readStream.schema(COST_CHANGE_LINES).option(
        "maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    fresh = stream.dropDuplicates(["sync_id"]).select(*MIRROR_COLUMNS)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(mirror_path, f"batch={batch_id}"))

    return fresh.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path).foreachBatch(
        land).trigger(availableNow=True).start()


def read_mirror(spark: SparkSession, mirror_path: str) -> DataFrame:
    """The mirror table: the union of the landed batches."""
    return spark.read.schema(",".join([
        "sync_id string", "cost_change bigint", "dept_no bigint", "mfg_no bigint", "class_no bigint",
        "fashion_style_no bigint", "cost_at_req double", "cost_amount_dol2 double", "po_update_ind string",
        "batch int"])).parquet(mirror_path).select(*MIRROR_COLUMNS)
