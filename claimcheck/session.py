"""SparkSession construction and run-time settings shared by every job."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every audit job relies on: UTC for all timestamp text, adaptive execution so
# the optimiser can coalesce partitions, turn small joins into broadcasts after measuring
# them and split skewed join partitions at run time. Shuffle files go when their execution
# ends; otherwise those of all stages of a run stay until the driver collects its garbage.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

FIRST_PARTITIONS = 1000  # of a shuffle, before small ones are merged


def build_session(master: str | None = None, app_name: str = "claimcheck",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the run-time settings applied.

    On a cluster leave ``master`` unset so the launcher decides. ``extra`` carries settings
    such as ``spark.sql.shuffle.partitions`` sized for the data at hand.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RUNTIME_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings to an existing session (they are session scoped)."""
    for key, value in RUNTIME_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def bound_shuffle_reads(spark: SparkSession) -> None:
    """Start shuffles with many small partitions, which adaptive execution merges to its advisory size.

    With ``spark.sql.shuffle.partitions`` alone, what one task reads grows with the tables.
    """
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(FIRST_PARTITIONS))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None
