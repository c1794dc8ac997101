"""Parquet table source: one folder holding ``<name>.parquet`` per table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.functions.times import utc
from claimcheck.session import apply_runtime_conf
from claimcheck.sources.schemas import SCHEMAS


class TableSource:
    """Reads the audit input tables with their fixed schemas.

    Column pruning and filters of the plans built on top reach the parquet scan, so a job
    reads only the columns and row groups it needs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        apply_runtime_conf(spark)  # dates and times of the tables are UTC in any session
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def tickets(self) -> DataFrame:
        return self.read("tickets")

    def sheet_cells(self) -> DataFrame:
        return self.read("sheet_cells")

    def header_synonyms(self) -> DataFrame:
        return self.read("header_synonyms")

    def price_worksheets(self) -> DataFrame:
        return self.read("price_worksheets")

    def price_worksheet_lines(self) -> DataFrame:
        return self.read("price_worksheet_lines")

    def cost_changes(self) -> DataFrame:
        return self.read("cost_changes")

    def cost_change_lines(self) -> DataFrame:
        return self.read("cost_change_lines")

    def item_master(self) -> DataFrame:
        return self.read("item_master")


class EarlierTables(TableSource):
    """The tables as they were at a past moment: without tickets, worksheets and cost changes that arrived since."""

    ARRIVAL = {"tickets": "fetched_at", "price_worksheets": "insert_ts", "cost_changes": "synced_at"}

    def __init__(self, spark: SparkSession, base_dir: str, cutoff: dt.datetime):
        super().__init__(spark, base_dir)
        self.cutoff = cutoff

    def read(self, name: str) -> DataFrame:
        table = super().read(name)
        arrival = self.ARRIVAL.get(name)
        return table.where(F.col(arrival).cast("timestamp") < utc(self.cutoff)) if arrival else table
