"""The audit pipeline as one lazy plan graph.

``AuditPipeline`` names every intermediate DataFrame of a run once; each stage is built
on first use from the stages before it. Nothing is computed until an action runs, so a
job that needs only the ticket table never touches the spreadsheet cells.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.operators import checks, headers, matching, tickets, truth, verdict
from claimcheck.params import AuditParams
from claimcheck.session import bound_shuffle_reads, checkpoint_dir
from claimcheck.sources.storage import materialize, remove_made, run_folder, write_once
from claimcheck.sources.tables import TableSource


class AuditPipeline:
    """Stages of one audit run over the tables of ``source`` with ``params``."""

    def __init__(self, spark: SparkSession, source: TableSource | str, params: AuditParams | None = None,
                 materialize_stages: bool = True, stage_dir: str | None = None):
        self.spark = spark
        self.source = source if isinstance(source, TableSource) else TableSource(spark, source)
        bound_shuffle_reads(spark)
        self.params = params or AuditParams()
        self.materialize_stages = materialize_stages
        self.stage_dir = stage_dir
        self._staged: list[DataFrame] = []
        self._own_dir: str | None = None

    def stage(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Compute a stage of this run once and cut the plan there.

        Stages are compressed tables in the shared checkpoint storage, of which later stages read
        only the columns they use; without such storage they are kept in memory and on disk. With ``stage_dir`` set, a named stage is written there as a table once and read
        back, so a stopped run started again with the same parameters resumes from the
        stages it completed (a partial stage table is rewritten whole).
        """
        if not self.materialize_stages:
            return df
        if self.stage_dir and name:
            return write_once(df, os.path.join(self.stage_dir, name))
        if checkpoint_dir(self.spark):
            self._own_dir = self._own_dir or run_folder(self.spark, "stages", uuid.uuid4().hex)
            return write_once(df, os.path.join(self._own_dir, name or uuid.uuid4().hex))
        out = materialize(df)
        self._staged.append(out)
        return out

    def release(self) -> None:
        """Drop the stages that this run keeps for itself; tables in ``stage_dir`` stay."""
        if self._own_dir:
            remove_made(self.spark, self._own_dir)
            self._own_dir = None
        for df in self._staged:
            df.unpersist()
        self._staged.clear()

    # ---- tickets -------------------------------------------------------------------
    @cached_property
    def latest_tickets(self) -> DataFrame:
        return tickets.latest_tickets(self.source.tickets())

    @cached_property
    def selected_tickets(self) -> DataFrame:
        window = tickets.tickets_between(self.latest_tickets, self.params.start, self.params.end)
        return window.where(tickets.subject_filter_condition())

    @cached_property
    def ticket_table(self) -> DataFrame:
        return self.stage(tickets.build_ticket_table(self.selected_tickets, self.params.run_prefix), "ticket_table")

    @cached_property
    def projection(self) -> DataFrame:
        return tickets.ticket_projection(self.ticket_table)

    @cached_property
    def worksheet_set(self) -> DataFrame:
        return tickets.worksheet_set(self.projection)

    @cached_property
    def bridge(self) -> DataFrame:
        return tickets.ticket_worksheet_bridge(self.projection, self.ticket_table)

    @cached_property
    def ticket_attributes(self) -> DataFrame:
        return verdict.ticket_attributes(self.projection)

    # ---- attachments ---------------------------------------------------------------
    @cached_property
    def canonical_headers(self) -> DataFrame:
        return headers.canonical_headers(self.source.sheet_cells(), self.source.header_synonyms())

    @cached_property
    def header_discovery(self) -> DataFrame:
        return headers.header_discovery(self.source.sheet_cells(), self.source.header_synonyms())

    @cached_property
    def file_status(self) -> DataFrame:
        return self.stage(headers.file_status(self.header_discovery), "file_status")

    @cached_property
    def ready_files(self) -> DataFrame:
        return self.file_status.where(F.col("ready"))

    @cached_property
    def column_map(self) -> DataFrame:
        found = self.file_status.where(F.col("found"))
        return self.stage(headers.column_map(self.source.sheet_cells(), self.source.header_synonyms(), found), "column_map")

    @cached_property
    def raw_claim_rows(self) -> DataFrame:
        return headers.raw_claim_rows(self.source.sheet_cells(), self.column_map)

    @cached_property
    def attach_lines(self) -> DataFrame:
        ready_rows = self.raw_claim_rows.where(F.col("ticket_id").isNotNull())
        return self.stage(headers.normalize_claim_rows(ready_rows), "attach_lines")

    @cached_property
    def issue_files(self) -> DataFrame:
        return headers.issue_files(self.file_status)

    # ---- truth ---------------------------------------------------------------------
    @cached_property
    def price_truth(self) -> DataFrame:
        return self.stage(truth.price_truth(self.source.price_worksheets(), self.source.price_worksheet_lines(),
                                 self.worksheet_set, self.bridge, self.params.truth_since), "price_truth")

    @cached_property
    def cost_truth(self) -> DataFrame:
        return self.stage(truth.cost_truth(self.source.cost_changes(), self.source.cost_change_lines(),
                                self.source.item_master(), self.worksheet_set, self.bridge, self.params.truth_since), "cost_truth")

    # ---- matching and checks -------------------------------------------------------
    @cached_property
    def claims(self) -> DataFrame:
        return matching.claim_rows(self.projection, self.ready_files, self.attach_lines, self.stage)

    @cached_property
    def price_matches(self) -> DataFrame:
        return matching.match_price(self.claims, self.price_truth)

    @cached_property
    def cost_matches(self) -> DataFrame:
        return matching.match_cost(self.claims, self.cost_truth)

    @cached_property
    def line_audit(self) -> DataFrame:
        return matching.line_audit(self.claims, self.price_truth, self.cost_truth, self.stage)

    @cached_property
    def checked_lines(self) -> DataFrame:
        return checks.line_checks(self.line_audit)

    @cached_property
    def ticket_counts(self) -> DataFrame:
        return self.stage(checks.ticket_check_counts(self.checked_lines), "ticket_counts")

    @cached_property
    def gated_counts(self) -> DataFrame:
        return checks.unpivot_counts(self.ticket_counts, self.ticket_attributes)

    # ---- verdict -------------------------------------------------------------------
    @cached_property
    def full_audit(self) -> DataFrame:
        return verdict.one_per_ticket(verdict.full_audit(self.ticket_counts, self.ticket_attributes))

    @cached_property
    def no_data_tickets(self) -> DataFrame:
        return verdict.no_data_tickets(self.ticket_counts, self.ticket_attributes)

    @cached_property
    def failing_lines(self) -> DataFrame:
        return verdict.failing_lines(self.checked_lines, self.gated_counts)

    @cached_property
    def ws_by_vendor(self) -> DataFrame:
        return verdict.ws_by_vendor(self.line_audit)

    @cached_property
    def check_summary(self) -> DataFrame:
        return verdict.check_summary(self.failing_lines, self.ws_by_vendor)

    @cached_property
    def exploded_summary(self) -> DataFrame:
        return verdict.exploded_summary(self.check_summary, self.full_audit)
