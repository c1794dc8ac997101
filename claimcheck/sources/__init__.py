"""Readers and writers of the audit tables."""

from claimcheck.sources.tables import TableSource

__all__ = ["TableSource"]
