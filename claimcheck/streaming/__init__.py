"""Structured Streaming jobs: ticket upserts, incremental claim lines, re-audit, mirrors."""
