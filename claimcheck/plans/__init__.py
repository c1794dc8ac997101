"""Composed plans: the audit pipeline and the jobs built on it."""
