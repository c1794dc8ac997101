"""DataFrame -> DataFrame operators of the audit, grouped by stage."""
