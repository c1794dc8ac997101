"""claimcheck: a Spark-native reconciliation and audit engine for price-change tickets.

Claims (service-desk tickets and the spreadsheets attached to them) are normalised to one
canonical line schema, joined line by line to warehouse truth (price worksheets and cost
changes), evaluated by seventeen three-valued checks and rolled up to one verdict per ticket.
Every stage is a lazy DataFrame plan built from Spark's own operators.
"""

from claimcheck.params import AuditParams
from claimcheck.session import build_session

__all__ = ["AuditParams", "build_session"]
