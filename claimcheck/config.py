"""Rule configuration of the audit: column sets, check list, gates and fixed labels.

This is data, not code: the operators read these lists to generate their expressions.
"""

from __future__ import annotations

# Canonical claim columns a workbook must carry to be usable, in report order.
REQUIRED_COLUMNS = [
    "department_number",
    "manufacturer_number",
    "fashion_style_number",
    "static_skn",
    "upc",
    "change_perc",
    "new_retail_price",
    "new_cost_price",
]
# Required columns holding identifiers written as integers in the workbooks.
INTEGER_COLUMNS = ["department_number", "manufacturer_number", "fashion_style_number", "static_skn", "upc"]
# Header rows probed per sheet (0..MAX_HEADER_ROW) and rows below a header that must hold data.
MAX_HEADER_ROW = 20
HEADER_LOOKAHEAD_ROWS = 5
# A claim row is kept when at least this many required values are present.
MIN_FILLED_COLUMNS = 3

# Markdown text on the ticket mapped to the reason code of the worksheet; anything else is 99.
MARKDOWN_CODES = {
    "Regular": 21,
    "1st Markdown": 22,
    "2nd Markdown": 23,
    "Final (Used for Penny Markdowns)": 24,
}
UNKNOWN_MARKDOWN_CODE = 99
PENNY_MARKDOWN_CODE = 24

# Price-change types, as cleaned (lower-cased, trimmed).
PERM_MARKDOWN = "perm markdown"
REGULAR = "regular / regular"
CANCEL = "markdown cancel"
AUDITED_TYPES = [PERM_MARKDOWN, REGULAR, CANCEL]

# Worksheet numbers at or above this value are cost changes, below it price worksheets.
COST_CHANGE_FLOOR = 70000
# Worksheet statuses that fail the worksheet status check (trimmed, upper-cased).
BAD_WORKSHEET_STATUSES = ["PROC", "INC", "VOID", "FAIL"]
# Cost-change statuses that fail the cost status check.
BAD_COST_STATUSES = ["C", "W"]
# Largest accepted difference between claimed and warehouse cost (0.01 passes, 0.02 fails).
COST_TOLERANCE = 0.0148
PENNY = 0.01

# URL of an attachment known only by id (tickets that list files in conversations).
ATTACHMENT_URL_BASE = "https://servicedesk.example.invalid/helpdesk/attachments/"
# Custom fields that become columns of the ticket table.
TICKET_FIELDS = [
    "audit_agent",
    "audit_status_1",
    "po_agent_details",
    "price_change_type",
    "markdown",
    "percent_off",
    "cost_updates",
    "effective_due_date_mmddyyyy",
    "pcw_worksheet_details",
    "total_no_of_worksheets",
]
# Prefix lookup of buyer and department: first non-null field among the first 30 whose
# name is at most 50 characters long.
PREFIX_TOP_N = 30
PREFIX_MAX_KEY_LEN = 50

# The seventeen ticket checks, in verdict order.
CHECKS = [
    "sql_ws_status",
    "effective_date",
    "markdown_code",
    "price_type_code",
    "perc",
    "reg_price",
    "cancel_price",
    "penny_price",
    "reg_price_missing",
    "pct_missing",
    "fhs_dir",
    "fhs_count",
    "cs_active_date",
    "cs_fhs_count",
    "cs_status",
    "cs_costcng",
    "cs_dol_missing",
]

# Checks a price-change type does not use; they are switched off before the verdict.
EXCLUDED_PERM_PENNY = ["reg_price", "cancel_price", "reg_price_missing", "perc", "pct_missing"]
EXCLUDED_PERM_OTHER = ["reg_price", "cancel_price", "penny_price", "reg_price_missing"]
EXCLUDED_REGULAR = ["perc", "cancel_price", "penny_price", "pct_missing"]
EXCLUDED_CANCEL = ["reg_price", "penny_price", "perc", "pct_missing"]

NO_WORKSHEET = "No Worksheet Found"


def check_label(name: str) -> str:
    """Readable label of a check in the verdict reasons."""
    words = name.upper().replace("_", " ")
    return f"{words} TKT FLAG" if name.endswith("missing") else f"{words} MISMATCH TKT FLAG"
