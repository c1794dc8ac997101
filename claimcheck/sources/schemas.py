"""Explicit schemas of every input table; production reads never infer a schema."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOM_FIELD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])
ATTACHMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("canonical_url", T.StringType()),
])

TICKETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("description_html", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("service_item_name", T.StringType()),
    T.StructField("custom_fields", T.ArrayType(CUSTOM_FIELD)),
    T.StructField("attachments", T.ArrayType(ATTACHMENT)),
    T.StructField("conversation_attachment_ids", T.ArrayType(T.LongType())),
])

SHEET_CELLS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("cell_value", T.StringType()),
])

PRICE_WORKSHEETS = T.StructType([
    T.StructField("worksheet_no", T.LongType()),
    T.StructField("insert_ts", T.TimestampType()),
    T.StructField("buyer_no", T.LongType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("req_reason_no", T.LongType()),
    T.StructField("price_type_code", T.StringType()),
    T.StructField("special_instructions", T.StringType()),
    T.StructField("status", T.StringType()),
])

PRICE_WORKSHEET_LINES = T.StructType([
    T.StructField("worksheet_no", T.LongType()),
    T.StructField("dept_no", T.LongType()),
    T.StructField("mfg_no", T.LongType()),
    T.StructField("class_no", T.LongType()),
    T.StructField("fashion_style_no", T.LongType()),
    T.StructField("skn_no", T.LongType()),
    T.StructField("change_pct", T.DoubleType()),
    T.StructField("current_ticket_dol", T.DoubleType()),
    T.StructField("new_ticket_dol", T.DoubleType()),
    T.StructField("original_tkt_dol", T.DoubleType()),
])

COST_CHANGES = T.StructType([
    T.StructField("cost_change", T.LongType()),
    T.StructField("create_date", T.DateType()),
    T.StructField("last_mod_date", T.DateType()),
    T.StructField("active_date", T.DateType()),
    T.StructField("reason", T.StringType()),
    T.StructField("cost_change_desc", T.StringType()),
    T.StructField("create_id", T.StringType()),
    T.StructField("last_mod_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("synced_at", T.TimestampType()),
])

COST_CHANGE_LINES = T.StructType([
    T.StructField("cost_change", T.LongType()),
    T.StructField("dept_no", T.LongType()),
    T.StructField("mfg_no", T.LongType()),
    T.StructField("class_no", T.LongType()),
    T.StructField("fashion_style_no", T.LongType()),
    T.StructField("cost_at_req", T.DoubleType()),
    T.StructField("cost_amount_dol2", T.DoubleType()),
    T.StructField("po_update_ind", T.StringType()),
    T.StructField("sync_id", T.StringType()),
])

ITEM_MASTER = T.StructType([
    T.StructField("static_skn", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("vendor_product_id", T.StringType()),
    T.StructField("fashion_style_number", T.LongType()),
    T.StructField("department_number", T.LongType()),
    T.StructField("manufacturer_number", T.LongType()),
    T.StructField("class_number", T.LongType()),
    T.StructField("upc", T.LongType()),
    T.StructField("cost_amount_dollars", T.DoubleType()),
])

HEADER_SYNONYMS = T.StructType([
    T.StructField("synonym", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

SCHEMAS = {
    "tickets": TICKETS,
    "sheet_cells": SHEET_CELLS,
    "price_worksheets": PRICE_WORKSHEETS,
    "price_worksheet_lines": PRICE_WORKSHEET_LINES,
    "cost_changes": COST_CHANGES,
    "cost_change_lines": COST_CHANGE_LINES,
    "item_master": ITEM_MASTER,
    "header_synonyms": HEADER_SYNONYMS,
}
