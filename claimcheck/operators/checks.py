"""The seventeen line checks (three-valued) and their per-ticket counts and flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck import config
from claimcheck.functions.numbers import round_half_even
from claimcheck.functions.text import strip_ws

LINE_ID = ["fs_uk", "fs_ticketid", "source_file", "sheet_no", "row_no"]


def _type() -> Column:
    return F.col("fs_price_change_type_cleaned")


def fs_price_type_code() -> Column:
    code = F.col("fs_markdown_code")
    return F.when(code == 21, F.lit("Z")).when(code.isin(22, 23, 24), F.lit("R")).otherwise(F.lit("Other"))


def check_columns() -> dict[str, Column]:
    """Name -> three-valued Column over a line-audit row, for all seventeen checks."""
    t = _type()
    perm = t == config.PERM_MARKDOWN
    regular_or_cancel = t.isin(config.REGULAR, config.CANCEL)
    cost_flag = F.col("fs_cost_updates_req_flag")
    status = F.upper(strip_ws(F.col("sql_status")))
    claim_style = F.col("fashion_style_number").try_cast("bigint")

    def cost(expr: Column) -> Column:
        return F.when(cost_flag, expr).otherwise(F.lit(True))

    penny_diff = round_half_even(F.col("sql_current_ticket_dol") - F.col("sql_new_ticket_dol"))
    cost_diff = F.abs(round_half_even(F.col("new_cost_price")) - round_half_even(F.col("cs_cost_amount_dol2")))
    return {
        "sql_ws_status": F.coalesce(~status.isin(config.BAD_WORKSHEET_STATUSES), F.lit(True)),
        "effective_date": F.col("fs_effective_date") == F.col("sql_effective_date"),
        "markdown_code": F.col("fs_markdown_code").cast("bigint") == F.col("sql_req_reason_no"),
        "price_type_code": fs_price_type_code() == F.col("sql_price_type_code"),
        "perc": F.when(perm, round_half_even(F.col("change_perc")) == round_half_even(F.col("sql_change_pct2")))
        .otherwise(F.lit(True)),
        "reg_price": F.when(t == config.REGULAR, F.col("new_retail_price") == F.col("sql_new_ticket_dol"))
        .otherwise(F.lit(True)),
        "cancel_price": F.when(
            t == config.CANCEL,
            F.coalesce(F.col("new_retail_price"), F.col("sql_original_tkt_dol")) == F.col("sql_new_ticket_dol"),
        ).otherwise(F.lit(True)),
        "penny_price": F.when(F.col("fs_markdown_code") == config.PENNY_MARKDOWN_CODE, penny_diff == F.lit(config.PENNY))
        .otherwise(F.lit(True)),
        "reg_price_missing": regular_or_cancel & (F.col("sql_shape_orig") > 0) & F.col("sql_original_tkt_dol").isNotNull(),
        "pct_missing": perm & (F.col("sql_shape_orig") > 0) & F.col("sql_change_pct").isNotNull(),
        "fhs_dir": F.when(perm, claim_style == F.col("sql_fashion_style_number")).when(
            regular_or_cancel, F.contains(F.col("sql_self_prod_id2"), F.col("self_prod_id2"))),
        "fhs_count": F.col("fs_count") == F.col("sql_fhs_count"),
        "cs_active_date": cost(F.col("fs_effective_date") == F.col("cs_active_date")),
        "cs_fhs_count": cost(F.col("fs_count") == F.col("cs_sql_fhs_count")),
        "cs_status": cost(~F.col("cs_status").isin(config.BAD_COST_STATUSES)),
        "cs_costcng": cost(cost_diff < F.lit(config.COST_TOLERANCE)),
        "cs_dol_missing": cost((F.col("cs_sql_shape_orig") > 0) & F.col("cs_cost_amount_dol2").isNotNull()),
    }


def line_checks(audit: DataFrame) -> DataFrame:
    """Line audit with one ``chk_<name>`` column per check."""
    return audit.select("*", *[expr.alias(f"chk_{name}") for name, expr in check_columns().items()])


def ticket_check_counts(checked: DataFrame) -> DataFrame:
    """Per ticket, for every check: TRUE, FALSE and NULL line counts in one wide row.

    Integer sums aggregate map-side, so a ticket owning a large share of all lines costs
    one partial row per partition in the shuffle.
    """
    aggs = []
    for name in config.CHECKS:
        c = F.col(f"chk_{name}")
        aggs += [
            F.sum(F.when(c, 1).otherwise(0)).cast("bigint").alias(f"{name}__m"),
            F.sum(F.when(~c, 1).otherwise(0)).cast("bigint").alias(f"{name}__x"),
            F.sum(F.when(c.isNull(), 1).otherwise(0)).cast("bigint").alias(f"{name}__n"),
        ]
    eligible = F.col("sql_not_missing") & ~((F.col("cs_sql_shape_orig") > 0) & ~F.col("cs_sql_not_missing"))
    return checked.groupBy("fs_ticketid").agg(
        *aggs,
        F.max(F.coalesce(eligible, F.lit(False)).cast("int")).alias("_eligible"),
        F.max("sql_shape_orig").alias("sql_shape_orig"),
        F.max("cs_sql_shape_orig").alias("cs_sql_shape_orig"),
        F.count(F.lit(1)).alias("ticket_shape"),
        F.sum(F.col("sql_worksheet_no").isNull().cast("int")).cast("bigint").alias("sql_missing_ct"),
        F.max("attach_shape").alias("attach_shape"),
    )


def ticket_flag(name: str) -> Column:
    """1 when a line fails, 0 when none fails and one passes, null when every line is null."""
    return F.when(F.col(f"{name}__x") > 0, F.lit(1)).when(F.col(f"{name}__m") > 0, F.lit(0)).cast("int")


def excluded(name: str) -> Column:
    """True when the ticket's type (and markdown code) does not use the check."""
    t = _type()
    code = F.col("fs_markdown_code")
    return (
        F.when((t == config.PERM_MARKDOWN) & (code == config.PENNY_MARKDOWN_CODE),
               F.lit(name in config.EXCLUDED_PERM_PENNY))
        .when(t == config.PERM_MARKDOWN, F.lit(name in config.EXCLUDED_PERM_OTHER))
        .when(t == config.REGULAR, F.lit(name in config.EXCLUDED_REGULAR))
        .when(t == config.CANCEL, F.lit(name in config.EXCLUDED_CANCEL))
        .otherwise(F.lit(False))
    )


def unpivot_counts(wide: DataFrame, attrs: DataFrame) -> DataFrame:
    """(ticket, check) rows with counts, flag, exclusion and gated flag."""
    rows = wide.join(attrs, "fs_ticketid", "left").select(
        "fs_ticketid",
        F.explode(F.array(*[
            F.struct(
                F.lit(name).alias("check_name"),
                F.col(f"{name}__m").alias("matches"),
                F.col(f"{name}__x").alias("mismatches"),
                F.col(f"{name}__n").alias("nulls"),
                ticket_flag(name).alias("flag"),
                excluded(name).alias("excluded"),
            ) for name in config.CHECKS
        ])).alias("c"),
    ).select("fs_ticketid", "c.*")
    return rows.withColumn("gated_flag", F.when(F.col("excluded"), F.lit(0)).otherwise(F.col("flag")).cast("int"))


def failing_check_names() -> Column:
    """Names of the checks a line-audit row fails."""
    return F.filter(
        F.array(*[F.when(~F.col(f"chk_{n}"), F.lit(n)) for n in config.CHECKS]), lambda x: x.isNotNull())
