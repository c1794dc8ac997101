"""Mix sources to target weights and lay the mix out in blocks that each hold all sources in proportion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 50
SLICE_BITS = 8


def token_count(text: Column) -> Column:
    """About the tokens of a text in any script (null: none): one for each four bytes begun."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def temperature(totals: DataFrame, evenness: float, most_repeats: float, budget: int | None) -> tuple[float, float, int, int]:
    """Bisect the exponent that turns token shares into weights.

    ``totals`` has one row per source with its ``total``. Exponent 1 keeps the natural shares and
    0 makes all sources equal. The highest exponent is taken whose weights reach ``evenness``
    times the greatest possible entropy; it is raised further if a source would otherwise be
    repeated more than ``most_repeats`` times. Returns the exponent, the sum of the powered
    shares, all tokens and the budget.
    """
    one = totals.where("total > 0").agg(F.collect_list(F.col("total").cast("double")).alias("t")).select(
        "t", F.aggregate("t", F.lit(0.0), lambda a, x: a + x).alias("all"))
    one = one.select("all", F.transform("t", lambda x: x / F.col("all")).alias("p"),
                     (F.lit(float(budget)) if budget else F.col("all")).alias("budget"))
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    powered = lambda e: add(F.transform("p", lambda x: F.pow(x, e)))

    def entropy(e: Column) -> Column:
        s = powered(e)
        return F.log(s) - e * F.try_divide(add(F.transform("p", lambda x: F.pow(x, e) * F.log(x))), s)

    repeats = lambda e: F.try_divide(
        F.array_max(F.transform("p", lambda x: F.pow(x, e - 1))) * F.col("budget"), powered(e) * F.col("all"))

    def bisect(raise_it) -> Column:
        middle = lambda b: (b["low"] + b["high"]) / 2
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(STEPS)), F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high")),
            lambda b, _: F.when(raise_it(middle(b)), F.struct(middle(b).alias("low"), b["high"].alias("high"))).otherwise(
                F.struct(b["low"].alias("low"), middle(b).alias("high"))),
            lambda b: b["high"])

    target = evenness * F.log(F.size("p").cast("double"))
    exponent = F.greatest(bisect(lambda e: entropy(e) >= target), bisect(lambda e: repeats(e) > most_repeats))
    row = one.withColumn("e", exponent).select("e", powered(F.col("e")).alias("s"), "all", "budget").first()
    return row["e"], row["s"] or 1.0, int(row["all"]), int(row["budget"])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                evenness: float = 0.98, most_repeats: float = 4.0, budget: int | None = None,
                block_tokens: int = 1 << 20, seed: int = 0, tokens=token_count) -> DataFrame:
    """Draw documents so that every source gets its weight, in blocks that all have the same mix.

    Adds to the rows of ``docs``: ``mix_tokens``, ``mix_epoch`` (0 for the first use of a row),
    ``mix_block`` and ``mix_place`` (from 0 in each block). A source whose weight asks for more
    tokens than it has is used again from its start; of one that has more, the rest is left out.
    ``budget`` is the tokens to draw, by default as many as there are; fewer are drawn if a source
    would be used more than ``most_repeats`` times. Columns named like those added are replaced. See ``temperature`` for
    the weights.

    Each source is put in a random order that depends on ``seed`` and the ids only. A row's place
    among the tokens of its source comes from sums per source and slice of that order, so even a
    source with most rows is spread over many tasks. Block k takes the k-th part of every source's
    quota, and a hash permutes it.

    Null sources form one source of their own, empty and null texts weigh nothing and go with the
    text behind them, rows with the same id stay separate. Without any tokens nothing is drawn.
    """
    added = ["mix_tokens", "mix_epoch", "mix_block", "mix_place"]
    # The given columns stay together in one, so that none is taken for one of those below.
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c not in added)).alias("_row"), docs[id_col].alias("_id"),
        tokens(docs[text_col]).cast("bigint").alias("mix_tokens"),
        F.coalesce(F.concat(F.lit("="), docs[source_col].cast("string")), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), docs[id_col]).alias("_key"))
    rows = rows.withColumn("_slice", F.shiftrightunsigned("_key", 64 - SLICE_BITS))
    sums = rows.groupBy("_source", "_slice").agg(F.sum("mix_tokens").alias("_sum"))
    exponent, powered, everything, budget = temperature(
        sums.groupBy("_source").agg(F.sum("_sum").alias("total")), evenness, most_repeats, budget)
    source, order = Window.partitionBy("_source"), Window.partitionBy("_source", "_slice").orderBy("_key", "_id")
    sums = sums.select(
        "_source", "_slice", F.sum("_sum").over(source).alias("_total"),
        (F.sum("_sum").over(source.orderBy("_slice")) - F.col("_sum")).alias("_before"),
    ).where("_total > 0").withColumn(
        "_quota", F.least(F.pow(F.col("_total") / F.lit(float(max(everything, 1))), F.lit(exponent)) / powered * budget,
                          F.col("_total") * most_repeats))

    rows = rows.withColumn("_at", F.sum("mix_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("mix_tokens"))
    at = F.col("_before") + F.col("_at")
    uses = rows.join(sums, ["_source", "_slice"]).where(at < F.col("_quota")).withColumn(
        "mix_epoch", F.explode(F.sequence(F.lit(0), F.ceil((F.col("_quota") - at) / F.col("_total")).cast("int") - 1)))
    blocks = max(1, -(-budget // block_tokens))
    part = (at + F.col("mix_epoch") * F.col("_total")) / F.col("_quota")
    uses = uses.withColumn("mix_block", F.least(F.floor(part * blocks), F.lit(blocks - 1)))
    shuffled = Window.partitionBy("mix_block").orderBy(F.xxhash64(F.lit(seed + 1), "mix_epoch", "_key"), "mix_epoch", "_id")
    return uses.withColumn("mix_place", F.row_number().over(shuffled) - 1).select(
        "_row.*", *added)
