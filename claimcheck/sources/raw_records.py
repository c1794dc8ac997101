"""Records from raw JSON texts: whole ones are loaded, malformed ones are set aside with the reason."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.sources.published import PublishedTables
from claimcheck.sources.schemas import TICKETS

WHOLE_NUMBERS = {T.LongType: "bigint", T.IntegerType: "int"}


def conforms(value: Column, kind: T.DataType) -> Column:
    """Does a JSON value have the given type? Missing and null ones do, and members beyond the type's are ignored."""
    found = F.schema_of_variant(value)
    if type(kind) in WHOLE_NUMBERS:
        fits = (found == "BIGINT") & F.try_variant_get(value, "$", WHOLE_NUMBERS[type(kind)]).isNotNull()
    elif isinstance(kind, T.StructType):
        fits = found.startswith("OBJECT") & reduce(and_, (conforms(member(value, f.name), f.dataType) for f in kind.fields))
    elif isinstance(kind, T.ArrayType):
        fits = found.startswith("ARRAY") & F.forall(
            F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array().cast("array<variant>")), lambda x: conforms(x, kind.elementType))
    elif isinstance(kind, T.TimestampType):
        fits = (found == "STRING") & F.try_variant_get(value, "$", "timestamp").isNotNull()
    elif isinstance(kind, T.StringType):
        fits = found == "STRING"
    else:
        raise ValueError(f"records with {kind.simpleString()} are not supported")
    return value.isNull() | F.is_variant_null(value) | F.coalesce(fits, F.lit(False))


def member(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def whole_value(text: Column) -> Column:
    """The JSON value of a text, null when more follows it.

    The parser stops after the first value. What follows cannot continue both a list and an object, but
    for a comma, which makes the list longer.
    """
    in_list = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(F.size(in_list) == 1, member(in_object, "value"))


def parse_records(raw: DataFrame, schema: T.StructType, key: str = "id", text_col: str = "text") -> DataFrame:
    """Add ``reason`` and ``record`` to JSON texts.

    ``reason`` is null for a loaded record, else the first that applies: 'not an object' (the text, maybe null, is not one
    whole JSON object), 'no <key>' (the key is missing or no whole number), or 'wrong type' (of another member of
    ``schema``). A rejected text has no record. Missing members are null, unknown ones are ignored.
    """
    value = F.col("_value")
    others = T.StructType([f for f in schema.fields if f.name != key])
    has_key = ~F.is_variant_null(member(value, key)) & conforms(member(value, key), schema[key].dataType)
    reason = (F.when(value.isNull() | ~F.schema_of_variant(value).startswith("OBJECT"), "not an object")
              .when(~F.coalesce(has_key, F.lit(False)) | member(value, key).isNull(), f"no {key}")
              .when(~conforms(value, others), "wrong type"))
    parsed = raw.withColumn("_value", whole_value(F.col(text_col))).withColumn("reason", reason)
    record = F.when(F.col("reason").isNull(), F.try_variant_get(value, "$", schema.simpleString()))
    return parsed.withColumn("record", record).drop("_value")


def load_raw_tickets(raw: DataFrame, table_dir: str, text_col: str = "text") -> DataFrame:
    """Load ticket records from JSON texts into the published tables ``tickets`` and ``rejected`` of ``table_dir``.

    The first has the records as saved, the second the texts of the others with the reason and all other columns of ``raw``.
    Returns every row of ``raw`` without its text, with ``reason`` and the members read.
    """
    published = PublishedTables(raw.sparkSession, table_dir)
    path = published.new_path("parsed")
    parse_records(raw, TICKETS, text_col=text_col).write.parquet(path)
    parsed = raw.sparkSession.read.parquet(path)
    tables = {name: published.new_path(name) for name in ("tickets", "rejected")}
    parsed.where("reason is null").select("record.*").write.parquet(tables["tickets"])
    parsed.where("reason is not null").drop("record").write.parquet(tables["rejected"])
    published.update("load", lambda before: {**before.tables, **tables})
    return parsed.drop(text_col).select("*", "record.*").drop("record")
