"""Inspection of nested records: flattening, key search and HTML cleaning, for any schema.

Each works by expressions derived from the record's schema, level by level, so no record leaves
Spark. ``find_json_key`` searches JSON values that have no schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.functions.text import clean_html
from claimcheck.sources.storage import materialize

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
FOUND = "array<struct<path:string,leaf_value:string>>"
# Top-level members of a ticket in document order.
RECORD_MEMBERS = ["id", "subject", "description_html", "status", "created_at", "updated_at", "fetched_at", "service_item_name",
                  "custom_fields", "attachments", "conversation_attachment_ids"]
CLEANED_MEMBERS = ["id", "subject", "description_html", "service_item_name", "custom_fields", "attachments"]


def _text(value: Column, kind: T.DataType) -> Column:
    """A value as text: times to the second, lists and objects as compact JSON."""
    if isinstance(kind, T.TimestampType):
        return F.date_format(value, ISO_SECONDS)
    if isinstance(kind, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(value, {"ignoreNullFields": "false"})
    return value.cast("string")


def _hit(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("leaf_value"))


def _all(parts: list[Column]) -> Column:
    none = F.array().cast(FOUND)
    return F.concat(none, *(F.coalesce(p, none) for p in parts))


def _member(path: Column | None, name: Column) -> Column:
    return name if path is None else F.concat(path, F.lit("."), name)


def leaves(value: Column, kind: T.DataType, path: Column | None = None) -> Column:
    """(path, text) of every scalar in a value, with dotted member names; lists are left out."""
    if isinstance(kind, T.StructType):
        return _all([leaves(value[f.name], f.dataType, _member(path, F.lit(f.name))) for f in kind.fields])
    if isinstance(kind, T.MapType):
        return F.flatten(F.transform(F.map_entries(value), lambda e: leaves(e["value"], kind.valueType, _member(path, e["key"]))))
    return _all([]) if isinstance(kind, T.ArrayType) else F.array(_hit(path, _text(value, kind)))


def occurrences(value: Column, kind: T.DataType, key: str, path: Column | None = None) -> Column:
    """(path, text) of every member called ``key`` at any depth of a value, in document order."""
    def member(name: Column, inner: Column, inner_kind: T.DataType) -> Column:
        at = _member(path, name)
        own = F.when(name == key, F.array(_hit(at, _text(inner, inner_kind))))
        return _all([own, occurrences(inner, inner_kind, key, at)])

    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), _all([member(F.lit(f.name), value[f.name], f.dataType) for f in kind.fields]))
    if isinstance(kind, T.MapType):
        return F.flatten(F.transform(F.map_entries(value), lambda e: member(e["key"], e["value"], kind.valueType)))
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.StructType, T.ArrayType, T.MapType)):
        return F.flatten(F.transform(value, lambda x, i: F.coalesce(occurrences(
            x, kind.elementType, key, F.concat(F.lit("") if path is None else path, F.lit("["), i.cast("string"), F.lit("]"))), _all([]))))
    return _all([])


def cleaned(value: Column, kind: T.DataType) -> Column:
    """A value with HTML cleaned out of every text in it; names, numbers, times, order and nulls stay."""
    if isinstance(kind, T.StringType):
        return clean_html(value)
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*(cleaned(value[f.name], f.dataType).alias(f.name) for f in kind.fields)))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: cleaned(x, kind.elementType))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, x: cleaned(x, kind.valueType))
    return value


def unique_fields(fields: Column) -> Column:
    """Custom fields with repeated names removed (the first entry of a name wins)."""
    names = F.transform(fields, lambda f: f["name"])
    return F.filter(fields, lambda f, i: f["name"].isNotNull() & (F.array_position(names, f["name"]) == i + 1))


def ticket_records(latest: DataFrame) -> DataFrame:
    """(id, record): each ticket as one record whose custom fields are an object from name to value."""
    fields = F.map_from_entries(F.transform(unique_fields(F.col("custom_fields")), lambda f: F.struct(f["name"], f["value"])))
    return latest.withColumn("custom_fields", fields).select("id", F.struct(*RECORD_MEMBERS).alias("record"))


def flatten_ticket(latest: DataFrame) -> DataFrame:
    """(id, dotted path, text) for every scalar leaf; list-valued members are skipped."""
    records = ticket_records(latest)
    return records.select("id", F.explode(leaves(F.col("record"), records.schema["record"].dataType)).alias("leaf")).select("id", "leaf.*")


def json_key_scan(latest: DataFrame, key: str, return_all: bool = True) -> DataFrame:
    """Every occurrence of a member named ``key`` (path and value as text), in document order.

    With ``return_all=False`` only the first occurrence per ticket is kept.
    """
    records = ticket_records(latest)
    found = occurrences(F.col("record"), records.schema["record"].dataType, key)
    return records.select("id", F.explode(found if return_all else F.slice(found, 1, 1)).alias("hit")).select("id", "hit.*")


def sanitize_record(latest: DataFrame) -> DataFrame:
    """Every string in the record cleaned of HTML; names, numbers, times and order kept."""
    parts = {c: cleaned(F.col(c), latest.schema[c].dataType) for c in CLEANED_MEMBERS}
    parts["custom_fields"] = F.transform("custom_fields", lambda f: F.struct(f["name"].alias("name"), clean_html(f["value"]).alias("value")))
    return latest.select(*(column.alias(name) for name, column in parts.items()))


def find_json_key(records: DataFrame, key: str, id_col: str = "id", json_col: str = "json") -> DataFrame:
    """Every member called ``key`` at any depth of JSON texts without a known schema: (id, path, leaf_value).

    The values are opened level by level, all records at once, until no object or list is left.
    Texts that are not JSON, and null ones, have no members.
    """
    spark = records.sparkSession
    level = records.select(F.col(id_col).alias("id"), F.lit("").alias("path"), F.try_parse_json(F.col(json_col)).alias("value"))
    found = []
    while True:
        inner = level.alias("l").lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).alias("m"))
        at = F.when(F.col("m.key").isNull(), F.concat("path", F.lit("["), F.col("m.pos").cast("string"), F.lit("]"))).otherwise(
            F.concat("path", F.when(F.col("path") != "", ".").otherwise(""), "m.key"))
        level = materialize(inner.select("id", at.alias("path"), "m.key", F.col("m.value").alias("value")))
        nested = F.schema_of_variant("value").rlike("^(OBJECT|ARRAY)")
        text = F.when(nested, F.to_json("value")).otherwise(F.try_variant_get("value", "$", "string"))
        found.append(level.where(F.col("key") == key).select("id", "path", text.alias("leaf_value")))
        level = level.where(nested).select("id", "path", "value")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, found)
