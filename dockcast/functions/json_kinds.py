"""Typed access to JSON fields held as Spark VARIANT values.

A feed record is a VARIANT object. Field access distinguishes an absent key (SQL
NULL) from a JSON null (a variant null), and a value is only taken when its JSON
kind is right: a string for ids and names, a number for coordinates and counts.
Nothing is coerced ("8" is not a count and 8.5 is not an integer).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def field(record: Column, key: str) -> Column:
    """The value under ``key`` as a VARIANT; SQL NULL when the key is absent."""
    return F.variant_get(record, f"$.{key}", "variant")


def has_key(record: Column, key: str) -> Column:
    return field(record, key).isNotNull()


def kind(value: Column) -> Column:
    """JSON kind as Spark names it: STRING, BIGINT, DECIMAL(p,s), DOUBLE, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return kind(value) == F.lit("STRING")


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | k.startswith("DECIMAL")


def as_string(value: Column) -> Column:
    """The string, exactly as sent, when the value is a JSON string; else null."""
    return F.when(is_string(value), F.variant_get(value, "$", "string"))


def as_double(value: Column) -> Column:
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def as_whole_int(value: Column) -> Column:
    """A JSON number without a fractional part that fits INT; else null."""
    d = as_double(value)
    whole = d.isNotNull() & (d == F.floor(d)) & (d >= F.lit(INT_MIN)) & (d <= F.lit(INT_MAX))
    return F.when(whole, d.cast("int"))


def as_text(value: Column) -> Column:
    """A string value as itself, any other value as its JSON text."""
    return F.when(is_string(value), F.variant_get(value, "$", "string")).otherwise(F.to_json(value))
