"""Strict reading of JSON text.

``from_json`` stops at the end of the first value and turns numbers into text
where text is declared.  Here a text is JSON only if nothing follows the value,
and a field of another type than declared is NULL.  Both are settled in a single
parse: the text is read as the first entry of a list that ends with a marker, so
the marker is found only if the text was one whole value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Only standard JSON: no single quotes, and no NaN or Infinity.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MARKER = "_end_of_text"


def _marked(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{MARKER}":true}}]'))


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value of any kind; false for NULL."""
    after = F.slice(F.from_json(_marked(text), "array<string>", STRICT), 2, 2)
    return F.coalesce(after == F.array(F.lit(f'{{"{MARKER}":true}}')), F.lit(False))


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object; false for NULL."""
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False)) & is_json(text)


def _untyped_text(kind: T.DataType) -> T.DataType:
    """``kind`` with a variant, which remembers the type sent, in place of each text."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_untyped_text(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _untyped_text(f.dataType)) for f in kind.fields])
    return kind


def _typed(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda entry: _typed(entry, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = [_typed(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def json_fields(df: DataFrame, text: Column, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """The fields of ``schema`` read from a JSON object per row, after the columns to ``keep``.

    Missing fields and those of another type are NULL, and so are all fields of a text that is NULL or
    anything but one whole object.
    """
    entry = T.StructType([*_untyped_text(schema).fields, T.StructField(MARKER, T.BooleanType())])
    read = df.select(*keep, F.from_json(_marked(text), T.ArrayType(entry), STRICT).alias("_list"))
    whole = (F.size("_list") == 2) & F.get("_list", F.lit(1))[MARKER]
    found = read.select(*keep, F.when(whole, F.get("_list", F.lit(0))).alias("_object"))
    return found.select(*keep, *[_typed(F.col("_object")[f.name], f.dataType).alias(f.name) for f in schema.fields])
