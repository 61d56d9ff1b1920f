"""JSON helpers built on VARIANT, so each text is parsed once.

A VARIANT keeps the JSON types, which the payload rules need: a string
``"false"`` is not the boolean ``false``, and an absent field (SQL NULL) is not
a JSON null (a VARIANT null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Flat payload entry: the key and its typed value.
ENTRY_TYPE = "array<struct<key:string,value:variant>>"


def parse(text: Column) -> Column:
    """JSON text to VARIANT; NULL for text that is not one valid JSON value.

    The parser stops after the first value and ignores what follows. The text is
    therefore parsed as the first of two items, the second being a hash of the text:
    text after the value breaks the list, or puts another item in second place.
    """
    own = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), own.cast("string"), F.lit("]")))
    alone = lambda v: F.try_variant_get(v, "$[1]", "long").eqNullSafe(own) & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.transform(F.array(pair), lambda v: F.when(alone(v), F.try_variant_get(v, "$[0]", "variant")))[0]


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the VARIANT parse of column ``text``, computed once.

    The parse runs inside a one-element generator so that filters on values
    derived from it stay above it; pushed below a plain projection, a filter
    would repeat the parse once per reference. An object may repeat a key, the last one
    then counts; Spark needs a setting for that, which is turned on for the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select("*", F.inline(F.array(F.struct(parse(F.col(text)).alias(name)))))


def get(v: Column, path: str, type_: str | None = None) -> Column:
    """Field of a VARIANT; SQL NULL when the path is absent or the cast fails."""
    if type_ is None:
        return F.try_variant_get(v, path, "variant")
    return F.try_variant_get(v, path, type_)


def top_keys(v: Column) -> Column:
    """Top-level keys of a JSON object; NULL when the value is not an object."""
    return F.map_keys(v.try_cast("map<string,variant>"))


def is_object(v: Column) -> Column:
    return v.try_cast("map<string,variant>").isNotNull()


def is_json_null(v: Column) -> Column:
    """True for a JSON null, false for any other value, NULL for SQL NULL."""
    return F.is_variant_null(v)


def kind(v: Column) -> Column:
    """Type name of a VARIANT value, such as STRING, BOOLEAN or OBJECT<...>."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    k = kind(v)
    return k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | k.startswith("DECIMAL")


def as_text(v: Column) -> Column:
    """Text form of a value: strings as they are, numbers and booleans as JSON
    writes them, objects and arrays as JSON text, JSON null as NULL."""
    return v.cast("string")


def as_json(v: Column) -> Column:
    """Typed JSON text of a value; a JSON null becomes ``null``."""
    return F.to_json(v)


def payload_identity(text: Column) -> Column:
    """Text that is equal for payload objects of equal content: key order doesn't
    matter, nor how a number is written."""
    exact = lambda v: F.coalesce(v.try_cast("decimal(38,18)").cast("string"), v.try_cast("double").cast("string"))
    value = lambda v: F.when(is_number(v), F.concat(F.lit("#"), exact(v))).otherwise(F.to_json(v))
    entries = F.map_entries(F.from_json(text, "map<string,variant>"))
    return F.coalesce(F.to_json(F.array_sort(F.transform(entries, lambda e: F.struct(e["key"], value(e["value"]).alias("value"))))), text)


def nonempty_object_text(v: Column) -> Column:
    """JSON text of an object value, NULL when absent, JSON null or empty."""
    m = v.try_cast("map<string,variant>")
    return F.when(m.isNotNull() & (F.size(m) > 0), F.to_json(v))


def last_wins(entries: Column) -> Column:
    """Drop earlier duplicates of a key from an entry array; the last one wins.

    Payloads rarely repeat a key, so the array passes as it is when its keys
    are distinct; otherwise an element is kept only when no later element has
    its key. ``entries`` should be a column reference: the lambdas read it
    per element.
    """
    keys = F.transform(entries, lambda e: e["key"])
    distinct = F.size(F.array_distinct(keys)) == F.size(entries)
    later = F.filter(
        entries,
        lambda x, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1), lambda y: y["key"] == x["key"]),
    )
    return F.when(distinct, entries).otherwise(later)


def entries_to_json(entries: Column) -> Column:
    """Entry array to a JSON object text with typed values; ``{}`` when empty."""
    return F.when(F.size(entries) == 0, F.lit("{}")).otherwise(F.to_json(F.map_from_entries(entries)))


def entries_to_text_map(entries: Column) -> Column:
    """Entry array to MAP<STRING,STRING> of text values (JSON null to NULL)."""
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], as_text(e["value"]))))
