"""Expressions over nested album records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def artist_list(artists: Column | str) -> Column:
    """Names of an ``array<struct<name>>`` artist list; null names stay, a missing list
    becomes empty."""
    return F.coalesce(
        F.transform(_c(artists), lambda a: a["name"]),
        F.array().cast("array<string>"),
    )


def artist_string(names: Column | str) -> Column:
    """Join the non-null, non-empty names in list order with ``", "``; ``""`` if none."""
    kept = F.filter(_c(names), lambda n: n.isNotNull() & (n != F.lit("")))
    return F.coalesce(F.array_join(kept, ", "), F.lit(""))


def total_duration(items: Column | str) -> Column:
    """Sum of ``duration_ms`` over a track list; null durations and missing lists count 0."""
    total = F.aggregate(
        _c(items),
        F.lit(0).cast("bigint"),
        lambda acc, t: acc + F.coalesce(t["duration_ms"], F.lit(0).cast("bigint")),
    )
    return F.coalesce(total, F.lit(0).cast("bigint"))


def listed_tracks(items: Column | str) -> Column:
    """Number of entries in a track list, 0 when the list is missing."""
    col = _c(items)
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(col))


def url_of(urls: Column | str, key: str = "spotify") -> Column:
    """Value of ``key`` in a URL map, or null when the key or the map is missing."""
    return F.try_element_at(_c(urls), F.lit(key))


def with_default(value: Column | str, default) -> Column:
    """A nested value, or ``default`` when it is null or absent."""
    return F.coalesce(_c(value), F.lit(default))


def normalized(value: Column | str, data_type) -> Column:
    """A comparable form of a value: every map (at any depth) becomes a key-sorted
    array of entries, so two records can be compared with ``<=>``."""
    from pyspark.sql import types as T

    def go(col: Column, dt) -> Column:
        if isinstance(dt, T.MapType):
            entries = F.map_entries(col)
            inner = T.StructType([T.StructField("key", dt.keyType), T.StructField("value", dt.valueType)])
            if _has_map(dt.valueType):
                entries = F.transform(entries, lambda e: go(e, inner))
            return F.array_sort(entries)
        if isinstance(dt, T.ArrayType):
            if not _has_map(dt.elementType):
                return col
            return F.transform(col, lambda e: go(e, dt.elementType))
        if isinstance(dt, T.StructType):
            if not _has_map(dt):
                return col
            return F.when(col.isNotNull(), F.struct(*[go(col[f.name], f.dataType).alias(f.name) for f in dt.fields]))
        return col

    return go(_c(value), data_type)


def _has_map(dt) -> bool:
    from pyspark.sql import types as T

    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    return False


def artist_names_json(json_text: Column | str) -> Column:
    """One artist string from an untyped JSON value, for collections whose ``artists``
    field is a list, an object or a plain string.

    A list joins, with ``", "``, its non-empty string elements and the names of its
    object elements, skipping anything else; an object gives its ``name``; a string
    gives itself; any other value, invalid JSON or null gives ``""``.
    """
    v = F.try_parse_json(_c(json_text))
    kind = F.schema_of_variant(v)

    def element_name(e: Column) -> Column:
        ek = F.schema_of_variant(e)
        return (F.when(ek.startswith("OBJECT"), F.try_variant_get(e, "$.name", "string"))
                 .when(ek == F.lit("STRING"), F.try_variant_get(e, "$", "string")))

    elements = F.try_variant_get(v, "$", "array<variant>")
    from_list = artist_string(F.transform(elements, element_name))
    return F.coalesce(
        F.when(kind.startswith("ARRAY"), from_list)
         .when(kind.startswith("OBJECT"), F.try_variant_get(v, "$.name", "string"))
         .when(kind == F.lit("STRING"), F.try_variant_get(v, "$", "string")),
        F.lit(""),
    )
