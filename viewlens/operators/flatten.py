"""Flattening nested documents into one column per leaf path.

The flat form exists for export to tools that want plain columns.  Flattening
walks the DataFrame's schema on the driver and emits a single ``select`` of
aliased leaves, so it is a projection that Spark pipelines with the scan; no
rows move.  Lists are kept whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of all non-struct fields, depth first, in schema order."""
    out: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, path))
        else:
            out.append(path)
    return out


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """One top-level column per leaf, named by its path joined with ``sep``.

    A null parent struct gives null in all its leaves.  Raises when two paths
    would get the same name.
    """
    paths = leaf_paths(df.schema)
    names = [sep.join(p) for p in paths]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"flattened column names collide: {dupes}")
    cols = []
    for path, name in zip(paths, names):
        c = F.col(f"`{path[0]}`")
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(name))
    return df.select(*cols)


def encode_lists_as_json(df: DataFrame) -> DataFrame:
    """Every list column becomes its JSON text; null stays null, inside the lists too."""
    return df.select(
        *[
            F.to_json(F.col(f"`{f.name}`"), {"ignoreNullFields": "false"}).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def widen_numbers(df: DataFrame) -> DataFrame:
    """Every integer or floating column becomes DOUBLE of the same value."""
    return df.select(
        *[
            F.col(f"`{f.name}`").cast("double").alias(f.name)
            if isinstance(f.dataType, T.NumericType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


# Text form of timestamps: ISO-8601 with microseconds and the UTC offset.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def stringify(df: DataFrame) -> DataFrame:
    """Every column that is neither numeric nor boolean becomes text; null stays null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.NumericType, T.BooleanType, T.StringType)):
            cols.append(c)
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(c, TIMESTAMP_TEXT_FORMAT).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(c, {"ignoreNullFields": "false"}).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def split_columns(df: DataFrame, key: str, group: list[str]) -> tuple[DataFrame, DataFrame]:
    """(key + the ``group`` columns present, key + every other column).

    Raises when none of the ``group`` columns exist.
    """
    present = [c for c in group if c in df.columns]
    if not present:
        raise ValueError(f"none of the columns {group} exist; cannot split")
    rest = [c for c in df.columns if c != key and c not in present]
    return df.select(key, *present), df.select(key, *rest)
