"""Flattening documents whose fields nobody declared.

Every JSON object is opened at any depth, and what is not an object is a leaf.  The first
pass writes each document as a map from paths to values.  The paths that occur then name
the columns of the flat table, so a field that a source adds tomorrow is kept without a
change of code.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.sources.tables import read_api_pages, read_doc_files
from viewlens.workspace import fresh_path


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def documents_in(body: str | None, items: bool) -> list[dict]:
    """The objects that a JSON text holds: of its ``items`` list, or its elements, or itself.

    Text that does not parse has none.  Of equal keys in one object the last counts.
    """
    try:
        found = json.loads(body or "", parse_constant=_refuse)
    except (ValueError, RecursionError):
        return []
    if items:
        found = found.get("items") if isinstance(found, dict) else None
        found = found if isinstance(found, list) else []
    return [d for d in (found if isinstance(found, list) else [found]) if isinstance(d, dict)]


def leaves(document: dict) -> list[tuple[str, str]]:
    """(path, value) of every leaf, both as JSON text; an empty object has no leaf."""
    found, open_ones = [], [((), document)]
    while open_ones:
        path, value = open_ones.pop()
        if isinstance(value, dict):
            open_ones += [((*path, key), inner) for key, inner in reversed(value.items())]
        else:
            found.append((json.dumps(path), json.dumps(value)))
    return found


def document_leaves(bodies: DataFrame, items: bool) -> DataFrame:
    """One row per document in the column ``body``: ``origin``, ``position`` and the map ``leaves``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.string())
        for batch in batches:
            for origin, body in zip(batch.column("origin").to_pylist(), batch.column("body").to_pylist()):
                found = [leaves(d) for d in documents_in(body, items)]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([origin] * len(found)), pa.array(range(len(found)), pa.int32()), pa.array(found, kind)],
                        ["origin", "position", "leaves"])

    return bodies.select("origin", "body").mapInArrow(run, "origin string, position int, leaves map<string, string>")


def value_type(value: Column) -> Column:
    """``boolean``, ``list``, ``number`` or ``string`` for the JSON text of a leaf; null for null."""
    first = F.substring(value, 1, 1)
    return (F.when(first == '"', "string").when(first == "[", "list").when(first.isin("t", "f"), "boolean")
            .when(value != "null", "number"))


def path_report(documents: DataFrame) -> DataFrame:
    """Per path: documents with a leaf there, how many are null, and the types of the others."""
    rows = documents.select(F.explode("leaves").alias("path", "value"))
    found = rows.groupBy("path").agg(
        F.count("*").alias("n_documents"), F.count_if(F.col("value") == "null").alias("n_nulls"),
        F.sort_array(F.collect_set(value_type(F.col("value")))).alias("types"))
    return found.withColumn("path", F.from_json("path", "array<string>"))


def column_names(paths: list[list[str]], taken: tuple[str, ...] = ("origin", "position")) -> list[str]:
    """A column name for each path: its keys joined by points, numbered where names differ in case at most."""
    names, used = [], {t.lower() for t in taken}
    for path in paths:
        name, number = ".".join(path), 1
        while name.lower() in used or not name:
            number += 1
            name = f"{'.'.join(path)}#{number}"
        used.add(name.lower())
        names.append(name)
    return names


def flat_table(documents: DataFrame, paths: list) -> DataFrame:
    """One row per document and one column per path, from rows of ``path_report``.

    A path whose values are all numbers, booleans or strings gets a column of that type; lists
    and mixed values stay JSON text.
    """
    kinds = {("number",): "double", ("boolean",): "boolean", ("string",): "string"}
    columns = []
    for row, name in zip(paths, column_names([r.path for r in paths])):
        value = F.col("leaves")[json.dumps(row.path)]
        kind = kinds.get(tuple(row.types))
        if kind == "string":
            value = F.get_json_object(F.concat(F.lit("["), value, F.lit("]")), "$[0]")
        elif kind:
            value = F.when(value != "null", value).cast(kind)
        columns.append(value.alias(name))
    return documents.select("origin", "position", *columns)


def flatten_unknown(documents: DataFrame, target: str) -> DataFrame:
    """Writes the paths and the flat table of documents below ``target``; returns the paths.

    ``documents`` comes from ``document_leaves`` and is written first, since both need it.
    """
    spark = documents.sparkSession
    documents.write.parquet(f"{target}/leaves")
    stored = spark.read.parquet(f"{target}/leaves")
    path_report(stored).write.parquet(f"{target}/paths")
    paths = spark.read.parquet(f"{target}/paths")
    # As many rows as the flat table has columns.
    flat_table(stored, paths.orderBy("path").collect()).write.parquet(f"{target}/flat")
    return paths


def flatten_undeclared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten all page items and exported documents by the paths that occur in them, and list those."""
    pages = read_api_pages(spark, tables_dir).select(F.concat(F.lit("page "), "page_id").alias("origin"), "body")
    files = read_doc_files(spark, tables_dir).select(F.concat(F.lit("file "), "path").alias("origin"), "body")
    documents = document_leaves(pages, True).unionByName(document_leaves(files, False))
    return flatten_unknown(documents, fresh_path(spark, "undeclared"))
