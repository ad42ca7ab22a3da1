"""Near-duplicate embeddings: an epsilon grid order join by cosine similarity.

Unit vectors whose cosine is at least ``least_cosine`` lie within a distance epsilon.
Vectors are sorted by the grid cells of that width which they fall into along their
leading principal axes, and the sorted sequence is cut into blocks with bounding boxes.
The join starts from the whole sequence against itself and splits both sides into ever
smaller intervals, dropping pairs of intervals whose boxes are farther apart than
epsilon.  Only blocks that may hold a link are compared, by one matrix product a pair.
Pairs are dealt out by the stretches of the sequence that they lie in, so a block is sent
once to each stretch that it is compared with and not once to each block.

The axes come from a bounded sample (``SAMPLE``); they decide how much is skipped and
never what is found.  Equal vectors are joined as one, and each pair of blocks reports
counts and a spanning forest of its links, so groups of copies never become pairs.

Vectors that are null, empty or zero, or hold null or non-finite numbers, link with
nothing.  Vectors of different lengths do not link; each length is joined by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from viewlens.operators.components import component_labels
from viewlens.sources.tables import read_table
from viewlens.workspace import fresh_path

SAMPLE = 4000
AXES = 12
GRID_AXES = 4
BLOCK = 1024
#: Each interval of the sequence is split into so many.
FAN_OUT = 16
#: Pairs of blocks are dealt out by so many stretches of the sequence at least, and by more when
#: a stretch would hold more than ``STRETCH`` blocks, which bounds what one task holds.
STRETCHES = 8
STRETCH = 64
LINKS = pa.schema([("id", pa.int64()), ("n_links", pa.int64()), ("root", pa.int64())])


def unit_rows(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``width`` numbers as double-precision unit vectors."""
    rows = values.astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _cells(axes: np.ndarray, epsilon: float):
    """Adds the grid cell of each vector."""

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_rows(batch.column("vector").flatten().to_numpy(), len(axes))
            cell = np.floor(units @ axes[:, :GRID_AXES] / epsilon).astype(np.int32)
            bounds = pa.array(np.arange(len(cell) + 1) * cell.shape[1], pa.int32())
            yield batch.append_column("cell", pa.ListArray.from_arrays(bounds, pa.array(cell.ravel())))

    return cells


def _blocks(axes: np.ndarray, kind: type):
    """Packs consecutive vectors into blocks with their bounding boxes."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                values = part.column("vector").flatten().to_numpy()
                place = unit_rows(values, len(axes)) @ axes
                yield pa.RecordBatch.from_pydict({
                    "place": pa.array([(TaskContext.get().partitionId() << 32) + done]),
                    "low": [place.min(axis=0).tolist()],
                    "high": [place.max(axis=0).tolist()],
                    "ids": [part.column("id").to_numpy().tobytes()],
                    "copies": [part.column("copies").to_numpy().tobytes()],
                    "vectors": [values.astype(kind).tobytes()],
                })
                done += 1

    return blocks


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches through the links of a matrix."""
    none = np.iinfo(np.int64).max
    while True:
        columns = np.minimum(right, np.where(linked, left[:, None], none).min(axis=0))
        rows = np.minimum(left, np.where(linked, columns[None, :], none).min(axis=1))
        if (rows == left).all() and (columns == right).all():
            return rows, columns
        left, right = rows, columns


def _links_between(a: tuple, b: tuple, least_cosine: float) -> Iterator[pa.Table]:
    """Per vector with links between two blocks: how many, and the smallest vector it reaches there."""
    (a_ids, a_copies, a_units), (b_ids, b_copies, b_units) = a, b
    linked = a_units @ b_units.T >= least_cosine
    if a is b:
        np.fill_diagonal(linked, False)
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(rows):
        return
    linked = linked[np.ix_(rows, columns)]
    roots = _forest(linked, a_ids[rows], b_ids[columns])
    yield pa.table({"id": a_ids[rows], "n_links": linked @ b_copies[columns], "root": roots[0]})
    if a is not b:
        yield pa.table({"id": b_ids[columns], "n_links": a_copies[rows] @ linked, "root": roots[1]})


def _total(links: list[pa.Table]) -> pa.Table:
    """One row per vector and root."""
    total = pa.concat_tables([LINKS.empty_table(), *links]).group_by(["id", "root"]).aggregate([("n_links", "sum")])
    return total.rename_columns({"n_links_sum": "n_links"}).select(LINKS.names)


def _compare(width: int, kind: type, least_cosine: float):
    """The links of all pairs of blocks that were dealt out together."""

    def compare(pairs: pa.Table, blocks: pa.Table) -> pa.Table:
        held = {}
        for row in range(len(blocks)):
            get = lambda name, kind: np.frombuffer(blocks.column(name)[row].as_buffer(), kind)
            held[blocks.column("number")[row].as_py()] = get("ids", np.int64), get("copies", np.int64), unit_rows(get("vectors", kind), width)
        partners = {}
        for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist()):
            partners.setdefault(a, []).append(b)
        return _total([_total([t for b in others for t in _links_between(held[a], held[b], least_cosine)]) for a, others in partners.items()])

    return compare


def _dealt_out(pairs: DataFrame, n: int) -> DataFrame:
    """Pairs of ``n`` blocks with the two stretches of the sequence, ``one`` and ``two``, that they lie in."""
    size = min(STRETCH, -(-n // STRETCHES))
    stretch = lambda c: F.floor(F.col(c) / max(size, 1))
    return pairs.select("a", "b", stretch("a").alias("one"), stretch("b").alias("two"))


def _near_blocks(blocks: DataFrame, n: int, epsilon: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of block numbers whose bounding boxes lie within ``epsilon``."""
    level = 0
    while FAN_OUT**level < n:
        level += 1
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "a bigint, b bigint")
    for step in range(level - 1, -1, -1):
        size = FAN_OUT**step
        boxes = blocks.groupBy(F.floor(F.col("number") / size).alias("node")).agg(
            *[F.min(F.get("low", F.lit(i))).alias(f"low{i}") for i in range(AXES)],
            *[F.max(F.get("high", F.lit(i))).alias(f"high{i}") for i in range(AXES)],
        ).select("node", F.array(*[f"low{i}" for i in range(AXES)]).alias("low"), F.array(*[f"high{i}" for i in range(AXES)]).alias("high"))
        children = lambda c: F.explode(F.sequence(F.col(c) * FAN_OUT, F.col(c) * FAN_OUT + FAN_OUT - 1))
        split = pairs.select(children("a").alias("a"), "b").select("a", children("b").alias("b")).where("a <= b")
        split = split.join(boxes.toDF("a", "a_low", "a_high"), "a").join(boxes.toDF("b", "b_low", "b_high"), "b")
        behind = F.zip_with("a_low", "b_high", lambda x, y: x - y)
        ahead = F.zip_with("b_low", "a_high", lambda x, y: x - y)
        gap = F.zip_with(behind, ahead, lambda x, y: F.greatest(x, y))
        distance = F.aggregate(gap, F.lit(0.0), lambda total, g: total + F.when(g > 0, g * g).otherwise(0.0))
        pairs = split.where(distance <= (epsilon + 1e-9) ** 2).select("a", "b")
    return pairs


def _link_length(rows: DataFrame, width: int, least_cosine: float) -> DataFrame:
    """The columns of ``link_vectors`` for sound vectors that all have ``width`` numbers."""
    spark = rows.sparkSession
    folder = fresh_path(spark, "vectors")
    keys = [F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("key2")]
    rows = rows.select("vec_id", "vector", *keys)
    different = rows.groupBy("key", "key2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )

    epsilon = float(np.sqrt(2 - 2 * least_cosine))
    sample = np.array([r.vector for r in rows.select("vector").limit(SAMPLE).collect()], np.float64)
    units = unit_rows(sample, width)
    axes = np.linalg.svd((units - units.mean(axis=0)).T @ (units - units.mean(axis=0)))[0][:, :AXES]
    kind = np.float32 if rows.schema["vector"].dataType.elementType == FloatType() else np.float64
    placed = different.select("id", "copies", "vector").mapInArrow(
        _cells(axes, epsilon), f"id bigint, copies bigint, {rows.select('vector').schema.simpleString()[7:-1].replace(':', ' ', 1)}, cell array<int>"
    )
    order = [F.get("cell", F.lit(i)) for i in range(min(GRID_AXES, axes.shape[1]))]
    placed.repartitionByRange(*order).sortWithinPartitions(*order, "id").mapInArrow(
        _blocks(axes, kind), "place bigint, low array<double>, high array<double>, ids binary, copies binary, vectors binary"
    ).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    numbers = blocks.select("place", "low", "high").withColumn("number", F.row_number().over(Window.orderBy("place")).cast("bigint") - 1)
    numbers.write.parquet(f"{folder}/boxes")
    numbers = spark.read.parquet(f"{folder}/boxes")
    payload = blocks.select("place", "ids", "copies", "vectors").join(numbers.select("place", "number"), "place").drop("place")
    n = numbers.count()
    _dealt_out(_near_blocks(numbers, n, epsilon), n).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    needed = pairs.select(F.col("one").alias("first"), F.col("two").alias("second"), F.explode(F.array("a", "b")).alias("number"))
    sent = needed.distinct().join(payload, "number")
    compared = pairs.groupBy("one", "two").cogroup(sent.groupBy("first", "second")).applyInArrow(
        _compare(width, kind, least_cosine), "id bigint, n_links bigint, root bigint"
    )
    compared.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    labels = component_labels(links.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    linked = links.groupBy("id").agg(F.sum("n_links").alias("n")).join(labels.toDF("id", "label"), "id")
    groups = different.select("key", "key2", "id", "copies").join(linked, "id", "left")
    return rows.select("vec_id", "key", "key2").join(groups, ["key", "key2"]).select(
        "vec_id",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("label", "id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def link_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest ``vec_id`` reachable by links, itself included; it
    is kept.  Reads ``vec_id`` and ``embedding`` only.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"))
    lengths = rows.where(sound).groupBy(F.size("vector").alias("width")).count().where("count > 1").orderBy("width").collect()
    widths = [r.width for r in lengths]
    usable = sound & F.coalesce(F.size("vector").isin(widths), F.lit(False))
    found = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    for width in widths:
        found = found.unionByName(_link_length(rows.where(sound & (F.size("vector") == width)), width, least_cosine))
    return found


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
