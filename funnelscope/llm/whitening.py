"""Whitening of vectors with distributed block matrices.

The centred vectors are packed into the blocks of a ``BlockMatrix``. Multiplied by
its own transpose it gives the scatter matrix, whose size depends on the dimension
alone; the eigenvectors of that, scaled by the spread along them, are the whitening
matrix. The block matrix times the whitening matrix is the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.llm.shared import keep
from funnelscope.llm.vectors import matrix

#: Numbers in one block, and blocks that one task multiplies.
BLOCK_CELLS, TASK_BLOCKS = 1 << 17, 32
#: Directions with a smaller share of the total variance than this are taken to have none.
NO_VARIANCE = 1e-12

_INTS = pa.list_(pa.int32())
_MATRIX = pa.struct(
    [("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()), ("colPtrs", _INTS), ("rowIndices", _INTS), ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_())]
)
_PLACE = T.StructType([T.StructField("_1", T.LongType()), T.StructField("_2", T.LongType())])


def whiten(vectors: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """Coordinates of every vector along the directions of most variance, each scaled to variance 1.

    ``vector_column`` holds arrays of whole numbers (long), all of one length.
    Returns a row for each vector, repeated ones included: the id, ``n`` (vectors),
    ``deviation`` (the sum over dimensions of ``(n * x - sum)`` squared, exact;
    decimal), ``whitened`` and ``explained`` (arrays with an entry for each
    component, by falling variance: the coordinate, and the component's share of
    the variance) and ``identity_error`` (how far the covariance of all coordinates
    is from the identity at most). Directions without variance are no components,
    so fewer than ``components`` may come back, and none for a table of equal
    vectors. Null vectors are left out; a table without vectors gives no rows.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("x")).where("x IS NOT NULL")
    out = T.StructType(
        [
            T.StructField(id_column, own.schema["id"].dataType),
            T.StructField("n", T.LongType()),
            T.StructField("deviation", T.DecimalType(38, 0)),
            T.StructField("whitened", T.ArrayType(T.DoubleType())),
            T.StructField("explained", T.ArrayType(T.DoubleType())),
            T.StructField("identity_error", T.DoubleType()),
        ]
    )
    n, sums = _sums(own)
    if not n:
        return spark.createDataFrame([], out)
    blocks = _numbered(keep(_centred_blocks(own, n, sums), "centred-blocks"))
    count = blocks.count()
    centred = _block_matrix(blocks, count, len(sums))

    mid_splits = -(-count // TASK_BLOCKS)
    scatter = _multiply(centred.transpose(), centred, mid_splits).toLocalMatrix().toArray()
    variance, directions = np.linalg.eigh(scatter / n)
    order = np.argsort(-variance)[:components]
    total = variance.sum()
    order = order[variance[order] > total * NO_VARIANCE]
    explained = (variance[order] / total).tolist() if len(order) else []
    whitening = directions[:, order] / np.sqrt(variance[order])
    if not explained:
        return blocks.select(F.explode(F.arrays_zip("ids", "deviations")).alias("r")).select(
            F.col("r.ids").alias(id_column), F.lit(n).alias("n"), F.col("r.deviations").alias("deviation"), F.array().cast("array<double>").alias("whitened"), F.array().cast("array<double>").alias("explained"), F.lit(0.0).alias("identity_error")
        )

    # The product has as many partitions as the larger factor, so the small one is dealt over enough of them.
    factor = DenseMatrix(*whitening.shape, whitening.ravel(order="F"))
    factor = BlockMatrix(spark.sparkContext.parallelize([((0, 0), factor)], mid_splits), len(sums), len(order))
    product = callMLlibFunc("getMatrixBlocks", _multiply(centred, factor, 1)._java_matrix_wrapper._java_model)
    product = product.select(F.col("_1._1").cast("long").alias("block"), F.unwrap_udt("_2")["values"].alias("values"))
    projected = keep(blocks.select("block", "ids", "deviations").join(product, "block"), "whitened-blocks")
    error = _identity_error(projected, n, len(order))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, deviations = batch.column("ids")[i].values, batch.column("deviations")[i].values
                size = len(ids)
                values = _coordinates(batch, i, len(order))[:size]
                ends = pa.array(np.arange(size + 1) * len(order), pa.int32())
                repeat = pa.array(explained * size, pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.full(size, n)), deviations, pa.ListArray.from_arrays(ends, pa.array(values.ravel())), pa.ListArray.from_arrays(ends, repeat), pa.array(np.full(size, error))],
                    names=out.names,
                )

    return projected.select("ids", "deviations", "values").mapInArrow(rows, out)


def _sums(own: DataFrame) -> tuple[int, list[int]]:
    """How many vectors there are, and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, None
        for batch in batches:
            if batch.num_rows:
                n += batch.num_rows
                part = matrix(batch, "x").sum(axis=0)
                sums = part if sums is None else sums + part
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "sums": [sums.tolist()]}, pa.schema([("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    parts = own.select("x").mapInArrow(add, "n long, sums array<long>")
    by_place = parts.select("n", F.posexplode("sums").alias("place", "part")).groupBy("place").agg(F.sum("n").alias("n"), F.sum("part").alias("total"))
    found = by_place.orderBy("place").collect()  # one row for each dimension
    return (found[0]["n"] if found else 0), [row["total"] for row in found]


def _centred_blocks(own: DataFrame, n: int, sums: list[int]) -> DataFrame:
    """Blocks of centred vectors, numbered within their partition; the last one of a partition ends in rows of zeros."""
    width = len(sums)
    height = max(1, BLOCK_CELLS // max(1, width))
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("place", T.LongType()),
            T.StructField("ids", T.ArrayType(own.schema["id"].dataType)),
            T.StructField("deviations", T.ArrayType(T.DecimalType(38, 0))),
            T.StructField("matrix", MatrixUDT()),
        ]
    )
    totals = np.array(sums, dtype=np.int64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held, place = 0, 0

        def block(table: pa.Table, part: int, place: int) -> pa.RecordBatch:
            x = np.concatenate([matrix(b, "x") for b in table.to_batches()])
            apart = x * n - totals  # whole numbers, so nothing is lost before the division
            values = np.zeros((height, width))
            values[: len(x)] = apart / n
            limit = int(np.abs(apart).max(initial=0))
            exact = apart if limit * limit * width < 2**63 else apart.astype(object)
            deviations = pa.array((exact * exact).sum(axis=1).tolist(), pa.decimal128(38, 0))
            cells = {"type": 1, "numRows": height, "numCols": width, "colPtrs": None, "rowIndices": None, "values": values.ravel(order="F"), "isTransposed": False}
            one = lambda array: pa.ListArray.from_arrays(pa.array([0, len(array)], pa.int32()), array)
            ids = table.column("id").combine_chunks()
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([place], pa.int64()), one(ids), one(deviations), pa.array([cells], _MATRIX)], names=schema.names
            )

        part = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part")[0].as_py()
            waiting.append(batch)
            held += batch.num_rows
            while held >= height:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, height), part, place)
                waiting, held, place = table.slice(height).to_batches(), held - height, place + 1
        if held:
            yield block(pa.Table.from_batches(waiting), part, place)

    return own.select("id", "x", F.spark_partition_id().alias("part")).mapInArrow(pack, schema)


def _numbered(blocks: DataFrame) -> DataFrame:
    """Number the blocks from 0, by the counts of earlier partitions, of which there is one row each."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = blocks.groupBy("part").agg(F.count(F.lit(1)).alias("held")).select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("first"))
    return blocks.join(F.broadcast(firsts), "part").select((F.col("first") + F.col("place")).alias("block"), "ids", "deviations", "matrix")


def _block_matrix(blocks: DataFrame, count: int, width: int) -> BlockMatrix:
    """The blocks, one below the other, as one distributed matrix."""
    height = max(1, BLOCK_CELLS // max(1, width))
    place = F.struct(F.col("block").alias("_1"), F.lit(0).cast("long").alias("_2")).cast(_PLACE)
    model = callMLlibFunc("createBlockMatrix", blocks.select(place.alias("_1"), F.col("matrix").alias("_2")), height, width, count * height, width)
    return BlockMatrix(model, height, width)


def _multiply(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """The product; the sum over inner blocks is split over so many tasks for each block of the result."""
    model = left._java_matrix_wrapper._java_model.multiply(right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(model, left.rowsPerBlock, right.colsPerBlock)


def _coordinates(batch: pa.RecordBatch, row: int, width: int) -> np.ndarray:
    """A block of the product, one row for each vector."""
    return batch.column("values")[row].values.to_numpy().reshape(width, -1).T


def _identity_error(projected: DataFrame, n: int, width: int) -> float:
    """The greatest difference between the covariance of all coordinates and the identity."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for i in range(batch.num_rows):
                values = _coordinates(batch, i, width)  # centred, as the vectors were; rows of zeros add nothing
                total += values.T @ values
        yield pa.RecordBatch.from_pydict({"total": [total.ravel()]})

    parts = projected.select("values").mapInArrow(add, "total array<double>").select(F.posexplode("total").alias("place", "part"))
    sums = parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()  # one row for each pair of components
    return float(np.abs(np.array([row["total"] for row in sums]).reshape(width, width) / n - np.eye(width)).max())
