"""PCA whitening of embeddings using Spark MLlib's ``BlockMatrix``.

The centred vectors form the rows of a tall matrix, split into indexed blocks. Multiplying its
transpose by itself gives the scatter matrix, whose eigenvectors are computed on the driver.
Multiplying the tall matrix by the whitening matrix gives the whitened rows.

MLlib partitions a multiplication by output block, so a single task would compute the whole scatter
matrix. To parallelize it, each row block is assigned to one of several block columns (*lanes*),
with zeros in the others. Both multiplications then produce a grid of independent output blocks:
partial scatter matrices, which are summed, and blocks of whitened rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rollcall.llm.arrays import to_list_array, unpack_binary
from rollcall.llm.steps import materialize
from rollcall.operators.ordering import with_running_total

# With more dimensions, the scatter matrix would not fit in driver memory.
MAX_DIMENSIONS = 8192

BLOCK_VALUES = 2**16

# MLlib holds all of a task's blocks in memory during a multiplication.
_BLOCKS_PER_TASK = 64


@dataclass(frozen=True)
class Whitening:
    """A whitening model: the ``mean`` and principal ``components`` of ``n_vectors`` vectors.

    The components are unit column vectors, sorted by descending ``variances``. ``total_variance``
    is the variance summed over all components, including any that were dropped.
    """

    n_vectors: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def matrix(self) -> np.ndarray:
        """The projection matrix that maps centred rows to whitened rows."""
        return self.components / np.sqrt(self.variances)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet table, for projecting later vectors into the same space.

        Row 0 holds the mean and total variance. Every other row holds a component and its variance.
        """
        vectors = np.vstack([self.mean, self.components.T])
        columns = {
            "number": np.arange(len(vectors)),
            "n_vectors": np.full(len(vectors), self.n_vectors),
            "variance": np.append(self.total_variance, self.variances),
            "vector": pa.array([*vectors], pa.list_(pa.float64())),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by :meth:`save`."""
        table = spark.read.parquet(path).toArrow().sort_by("number")
        vectors = np.vstack(table["vector"].to_numpy())
        variances = table["variance"].to_numpy()
        n_vectors = table["n_vectors"][0].as_py()
        return cls(
            n_vectors, vectors[0], vectors[1:].T, variances[1:], float(variances[0])
        )


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and contains no null, infinite or NaN values."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def _to_dense_matrix(values: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*values.shape, values.ravel("F"))


def _pack_blocks(
    height: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk of up to ``height`` rows into a single row of list columns."""
    for batch in batches:
        for chunk in (batch[start:][:height] for start in range(0, len(batch), height)):
            arrays = [
                to_list_array(column, np.array([0, len(chunk)]))
                for column in chunk.columns
            ]
            yield pa.record_batch(arrays, chunk.schema.names)


def _centre_blocks(mean: np.ndarray, height: int, batches) -> Iterator[pa.RecordBatch]:
    """Yield each block's mean-centred vectors as a dense matrix, zero-filling missing rows."""
    for batch in batches:
        for block_idx, vectors in zip(batch["number"].to_pylist(), batch["vector"]):
            lengths = vectors.values.value_lengths().fill_null(-1).to_numpy()
            matrix = np.zeros((height, len(mean)))
            rows = matrix[: len(lengths)]
            rows[np.arange(len(mean)) < lengths[:, None]] = (
                vectors.values.flatten().to_numpy()
            )
            rows[lengths >= 0] -= mean
            yield pa.record_batch(
                {"number": [block_idx], "values": [matrix.tobytes("F")]}
            )


class _TallMatrix:
    """A block matrix of mean-centred ``vector`` rows. Stored blocks retain all input columns."""

    def __init__(self, df: DataFrame, mean: np.ndarray, block_values: int):
        block_schema = StructType()
        for field in df.schema:
            block_schema.add(field.name, ArrayType(field.dataType))
        blocks = df.mapInArrow(
            partial(_pack_blocks, max(block_values // len(mean), 1)), block_schema
        )
        metadata_columns = {
            "serial": F.monotonically_increasing_id(),
            "height": F.size("vector"),
        }
        self.blocks = materialize(blocks.withColumns(metadata_columns))
        self._n_blocks, height = self.blocks.select(
            F.count("*"), F.max("height")
        ).first()
        n_cores = min(df.sparkSession.sparkContext.defaultParallelism, self._n_blocks)
        self.n_lanes = math.ceil(
            math.sqrt(max(n_cores, self._n_blocks / _BLOCKS_PER_TASK))
        )

        block_ids = self.blocks.select("serial", F.lit(0).alias("all"))
        numbered = with_running_total(block_ids, "place", F.lit(1), ["all"], ["serial"])
        self.numbers = materialize(
            numbered.select("serial", (F.col("place") - 1).alias("number"))
        )
        vectors = self.blocks.select("serial", "vector").join(self.numbers, "serial")
        centred = vectors.repartition(self.n_lanes**2).mapInArrow(
            partial(_centre_blocks, mean, height), "number long, values binary"
        )
        self._centred = centred.rdd
        self._shape = (height, len(mean))

    def in_lanes(self, assign_lane: Callable[[int], int]) -> BlockMatrix:
        """Build a ``BlockMatrix`` with block ``i`` in block column ``assign_lane(i) % n_lanes``."""
        (height, width), n_lanes = self._shape, self.n_lanes
        blocks = self._centred.map(
            lambda row: (
                (row[0], assign_lane(row[0]) % n_lanes),
                DenseMatrix(height, width, bytes(row[1])),
            )
        )
        return BlockMatrix(
            blocks, height, width, self._n_blocks * height, n_lanes * width
        )


def covariance(
    df: DataFrame, column: str = "embedding", block_values: int = BLOCK_VALUES
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and population covariance of the finite vectors."""
    vectors = df.filter(is_finite(column)).select(F.col(column).alias("vector"))
    n_vectors, n_dims = vectors.select(F.count("*"), F.max(F.size("vector"))).first()
    if not n_dims:
        return n_vectors, np.empty(0), np.empty((0, 0))
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors may have {MAX_DIMENSIONS} dimensions at most, not {n_dims}"
        )
    entries = vectors.select(F.posexplode(F.col("vector").cast("array<double>")))
    sums = [total for _, total in sorted(entries.groupBy("pos").sum("col").collect())]
    mean = np.array(sums) / n_vectors

    tall_matrix = _TallMatrix(vectors, mean, block_values)
    n_lanes = tall_matrix.n_lanes
    left = tall_matrix.in_lanes(lambda i: i)
    right = tall_matrix.in_lanes(lambda i: i // n_lanes)
    partial_sums = (
        left.transpose()
        .multiply(right)
        .blocks.values()
        .map(lambda block: block.toArray())
    )
    return n_vectors, mean, partial_sums.treeReduce(np.add) / n_vectors


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    block_values: int = BLOCK_VALUES,
) -> Whitening:
    """Fit a whitening model to ``column``, keeping the top ``n_components`` (default: all).

    Each component's sign is chosen to make its largest-magnitude entry positive, and components
    with equal variance are ordered deterministically. Zero-variance directions cannot be whitened
    and are dropped, so an empty DataFrame or a single vector yields no components.

    Vectors that are null or contain null or non-finite values are skipped, short vectors are
    zero-padded, and duplicates all count. Other columns are ignored. ``block_values`` affects
    performance, and changes the result only through floating-point rounding.
    """
    n_vectors, mean, cov = covariance(df, column, block_values)
    variances, components = np.linalg.eigh(cov)
    precision = np.finfo(float).eps * len(mean)
    noise_floor = precision * variances.max(initial=0) + precision**2 * (mean @ mean)
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:n_components]
    components = components[:, top_indices]
    components *= [np.sign(max(component, key=abs)) for component in components.T]
    return Whitening(
        n_vectors, mean, components, variances[top_indices], float(cov.trace())
    )


def whiten(
    df: DataFrame,
    model: Whitening,
    column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Add ``whitened``: each vector centred, projected by the model and scaled to unit variance.

    The result is null if the vector is null, contains a null or non-finite value, or has more
    dimensions than the model. Short vectors are zero-padded. Rows are transformed independently,
    and duplicates are preserved. Other columns pass through, except that an existing ``whitened``
    column is overwritten. Empty input yields empty output.
    """
    spark, (n_dims, n_components) = df.sparkSession, model.components.shape
    is_valid = is_finite(column) & (F.size(column) <= n_dims)
    if not n_components or df.isEmpty():
        return df.withColumn(
            "whitened", F.when(is_valid, F.array().cast("array<double>"))
        )
    vector = F.when(is_valid, F.col(column)).alias("vector")
    tall_matrix = _TallMatrix(
        df.select(vector, F.struct("*").alias("row")), model.mean, block_values
    )

    lanes = range(tall_matrix.n_lanes)
    diagonal_blocks = spark.sparkContext.parallelize(lanes, 1).map(
        lambda lane: ((lane, lane), _to_dense_matrix(model.matrix))
    )
    shape = len(lanes) * n_dims, len(lanes) * n_components
    projection_matrix = BlockMatrix(diagonal_blocks, n_dims, n_components, *shape)
    product = tall_matrix.in_lanes(lambda i: i).multiply(projection_matrix).blocks
    projected = spark.createDataFrame(
        product.map(lambda kv: (kv[0][0], kv[1].toArray().tobytes())),
        "number long, values binary",
    )

    @F.arrow_udf("array<array<double>>")
    def unpack_matrices(matrices: pa.Array) -> pa.Array:
        values, offsets = unpack_binary(matrices, np.float64)
        vectors = to_list_array(values, np.arange(0, len(values) + 1, n_components))
        return to_list_array(vectors, offsets // n_components)

    blocks = tall_matrix.blocks.join(
        projected.join(tall_matrix.numbers, "number"), "serial"
    )
    whitened = F.slice(unpack_matrices("values"), 1, F.col("height")).alias("whitened")
    exploded = blocks.select(F.inline(F.arrays_zip("row", "vector", whitened)))
    row = F.col("row").withField(
        "whitened", F.when(F.isnotnull("vector"), F.col("whitened"))
    )
    return exploded.select(row.alias("row")).select("row.*")


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix.

    Avoids matrix operations so that it can validate them. Intended for low-dimensional vectors.
    """
    entries = df.select(column, F.posexplode(column).alias("i", "x"))
    pairs = entries.select("i", "x", F.posexplode(column).alias("j", "y")).groupBy(
        "i", "j"
    )
    errors = pairs.agg(F.expr("abs(covar_pop(x, y) - int(i = j))").alias("error"))
    return errors.select(F.max("error")).first()[0] or 0.0
