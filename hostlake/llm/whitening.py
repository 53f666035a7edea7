"""PCA whitening for embeddings: project onto the principal components and scale to unit variance.

Components are computed by Lanczos bidiagonalisation of the centred rows, so the input covariance matrix is never
materialized. Rows are packed once into dense blocks in shared scratch space. Each iteration is one pass over the
blocks, without shuffling them, in which each task returns a single vector.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    floor,
    forall,
    lit,
    posexplode_outer,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from hostlake.llm.bidiagonal import truncated_svd
from hostlake.session import ScratchSpace, cached

ENTRIES_PER_TASK = 2**24

# Above this many tasks, per-task vectors are pre-aggregated into this many partitions before being collected.
PARTIAL_SUMS = 64

# Variances below this fraction of the total are treated as rounding error.
_EPSILON = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on ``count`` vectors, using population variances.

    ``sums`` holds per-dimension sums, exact for integers and None on overflow. ``components`` holds unit row vectors
    in descending order of variance, each with its largest-magnitude entry positive. ``identity_error`` is the maximum
    absolute difference between the measured covariance of the whitened vectors and the identity matrix.
    """

    count: int
    sums: list[int | float | None]
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Project mean-centred rows onto the components and scale to unit variance."""
        return centred @ self.components.T / np.sqrt(self.variances)


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite values."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def quantise(vector: Column, steps: int) -> Column:
    """Quantise a vector to integers by scaling each element by ``steps`` and rounding down."""
    return transform(vector, lambda x: floor(x.cast("double") * steps))


def fit_whitening(vectors: DataFrame, components: int) -> WhiteningModel:
    """Fit up to ``components`` principal components on the valid values of ``vector``. Other columns are ignored.

    Rows are not deduplicated. Vectors are zero-padded to the longest length. Zero-variance directions cannot be
    whitened, so rank-deficient input yields fewer components and empty input yields none. Components with equal
    variances form an arbitrary orthonormal basis.
    """
    if components <= 0:
        raise ValueError(f"components must be positive, not {components}")
    valid_vectors = vectors.select("vector").where(is_valid_vector(col("vector")))
    model = _fit_mean(valid_vectors)
    if not (dimensions := len(model.mean)):
        return model

    tasks = -(-model.count * dimensions // ENTRIES_PER_TASK)
    packed = valid_vectors.mapInArrow(
        partial(_pack_blocks, dimensions=dimensions), "kind string, entries binary"
    )
    with ScratchSpace() as scratch, cached(
        scratch.write(packed).coalesce(tasks)
    ) as blocks:
        average = partial(_average_over_blocks, blocks, tasks, model)
        if (
            total_variance := average(lambda rows: np.sum(rows**2)).item()
        ) <= _rounding_variance(model):
            return model
        variances, directions = truncated_svd(
            lambda left: average(partial(_covariance_products, left=left)),
            dimensions,
            components,
            total_variance,
        )
        signs = np.sign(
            np.take_along_axis(
                directions, np.abs(directions).argmax(axis=1)[:, None], axis=1
            )
        )
        has_variance = variances > _EPSILON * total_variance
        model = replace(
            model,
            components=(signs * directions)[has_variance],
            variances=variances[has_variance],
        )
        moments = average(partial(_compute_moments, model=model)).reshape(
            -1, len(model.variances)
        )
    covariance = moments[1:] - np.outer(moments[0], moments[0])
    error = np.abs(covariance - np.eye(len(covariance))).max()
    return replace(model, total_variance=total_variance, identity_error=float(error))


def whitened(vector: Column, model: WhiteningModel) -> Column:
    """Apply the whitening transform to a vector column, returning null for invalid vectors.

    Vectors are zero-padded or truncated to the model's dimensions.
    """

    def whiten_batch(vectors: pa.Array) -> pa.Array:
        coordinates = model.project(_to_matrix(vectors, len(model.mean)) - model.mean)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(model.variances)
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=vectors.is_null()
        )

    return arrow_udf(whiten_batch, "array<double>")(
        when(is_valid_vector(vector), vector)
    )


def scaled_squared_distance(vector: Column, model: WhiteningModel) -> Column:
    """Return an integer vector's squared distance from the mean, scaled by ``count ** 2`` to keep it an integer.

    The result is exact, or null on 64-bit overflow.
    """
    sums = lit(model.sums).cast("array<long>")

    def square_deviation(value: Column, total: Column) -> Column:
        deviation = try_subtract(
            try_multiply(coalesce(value, lit(0)), lit(model.count)), total
        )
        return try_multiply(deviation, deviation)

    squares = zip_with(vector, sums, square_deviation)
    return aggregate(squares, lit(0).cast("long"), lambda total, x: try_add(total, x))


def _fit_mean(vectors: DataFrame) -> WhiteningModel:
    """Fit a model with only the count, sums and mean. Empty vectors are counted under a null dimension."""
    exploded = vectors.select(posexplode_outer("vector").alias("dimension", "entry"))
    totals = exploded.groupBy("dimension").agg(
        F.count("*").alias("rows"),
        try_sum("entry").alias("exact"),
        F.sum(col("entry").cast("double")).alias("sum"),
    )
    stats = {row.dimension: row for row in totals.collect()}
    count = sum(stats[dimension].rows for dimension in (None, 0) if dimension in stats)
    ordered_stats = [
        stats[dimension] for dimension in range(len(stats) - (None in stats))
    ]
    mean = np.array(
        [(row.sum if row.exact is None else row.exact) / count for row in ordered_stats]
    )
    return WhiteningModel(
        count,
        [row.exact for row in ordered_stats],
        mean,
        np.empty((0, len(mean))),
        np.empty(0),
    )


def _rounding_variance(model: WhiteningModel) -> float:
    """Return the spurious variance that identical vectors can show due to rounding error in their mean."""
    return np.sum((1e-14 * model.mean) ** 2)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into a dense block, using the narrowest lossless dtype because blocks are read many times."""
    for batch in batches:
        matrix = _to_matrix(batch["vector"], dimensions)
        with np.errstate(invalid="ignore", over="ignore"):
            dtype = next(
                dtype
                for dtype in ("<i2", "<f4", "<f8")
                if (matrix.astype(dtype) == matrix).all()
            )
        yield pa.record_batch(
            {"kind": [dtype], "entries": [matrix.astype(dtype).tobytes()]}
        )


def _average_over_blocks(
    blocks: DataFrame,
    tasks: int,
    model: WhiteningModel,
    total: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply ``total`` to each centred block in one pass and return the flattened sum divided by the row count."""

    def aggregate_block(values: np.ndarray) -> np.ndarray:
        return total(values.reshape(-1, len(model.mean)) - model.mean)

    sums = blocks.mapInArrow(partial(_sum_batches, term=aggregate_block), blocks.schema)
    if tasks > PARTIAL_SUMS:
        sums = sums.repartition(PARTIAL_SUMS).mapInArrow(
            partial(_sum_batches, term=np.asarray), blocks.schema
        )
    return (
        sum(np.frombuffer(buffer, dtype) for dtype, buffer in sums.collect())
        / model.count
    )


def _sum_batches(
    batches: Iterable[pa.RecordBatch], term: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    terms = (
        term(np.frombuffer(row["entries"], row["kind"]))
        for batch in batches
        for row in batch.to_pylist()
    )
    if (first := next(terms, None)) is not None:
        yield pa.record_batch(
            {
                "kind": ["<f8"],
                "entries": [np.asarray(sum(terms, first), "<f8").tobytes()],
            }
        )


def _covariance_products(rows: np.ndarray, left: np.ndarray) -> np.ndarray:
    projections = rows @ left
    return np.append(rows.T @ projections, projections @ projections)


def _compute_moments(rows: np.ndarray, model: WhiteningModel) -> np.ndarray:
    coordinates = model.project(rows)
    return np.vstack([coordinates.sum(axis=0), coordinates.T @ coordinates])
