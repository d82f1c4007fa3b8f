"""Whitened coordinates of embeddings along their strongest directions.

The covariance matrix is never built.  A block of trial directions is multiplied
by it in passes over the stored vectors, each task sending one small sum.
Chebyshev polynomials of the covariance damp the weak directions between two
solutions inside the block (Rayleigh-Ritz), until the error of the wanted
directions is down to rounding.  A few passes with a single direction first tell
how weak the weakest are: the narrower the damped range, the fewer passes follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.session import new_work_dir, write_table
from webweave.sources.tables import table_path

SCHEMA = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)
STEPS = 256.0
BLOCK_ENTRIES = 1 << 17
LOWEST_STEPS = 6
ROUNDING = float(np.finfo(float).eps)


def whole_steps(vector: Column) -> Column:
    """Every entry as a whole number of steps of 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return (F.size(vector) > 0) & finite


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """``width, block``: the vectors in blocks of a few thousand, each in the
    narrowest whole numbers that hold it, since every pass reads them again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ENTRIES // size + 1):
                x = _matrix(batch.column(0).slice(at, BLOCK_ENTRIES // size + 1))
                kind = np.result_type(np.int16, np.min_scalar_type(min(-1, x.min(), -x.max() - 1)))
                block = x.astype(kind)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.itemsize], pa.int32()), pa.array([block.tobytes()])], names=["width", "block"]
                )

    return vectors.mapInArrow(run, "width int, block binary")


def _summed(
    blocks: DataFrame, size: int, function: Callable[[np.ndarray], np.ndarray], kind: str = "double"
) -> np.ndarray:
    """The sum of ``function`` over all blocks of vectors.

    A task adds up its own blocks first, so what is shuffled and collected
    depends on the size of one vector, not on their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            function(np.frombuffer(block, f"<i{width}").reshape(-1, size).astype(np.int64))
            for batch in batches
            for width, block in zip(*(column.to_pylist() for column in batch.columns))
        )
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = blocks.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(cells.collect())])


def _lower_bound(multiply: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> float:
    """About the smallest eigenvalue, rather below it than above (Lanczos steps).

    The damping is right with any value; it is fastest with the true one."""
    basis = start / np.linalg.norm(start)
    inner = np.zeros((0, 0))
    for _ in range(min(LOWEST_STEPS, len(start))):
        image = multiply(basis[:, -1:])
        inner = np.pad(inner, (0, 1))
        inner[:, -1] = inner[-1, :] = (basis.T @ image)[:, 0]
        rest = image - basis @ (basis.T @ image)
        rest -= basis @ (basis.T @ rest)
        length = np.linalg.norm(rest)
        if length <= 1e-12 * np.abs(inner).max():
            break
        basis = np.hstack([basis, rest / length])
    values, vectors = np.linalg.eigh(inner)
    return max(0.0, float(values[0] - length * abs(vectors[-1, 0])))


def leading_directions(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int, block: int = 48, patience: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric, non-negative matrix and
    their unit vectors, largest first.

    ``multiply`` gives the product of the matrix and a block of columns.  The
    block is doubled after every ``patience`` rounds without success; once it
    spans the whole space, the solution inside it is the exact one.
    """
    chance = np.random.default_rng(7)
    width = min(size, max(block, count))
    lowest = _lower_bound(multiply, chance.standard_normal((size, 1))) if width < size else 0.0
    basis = np.linalg.qr(chance.standard_normal((size, width)))[0]
    previous = np.inf
    for turn in range(1, 10_000):
        image = multiply(basis)
        inner = basis.T @ image
        values, rotation = np.linalg.eigh((inner + inner.T) / 2)
        values, rotation = values[::-1], rotation[:, ::-1]
        basis, image = basis @ rotation, image @ rotation
        error = np.linalg.norm(image - basis * values, axis=0)[:count].max()
        certified = error <= 4 * ROUNDING * values[0]
        # Near rounding the error stops falling.
        settled = error <= 1e-12 * values[0] and error > previous / 2
        if certified or settled or basis.shape[1] == size:
            return np.maximum(values[:count], 0), basis[:, :count]
        previous = error
        basis = _damped(multiply, basis, image, values, lowest)
        if turn % patience == 0:
            more = min(size, 2 * basis.shape[1]) - basis.shape[1]
            basis = np.hstack([basis, chance.standard_normal((size, more)) * np.abs(basis).max()])
        basis = np.linalg.qr(basis)[0]
    raise RuntimeError("the strongest directions were not found")


def _damped(
    multiply: Callable[[np.ndarray], np.ndarray], basis: np.ndarray, image: np.ndarray, values: np.ndarray, lowest: float
) -> np.ndarray:
    """A Chebyshev polynomial of the matrix, times the basis.

    It stays small on eigenvalues from ``lowest`` up to the block's smallest one
    and grows fast above.  The degree is limited so that the largest eigenvalue
    does not drown the other wanted ones.
    """
    half = max(values[-1] - lowest, 1e-8 * values[0]) / 2
    middle = lowest + half
    growth = np.arccosh(max((values[0] - middle) / half, 1.0))
    degree = int(np.clip(20 / max(growth, 1e-9), 2, 12))
    first = scale = half / (values[0] - middle)
    before, now = basis, (image - middle * basis) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (multiply(now) - middle * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def whiten(
    embeddings: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each vector's coordinates along the strongest directions, with variance 1.

    Entries are read in whole steps of 1/256.  Mean and directions are fitted to
    the distinct vectors, each counted once however often it is repeated.  One
    row per vector and component: ``n`` distinct vectors; ``deviation``, the sum
    over the entries of (n * entry - sum of all)^2, exact; ``whitened``;
    ``explained``, the component's share of the whole variance; and
    ``identity_error``, how far the covariance of the fitted coordinates is from
    the identity.

    Vectors that are null, empty or hold a null or non-finite entry are left
    out; rows without an id stay.  Directions without variance have no rows, so
    an empty table, or one with a single distinct vector, gives none.  Vectors
    of different lengths raise a ``ValueError``.
    """
    spark = embeddings.sparkSession
    steps = embeddings.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("vec_id"), whole_steps(F.col(vector_col)).alias("x")
    )
    size, longest = steps.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if size is None:
        return spark.createDataFrame([], SCHEMA)
    if size != longest:
        raise ValueError(f"vectors have from {size} to {longest} entries")
    fitted = write_table(_packed(steps.select("x").distinct(), size), new_work_dir(spark, "whitening"))
    n, *sums = _summed(fitted, size, lambda x: np.append(len(x), x.sum(axis=0)), "long")
    sums = np.array(sums)
    mean = sums / n

    def multiply(directions: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ directions)).ravel()

        return _summed(fitted, size, product).reshape(size, -1) / n

    values, vectors = leading_directions(multiply, size, min(components, size))
    strong = values > size * ROUNDING * values[0]
    if not strong.any():
        return spark.createDataFrame([], SCHEMA)
    values, scaled = values[strong], vectors[:, strong] / np.sqrt(values[strong])
    kept = len(values)

    def spread(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        found = centred @ scaled
        return np.concatenate([[np.square(centred).sum()], found.sum(axis=0), (found.T @ found).ravel()])

    totals = _summed(fitted, size, spread) / n
    centre, products = totals[1 : kept + 1], totals[kept + 1 :].reshape(kept, kept)
    identity_error = float(np.abs(products - np.outer(centre, centre) - np.eye(kept)).max())
    explained = values / totals[0]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            rows = np.repeat(np.arange(len(x)), kept)
            component = np.tile(np.arange(kept), len(x))
            columns = [
                batch.column(0).take(pa.array(rows)),
                pa.array((component + 1).astype(np.int32)),
                pa.array(np.square(x).sum(axis=1)[rows]),
                pa.array((x @ sums)[rows]),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(explained[component]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "squares", "shared", "whitened", "explained"])

    found = steps.mapInArrow(
        project, "vec_id long, component int, squares long, shared long, whitened double, explained double"
    )
    whole = "decimal(38,0)"
    count = F.lit(int(n)).cast(whole)
    of_sums = F.lit(str(sum(int(s) ** 2 for s in sums))).cast(whole)
    deviation = count * count * F.col("squares").cast(whole) - 2 * count * F.col("shared").cast(whole) + of_sums
    return found.select(
        "vec_id",
        "component",
        F.lit(int(n)).cast("long").alias("n"),
        deviation.cast(whole).alias("deviation"),
        "whitened",
        "explained",
        F.lit(identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings of the folder along their four strongest directions."""
    found = whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
