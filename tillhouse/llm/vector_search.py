"""Exact top-k inner product search using a vector-approximation file (VA-file).

Each dimension is quantized into roughly equal-frequency cells, and a vector is approximated by its cell indices,
a few bits each (Weber, Schek and Blott, 1998). Scanning the approximations gives a lower and an upper bound for
every score. Exact vectors are then scored in descending order of upper bound (ascending order of minimum distance)
until no remaining candidate can displace the k-th result.

Each task searches one block of queries against one block of the file and returns at most ``k`` rows per query. Blocks
are replicated to many tasks, so exact vectors use the narrowest integer type that fits and are upcast only for scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tillhouse.llm.batches import RaggedArray
from tillhouse.llm.cluster import prepare_workers
from tillhouse.sources.scratch import materialize

_MAX_BOUNDS_PER_BATCH = 1 << 20
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


@dataclass(frozen=True)
class QuantizationGrid:
    """Per-dimension cell edges. Cell ``c`` of dimension ``d`` covers the integers in ``[edges[d, c], edges[d, c + 1])``."""

    edges: np.ndarray
    bits: int

    @property
    def dimensions(self) -> int:
        return len(self.edges)

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as its cell indices, bit-packed into a row of bytes."""
        cells = np.stack(
            [
                np.searchsorted(*pair, side="right") - 1
                for pair in zip(self.edges, vectors.T)
            ],
            axis=1,
        )
        bits = np.unpackbits(
            cells.astype(np.uint8)[:, :, None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        return np.packbits(
            bits.reshape(len(vectors), self.dimensions * self.bits), axis=1
        )

    def corners(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper corners (inclusive) of each approximation's bounding box."""
        bits = np.unpackbits(packed, axis=1, count=self.dimensions * self.bits).reshape(
            -1, self.dimensions, self.bits
        )
        cells = np.packbits(bits, axis=2, bitorder="little")[:, :, 0].astype(np.int64)
        dim_indices = np.arange(self.dimensions)
        return self.edges[dim_indices, cells], self.edges[dim_indices, cells + 1] - 1


@dataclass(frozen=True)
class ApproximationFile:
    """A grid and ``size`` materialized rows of ``place`` (row id), ``vec_id``, packed ``cells`` and exact ``vector``."""

    grid: QuantizationGrid
    rows: DataFrame
    size: int


def quantize_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each ``embedding`` component to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id or embedding, vectors with a null or non-finite component, and vectors whose
    squared norm would overflow a long.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # The filter also drops invalid components: a null makes this sum null, and Spark orders NaN above every number.
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
    valid_df = embeddings.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**63))
    return valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def build_approximation_file(vectors: DataFrame, bits: int = 5) -> ApproximationFile:
    """Build a VA-file from the output of ``quantize_embeddings``. Shorter vectors are zero-padded."""
    if not 1 <= bits <= 8:
        raise ValueError("A cell number takes 1 to 8 bits")
    prepare_workers(vectors.sparkSession)
    num_vectors, dimensions = vectors.agg(count("*"), F.max(F.size("vector"))).first()
    vectors = vectors.select("vec_id", _resize_vector(dimensions or 1))
    grid = _fit_grid(vectors, bits)

    @arrow_udf("binary")
    def encode_vectors(column: pa.Array) -> pa.Array:
        packed = grid.approximate(_to_matrix(column, grid.dimensions))
        return RaggedArray.of_lengths(
            packed.ravel(), np.full(len(packed), packed.shape[1])
        ).to_binary()

    rows = vectors.withColumn("cells", encode_vectors("vector")).withColumn(
        "place", monotonically_increasing_id()
    )
    rows = rows.withColumn(
        "vector", _downcast_vector(grid.edges.min(), grid.edges.max() - 1)
    )
    return ApproximationFile(grid, materialize(rows, "approximations"), num_vectors)


def search(
    va_file: ApproximationFile, queries: DataFrame, k: int, block_values: int = 1 << 20
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries must come from ``quantize_embeddings``. Ties are broken by lowest id, and a query never matches its own
    id. Duplicate rows in the file are separate results, duplicate queries are deduplicated, and different queries
    sharing an id are ranked together. Each file or query block holds at most roughly ``block_values`` components.
    """
    grid = va_file.grid
    queries = queries.select(
        col("vec_id").alias("query_id"), _resize_vector(grid.dimensions)
    ).distinct()
    queries = materialize(queries, "search-queries")
    min_max_exprs = F.min(array_min("vector")), F.max(array_max("vector"))
    num_queries, min_value, max_value = queries.agg(count("*"), *min_max_exprs).first()
    queries = queries.withColumn(
        "vector", _downcast_vector(min_value or 0, max_value or 0)
    )
    num_file_blocks = max(1, ceil(va_file.size * grid.dimensions / block_values))
    min_query_blocks = (
        queries.sparkSession.sparkContext.defaultParallelism / num_file_blocks
    )
    num_query_blocks = ceil(
        max(num_queries * grid.dimensions / block_values, min_query_blocks)
    )

    def group_by_tile(
        df: DataFrame, block_col: str, key: Column, replica_col: str
    ) -> DataFrame:
        counts = {"file_block": num_file_blocks, "query_block": num_query_blocks}
        bucketed = df.withColumn(
            block_col, pmod(key, lit(counts[block_col])).cast("int")
        )
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(counts[replica_col] - 1)))
        ).groupBy(*counts)

    def search_tile(query_block: pa.Table, file_block: pa.Table) -> pa.Table:
        return _search_tile(grid, query_block, file_block, k)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        group_by_tile(
            queries, "query_block", xxhash64("query_id", "vector"), "file_block"
        )
        .cogroup(
            group_by_tile(va_file.rows, "file_block", xxhash64("place"), "query_block")
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def compute_score_bounds(
    queries: np.ndarray, box_min: np.ndarray, box_max: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each query's inner product with any vector in each bounding box."""
    centres = (box_max + box_min) / 2
    radii = (box_max - box_min) / 2
    # Pad the radii by more than the floating-point error of the two dot products.
    radii += (
        (np.abs(centres) + radii) * (centres.shape[1] + 4) * np.finfo(np.float64).eps
    )
    midpoints = queries.astype(np.float64) @ centres.T
    margins = np.abs(queries).astype(np.float64) @ radii.T
    return midpoints - margins, midpoints + margins


def refine_top_k(
    query: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` vectors, breaking ties by lowest index.

    Vectors with bounds of -inf are excluded.
    """
    threshold = (
        np.partition(lower_bounds, -k)[-k] if len(lower_bounds) >= k else -np.inf
    )
    candidates = np.flatnonzero((upper_bounds >= threshold) & (upper_bounds > -np.inf))
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    indices = scores = np.empty(0, np.int64)
    batch_size = k
    while len(candidates) and (
        len(indices) < k or upper_bounds[candidates[0]] >= scores[-1]
    ):
        batch = candidates[:batch_size]
        candidates = candidates[batch_size:]
        batch_size = 2 * batch_size
        indices = np.concatenate([indices, batch])
        scores = np.concatenate([scores, vectors[batch] @ query])
        top_k = np.lexsort((indices, -scores))[:k]
        indices, scores = indices[top_k], scores[top_k]
    return indices, scores


def _search_tile(
    grid: QuantizationGrid, query_block: pa.Table, file_block: pa.Table, k: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if query_block.num_rows and file_block.num_rows:
        file_block = file_block.sort_by("vec_id")
        ids = file_block["vec_id"].to_numpy()
        vectors = _to_matrix(file_block["vector"].combine_chunks(), grid.dimensions)
        corners = grid.corners(
            RaggedArray.of_binary(file_block["cells"].combine_chunks()).values.reshape(
                len(ids), -1
            )
        )
        for batch in query_block.to_batches(
            max(grid.dimensions, _MAX_BOUNDS_PER_BATCH // len(ids))
        ):
            query_ids = batch["query_id"].to_numpy()
            queries = _to_matrix(batch["vector"], grid.dimensions).astype(np.int64)
            lower_bounds, upper_bounds = compute_score_bounds(queries, *corners)
            is_self_match = query_ids[:, None] == ids
            lower_bounds[is_self_match] = upper_bounds[is_self_match] = -np.inf
            for query_id, *query_and_bounds in zip(
                query_ids, queries, lower_bounds, upper_bounds
            ):
                indices, scores = refine_top_k(*query_and_bounds, vectors, k)
                results.append(
                    np.stack([np.full(len(indices), query_id), ids[indices], scores])
                )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _fit_grid(vectors: DataFrame, bits: int) -> QuantizationGrid:
    inner_edges = percentile_approx(
        "value", [cell / 2**bits for cell in range(1, 2**bits)], 1000
    )
    edges = concat(array(F.min("value")), inner_edges, array(F.max("value") + 1))
    components = vectors.select(posexplode("vector").alias("dimension", "value"))
    edges_by_dimension = [
        row[1] for row in sorted(components.groupBy("dimension").agg(edges).collect())
    ]
    return QuantizationGrid(
        np.array(edges_by_dimension or [range(2**bits + 1)], np.int64), bits
    )


def _resize_vector(dimensions: int) -> Column:
    return F.slice(
        concat("vector", array_repeat(lit(0).cast("long"), dimensions)), 1, dimensions
    ).alias("vector")


def _downcast_vector(min_value: int, max_value: int) -> Column:
    magnitude = max(-1 - int(min_value), int(max_value))
    narrowest_type = next(
        name for name, bits in _INTEGER_BITS.items() if magnitude.bit_length() < bits
    )
    return col("vector").cast(f"array<{narrowest_type}>")


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)
