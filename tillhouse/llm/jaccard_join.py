"""Exact Jaccard similarity self-join on word shingles, implemented as a blocked sparse matrix product.

The incidence matrix has one row per distinct text and one column per shingle, so multiplying it by its transpose
gives every pairwise overlap. Two rows are linked if they meet the similarity threshold. Size-based bounds prune
most of the product:

1. Count filter: a row of size ``n`` can link only if at least ``threshold * n`` of its columns occur in other rows.
   These counts are computed per column block and eliminate most rows.
2. Prefix filter: with columns sorted by ascending frequency, two linked rows share one of their first
   ``(1 - threshold) * n + 1`` columns. Rows are grouped into families by a prefix column, and each family is split
   into blocks of bounded size.
3. Positional filter: two families are multiplied only if they share a prefix column early enough for their sizes.
   The larger family is the host, and all smaller families paired with it are pooled into guest blocks. Each tile
   (the product of two blocks) drops overlaps below the threshold and emits one row per linked text rather than
   one per pair.

None of the filters produces false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import incidence
from tillhouse.llm.batches import RaggedArray, iter_document_chunks, iter_text_chunks
from tillhouse.llm.cluster import broadcast_if_small, prepare_workers
from tillhouse.llm.expressions import integer_divide, text_digest
from tillhouse.operators.frames import null_safe_join, union_by_name
from tillhouse.operators.graph import connected_components
from tillhouse.sources.scratch import job_scratch, materialize, new_scratch_path

# Columns that occur in fewer rows than this all get the lowest frequency level.
_FREQUENT = 8
# Number of low bits of a column's sort key that hold its hash. The high bits hold its frequency level.
_HASH_BITS = 56
# Total row weight of a full block.
_FULL_BLOCK = 1 << 20


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and block size limits for the join.

    Two texts are linked when their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``
    percent. A block holds roughly ``block_rows`` rows or ``block_entries`` shingles, whichever limit is reached
    first. Block sizes do not affect the results.
    """

    width: int = 5
    percent: int = 80
    block_rows: int = 1024
    block_entries: int = 500_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive and the percentage between 1 and 100"
            )

    def links(self, overlap, size, other_size):
        """Return whether an overlap meets the threshold for the given set sizes. Accepts Spark columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle width
    yields one shingle. A null text or one with no words has no shingles and is never linked. Duplicate rows are
    preserved. Rows with a null id are linked normally; a group containing only such rows has a null ``component_id``.

    ``count_links`` adds ``n_links``, the number of other rows each row is linked to. This requires computing every
    tile of a large near-duplicate group, whereas finding the groups alone is linear in the group size.
    """
    sizes, texts = _run_similarity_join(documents, settings, count_links)
    has_words = col("n_shingles") > 0
    return null_safe_join(sizes, texts, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        when(has_words, col("leader.doc_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row with the lowest id from each near-duplicate group, preserving all columns.

    Rows with no words are always kept.
    """
    sizes, texts = _run_similarity_join(documents, settings, count_links=False)
    join_keys = ["doc_id", "digest"]
    is_leader = col("leader.doc_id").eqNullSafe(col("doc_id")) & (
        col("leader.digest") == col("digest")
    )
    key_counts = null_safe_join(
        sizes.groupBy(*join_keys).count(), texts, ["digest"]
    ).select(*join_keys, "count", is_leader.alias("leads"))
    duplicates = materialize(
        key_counts.filter(~col("leads") | (col("count") > 1)), "surplus"
    )

    keyed = documents.select(
        struct("*").alias("row"), "doc_id", text_digest().alias("digest")
    )
    deduplicated = null_safe_join(
        keyed, broadcast_if_small(duplicates), join_keys, "left_anti"
    )
    duplicate_leaders = duplicates.filter("leads")
    if not duplicate_leaders.isEmpty():
        deduplicated = deduplicated.union(
            null_safe_join(
                keyed, broadcast_if_small(duplicate_leaders), join_keys, "left_semi"
            ).dropDuplicates(join_keys)
        )
    return deduplicated.select("row.*")


def _run_similarity_join(
    documents: DataFrame, settings: JoinSettings, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the digest and size per document, and the group leader and link count per distinct text with words."""
    spark = documents.sparkSession
    prepare_workers(spark)
    owner = xxhash64("text").bitwiseOR(1).alias("owner")
    documents = documents.select("doc_id", "text", text_digest().alias("digest"), owner)
    sizes = materialize(
        documents.withColumn("n_shingles", _shingle_count(settings)).drop("text"),
        "set-sizes",
    )
    result_path = new_scratch_path(spark, "text-groups")

    with job_scratch(spark):
        texts = materialize(_index_distinct_texts(documents, sizes, settings), "texts")
        rows = materialize(
            _build_matrix_rows(documents, texts.filter("may_link"), settings),
            "matrix-rows",
            "zstd",
        )
        prefixes = materialize(_compute_prefixes(rows, settings), "prefixes")
        if count_links:
            links = _multiply_blocks(
                rows, prefixes, _candidate_family_pairs(prefixes, settings), settings
            )
        else:
            links = _find_spanning_links(rows, prefixes, settings)
        _assign_component_ids(texts, links).write.parquet(result_path)
    return sizes.drop("owner"), spark.read.parquet(result_path)


def _shingle_count(settings: JoinSettings) -> Column:
    @arrow_udf("long")
    def count_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(incidence.hash_shingles(texts, settings.width).lengths)

    return count_shingles("text")


def _index_distinct_texts(
    documents: DataFrame, sizes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign a row id to each distinct text with words, and flag those that pass the count filter."""
    texts = (
        sizes.filter(col("n_shingles") > 0)
        .groupBy("digest", "owner", col("n_shingles").alias("size"))
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    num_entries = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    return texts.join(
        _count_shared_shingles(documents, num_entries, settings), "owner", "left"
    ).select(
        monotonically_increasing_id().alias("row"),
        "digest",
        "doc_id",
        "copies",
        (100 * coalesce("shared", lit(0)) >= settings.percent * col("size")).alias(
            "may_link"
        ),
    )


def _count_shared_shingles(
    documents: DataFrame, num_entries: int, settings: JoinSettings
) -> DataFrame:
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = num_partitions * (
        1 + num_entries // (num_partitions * incidence.COLUMN_BLOCK_ENTRIES)
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_document_chunks(batches):
            owners, first_indices = np.unique(
                chunk["owner"].to_numpy(), return_index=True
            )
            rows = incidence.hash_shingles(texts.take(first_indices), settings.width)
            yield from incidence.partition_columns(rows, owners, num_blocks)

    def count_shared(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from incidence.count_shared_columns(block, num_blocks)

    return (
        documents.select("owner", "text")
        .mapInArrow(partition_shingles, incidence.COLUMN_BLOCK_SCHEMA)
        .groupBy("block")
        .applyInArrow(count_shared, incidence.CREDITS_SCHEMA)
        .groupBy("block")
        .applyInArrow(incidence.total_credits, "owner long, shared long")
    )


def _build_matrix_rows(
    documents: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            yield incidence.hash_shingles(chunk, settings.width).to_lists()

    return (
        documents.join(
            broadcast_if_small(texts.select("digest", "row", "copies")), "digest"
        )
        .groupBy("row", "copies")
        .agg(first("text").alias("text"))
        .select("row", "copies", compute_shingles("text").alias("columns"))
    )


def _compute_prefixes(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's ``size``, ``prefix`` (the sort keys of its rarest columns) and ``family``.

    The family is the smallest key in the prefix's highest frequency level, so rows that share a frequent column
    tend to be grouped together.
    """
    entries = rows.select("row", explode("columns").alias("column"))
    frequent_columns = (
        entries.groupBy("column").count().filter(col("count") >= _FREQUENT)
    )
    levels = materialize(
        frequent_columns.select("column", floor(2 * log2("count")).alias("level")),
        "column-levels",
    )
    level_bits = shiftleft(coalesce("level", lit(0)), _HASH_BITS)
    sort_key = level_bits.bitwiseOR(shiftrightunsigned("column", 64 - _HASH_BITS))

    size = F.size("keys").cast("long")
    prefix_size = integer_divide(size * (100 - settings.percent), 100) + 1
    top_level = shiftleft(shiftright(element_at("prefix", -1), _HASH_BITS), _HASH_BITS)
    return (
        null_safe_join(entries, broadcast_if_small(levels), ["column"], "left")
        .groupBy("row")
        .agg(sort_array(collect_list(sort_key)).alias("keys"))
        .select(
            "row",
            size.alias("size"),
            F.slice("keys", 1, prefix_size.cast("int")).alias("prefix"),
        )
        .withColumn(
            "family", array_min(F.filter("prefix", lambda key: key >= top_level))
        )
    )


def _find_spanning_links(
    rows: DataFrame, prefixes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find enough links to connect every group, avoiding all-pairs comparison within large near-duplicate groups.

    The first pass compares only the first block of each multi-block family against its candidate blocks. Every large
    component found becomes a new family with a negative id, which the second pass compares only with other families.
    """
    pairs = _candidate_family_pairs(prefixes, settings)
    large_host_pairs = pairs.filter(col("host_blocks") > 1)
    if large_host_pairs.isEmpty():
        return _multiply_blocks(rows, prefixes, pairs, settings)
    first_pass_links = _multiply_blocks(
        rows, prefixes, large_host_pairs, settings, first_block_only=True
    )
    roots = _resolve_roots(first_pass_links)
    large_components = (
        roots.groupBy("root")
        .count()
        .filter(col("count") > settings.block_rows // 64)
        .select("root")
    )
    regrouped = prefixes.join(
        null_safe_join(roots, large_components, ["root"]), "row", "left"
    )
    regrouped = regrouped.withColumn(
        "family", coalesce(-1 - col("root"), "family")
    ).drop("root")
    regrouped = materialize(regrouped, "prefixes")
    return first_pass_links.union(
        _multiply_blocks(
            rows, regrouped, _candidate_family_pairs(regrouped, settings), settings
        )
    )


def _candidate_family_pairs(prefixes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the distinct ``host`` and ``guest`` family pairs that may contain links, including self-pairs.

    ``host_blocks`` is the host's block count, and ``guest_blocks`` is the combined block count of its other guests.
    """
    block_fraction = least(
        greatest(col("size") / settings.block_entries, lit(1 / settings.block_rows)),
        lit(1),
    )
    weights = prefixes.groupBy("family").agg(
        F.sum(ceil(block_fraction * _FULL_BLOCK)).alias("weight")
    )
    # The overlap of two rows is bounded by the number of columns from their first common column onward.
    max_overlap = col("size") - col("place")
    postings = materialize(
        null_safe_join(prefixes, weights, ["family"])
        .select("family", "weight", "size", posexplode("prefix").alias("place", "key"))
        .groupBy("key", "weight", "family")
        .agg(
            F.min("size").alias("size"),
            F.max(max_overlap).alias("reach"),
            count("*").alias("rows"),
        ),
        "postings",
    )
    hosts, guests = (
        postings.select("key", struct(*postings.columns[1:]).alias(role))
        for role in ("host", "guest")
    )
    host, guest = col("host"), col("guest")
    is_self_pair = (host == guest) & (host["rows"] > 1) & (host["family"] >= 0)
    pairs = (
        null_safe_join(hosts, guests, ["key"])
        .filter(is_self_pair | (host > guest))
        .filter(
            settings.links(
                least(host["reach"], guest["reach"]), host["size"], guest["size"]
            )
        )
        .select(
            host["family"],
            guest["family"],
            host["weight"],
            when(is_self_pair, 0).otherwise(guest["weight"]),
        )
        .toDF("host", "guest", "host_weight", "guest_weight")
    )
    pairs = materialize(pairs.distinct(), "family-pairs")
    block_counts = pairs.groupBy("host").agg(
        ceil(F.max("host_weight") / _FULL_BLOCK).alias("host_blocks"),
        ceil(F.sum("guest_weight") / _FULL_BLOCK).alias("guest_blocks"),
    )
    return null_safe_join(pairs, block_counts, ["host"]).select(
        "host", "guest", "host_blocks", "guest_blocks"
    )


def _multiply_blocks(
    rows: DataFrame,
    prefixes: DataFrame,
    pairs: DataFrame,
    settings: JoinSettings,
    first_block_only: bool = False,
) -> DataFrame:
    """Return, per tile, each linked ``row`` with its ``root`` (lowest connected row) and ``links`` count there."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, settings)

    tiles = rows.join(_tile_rows(prefixes, pairs, first_block_only), "row").groupBy(
        "host", "left", "right"
    )
    return materialize(
        tiles.applyInArrow(multiply_tile, "row long, root long, links long"), "links"
    )


def _tile_rows(
    prefixes: DataFrame, pairs: DataFrame, first_block_only: bool
) -> DataFrame:
    """Replicate each ``row`` to its tiles, which are keyed by ``host`` and the ``left`` and ``right`` block ids.

    Host blocks are numbered from 0, followed by guest blocks. The left block always belongs to the host.
    """
    is_self_pair = col("host") == col("guest")
    host_blocks = col("host_blocks")
    block = col("block")
    hosts = pairs.groupBy("host", "host_blocks", "guest_blocks").agg(
        bool_or(is_self_pair).alias("meets_itself")
    )
    guests = pairs.filter(~is_self_pair).withColumnRenamed("guest", "family")
    family_roles = union_by_name([hosts.withColumn("family", col("host")), guests])
    is_host = col("family") == col("host")
    row_hash = xxhash64("row")

    first_partner = when(is_host & ~col("meets_itself"), host_blocks).otherwise(0)
    last_partner = host_blocks + when(is_host, col("guest_blocks")).otherwise(0) - 1
    if first_block_only:
        last_partner = when(block == 0, last_partner).otherwise(0)
    assigned_block = when(is_host, pmod(row_hash, host_blocks)).otherwise(
        host_blocks + pmod(row_hash, col("guest_blocks"))
    )
    return (
        null_safe_join(prefixes.select("row", "family"), family_roles, ["family"])
        .withColumn("block", assigned_block)
        .filter(first_partner <= last_partner)
        .select(
            "row",
            "host",
            block,
            explode(sequence(first_partner, last_partner)).alias("partner"),
        )
        .withColumns(
            {"left": least(block, "partner"), "right": greatest(block, "partner")}
        )
    )


def _find_links_in_tile(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    tile = tile.sort_by("row")
    row_ids = tile["row"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    matrix = RaggedArray.of_lists(tile["columns"].combine_chunks())
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("left", "right")
    )

    overlap = incidence.overlap_counts(matrix.take(left), matrix.take(right))
    is_linked = settings.links(
        overlap, matrix.lengths[left, None], matrix.lengths[right]
    )
    left_indices, right_indices = np.nonzero(
        np.triu(is_linked, 1) if np.array_equal(left, right) else is_linked
    )
    src = left[left_indices]
    dst = right[right_indices]

    link_counts = np.bincount(src, copy_counts[dst], len(row_ids)) + np.bincount(
        dst, copy_counts[src], len(row_ids)
    )
    roots = row_ids[incidence.lowest_reachable(len(row_ids), src, dst)]
    return pa.table(
        {"row": row_ids, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Map each linked ``row`` to its ``root``, the lowest row in its connected component."""
    components = connected_components(links.select("row", "root")).toDF("row", "root")
    return components.union(
        components.select(col("root").alias("row"), "root").distinct()
    )


def _assign_component_ids(texts: DataFrame, links: DataFrame) -> DataFrame:
    with_roots = texts.join(_resolve_roots(links), "row", "left").withColumn(
        "root", coalesce("root", "row")
    )
    leader_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "digest")
    leaders = with_roots.groupBy("root").agg(F.min(leader_key).alias("leader"))
    with_link_counts = with_roots.join(
        links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return null_safe_join(with_link_counts, leaders, ["root"]).select(
        "digest", "leader", n_links.alias("n_links")
    )
