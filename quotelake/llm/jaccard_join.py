"""Exact Jaccard similarity self-join on word shingles, returning connected components of similar documents.

Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of distinct
``width``-word shingles, as 64-bit hashes. A shorter document yields a single shingle; one with no words has an empty
set and matches nothing. A link is a pair of documents whose similarity meets the threshold. Candidate pairs come from
prefix filtering under several global orderings (see ``prefix_filters``).

The following steps have no false negatives, and none of them enumerates all pairs in a component:

1. Deduplicate identical sets, keeping the smallest document id as the representative.
2. Prune sets whose prefix contains only shingles unique to that set.
3. Sort the remaining sets by exact shingle frequency and partition them into bounded blocks by hub: the most typical
   document they share a prefix shingle with. Each block is searched together with its hub, which connects the blocks
   of even a very large near-duplicate cluster.
4. Where a prefix shingle still spans multiple blocks *and* multiple components, reassign its documents to new blocks,
   separating each cluster from its outliers, and compare the block pairs that may contain a link.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.analytics.components import connected_components
from quotelake.llm.arrays import (
    unique_per_row,
    from_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    ranges,
    row_sums,
    to_list_array,
)
from quotelake.llm.corpus import select_texts
from quotelake.llm.prefix_filters import Tile
from quotelake.llm.sparse_joins import semi_join_documents, anti_join_documents
from quotelake.llm.words import TextBlock, text_blocks, compute_ngram_hashes
from quotelake.sources.scratch import materialize, materialize_with_metrics

# Keep first-pass blocks small, because a document with no match is compared against its entire block.
_FIRST_BLOCK_DOCUMENTS = 100
_LINK_SCHEMA = pa.schema(
    {
        "doc_a": pa.int64(),
        "doc_b": pa.int64(),
        "similarity": pa.float64(),
        "label": pa.int64(),
        "root": pa.int64(),
    }
)


@dataclass(frozen=True)
class JaccardJoinConfig:
    """``width`` and ``threshold`` define a link. ``orders`` and ``block_shingles`` only affect performance."""

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            min(self.width, self.orders, self.block_shingles) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the other settings at least 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def needed_overlap(self, size_expr: str) -> Column:
        """Return the minimum number of shingles a set of the given size must share with any match."""
        return expr(
            f"({size_expr} * {self.ratio.numerator} + {self.ratio.denominator - 1}) div {self.ratio.denominator}"
        )

    def largest_partner(self, size_expr: str, overlap_expr: str) -> Column:
        """Return the maximum size of a set that can match one of the given size with the given overlap."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return expr(
            f"CAST({overlap_expr} AS BIGINT) * {numerator + denominator} div {numerator} - {size_expr}"
        )


@dataclass(frozen=True)
class JaccardJoinResult:
    """The output of the similarity join.

    ``groups`` has one row per ``doc_id``, even if the input has duplicate rows. ``n_shingles`` is the size of its
    shingle set, ``copy_of`` the smallest id with an identical set, and ``component_id`` the smallest id in its
    connected component. Both ids default to the document's own id when there is no smaller one.

    ``links`` (``doc_a``, ``doc_b``, ``similarity``) contains the verified pairs, about one per document, that connect
    the distinct sets in each component.
    """

    groups: DataFrame
    links: DataFrame


def find_similar_documents(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = False,
) -> JaccardJoinResult:
    """Self-join ``docs`` on Jaccard similarity and group them into connected components.

    With ``count_links``, ``groups`` also has ``n_links``: the exact number of other documents each one matches, or 0
    for an empty set. Identical sets are counted without comparison and pairs are never shuffled, but every link between
    distinct sets must be verified, so the cost is quadratic in the size of a near-duplicate cluster.
    """
    texts = select_texts(docs)
    fingerprints = materialize(
        _compute_fingerprints(texts, config).dropDuplicates(["doc_id"])
    )
    set_keys = ["fingerprint", "checksum", "size"]
    grouped_by_set = fingerprints.where("size > 0").groupBy(*set_keys)
    representatives = materialize(
        grouped_by_set.agg(F.min("doc_id").alias("first"), count("*").alias("n_copies"))
    )
    sets = _build_frequency_ordered_sets(
        semi_join_documents(
            texts, _prune_by_unique_shingles(texts, representatives, config)
        ),
        config,
    )
    blocks = _assign_hub_blocks(sets, config)
    roots, links = _find_components_and_links(sets, blocks, config)
    # A document with an empty set is its own representative, which avoids null-key skew in the next join.
    doc_mapping = fingerprints.join(representatives, set_keys, "left").withColumn(
        "first", coalesce("first", "doc_id")
    )
    columns = [
        col("size").alias("n_shingles"),
        coalesce("root", "first").alias("component_id"),
        col("first").alias("copy_of"),
    ]
    if count_links:
        doc_mapping = doc_mapping.join(
            _count_neighbours(sets, blocks, representatives, config), "first", "left"
        )
        columns.append(
            (zeroifnull(col("n_copies") - 1) + zeroifnull("n_partners")).alias(
                "n_links"
            )
        )
    groups = doc_mapping.join(roots.toDF("first", "root"), "first", "left").select(
        "doc_id", *columns
    )
    return JaccardJoinResult(groups, links.drop("label", "root"))


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep only the rows of the document with the smallest id in each connected component."""
    return anti_join_documents(
        docs,
        find_similar_documents(docs, config).groups.where("doc_id != component_id"),
    )


def compute_shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a ragged array (values and offsets)."""
    words = block.words()
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], words.counts)] = block.lower().hashes(
        words
    )
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return unique_per_row(
        compute_ngram_hashes(padded_hashes, width)[
            ranges(padded_offsets[:-1], shingle_counts)
        ],
        lengths_to_offsets(shingle_counts),
    )


def _map_shingle_sets(
    texts: DataFrame,
    width: int,
    build_columns: Callable[[pa.Array, np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply ``build_columns`` to the document ids, shingles and offsets of each block of texts."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.record_batch(
                build_columns(block.rows["doc_id"], *compute_shingle_sets(block, width))
            )

    return texts.mapInArrow(map_batches, schema)


def _compute_fingerprints(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Compute the size and a 128-bit fingerprint of each document's shingle set."""

    def build_columns(
        doc_ids: pa.Array, shingles: np.ndarray, offsets: np.ndarray
    ) -> dict:
        return {
            "doc_id": doc_ids,
            "size": np.diff(offsets),
            "fingerprint": row_sums(shingles, offsets).view(np.int64),
            "checksum": row_sums(mix64(shingles), offsets).view(np.int64),
        }

    return _map_shingle_sets(
        texts,
        config.width,
        build_columns,
        "doc_id long, size long, fingerprint long, checksum long",
    )


def _prune_by_unique_shingles(
    texts: DataFrame, representatives: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return the ids in ``representatives``, excluding those proven to have too many unique shingles to match.

    At most a fraction ``1 - threshold`` of a matching set can be unique to it, so sampling twice that fraction of the
    hash space is enough to rule out a typical document. Any document not ruled out is kept for the exact count.
    """
    max_hash = np.uint64(min(2 * (1 - config.ratio), 1) * (2**64 - 1) // 1)

    def build_columns(_: pa.Array, shingles: np.ndarray, offsets: np.ndarray) -> dict:
        is_sampled = shingles <= max_hash
        fingerprints = row_sums(shingles, offsets)[
            offsets_to_row_ids(offsets)[is_sampled]
        ]
        return {
            "shingle": shingles[is_sampled].view(np.int64),
            "holder": fingerprints.view(np.int64),
        }

    sampled_shingles = _map_shingle_sets(
        texts, config.width, build_columns, "shingle long, holder long"
    )
    fingerprint_bounds = sampled_shingles.groupBy("shingle").agg(
        F.min("holder").alias("fingerprint"), F.max("holder").alias("last")
    )
    unique_counts = (
        fingerprint_bounds.where("fingerprint = last")
        .groupBy("fingerprint")
        .agg(count("*").alias("n_private"))
    )
    is_candidate = col("size") - coalesce("n_private", lit(0)) >= config.needed_overlap(
        "size"
    )
    return (
        representatives.join(unique_counts, "fingerprint", "left")
        .where(is_candidate)
        .select(col("first").alias("doc_id"))
    )


def _build_frequency_ordered_sets(
    texts: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return the sets with enough shared shingles to match, with their ``size``, ``shared`` shingles in ascending
    frequency order, ``prefix``, and ``typicality`` (mean log frequency)."""

    def build_columns(
        doc_ids: pa.Array, shingles: np.ndarray, offsets: np.ndarray
    ) -> dict:
        return {
            "doc_id": doc_ids,
            "size": np.diff(offsets),
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    deduplicated = texts.dropDuplicates(["doc_id"])
    sets = materialize(
        _map_shingle_sets(
            deduplicated,
            config.width,
            build_columns,
            "doc_id long, size long, shingles array<long>",
        )
    )
    doc_shingles = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    # Materialize this side so that Spark's skew join optimization can split very frequent shingles.
    frequencies = materialize(
        doc_shingles.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .where("frequency > 1")
    )
    sorted_shingles = sort_array(collect_list(struct("frequency", "shingle")))
    ordered_sets = (
        doc_shingles.join(frequencies, "shingle")
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(
            sorted_shingles["shingle"].alias("shared"),
            (F.sum(log("frequency")) / col("size")).alias("typicality"),
        )
        .withColumn("n_shared", size("shared"))
    )
    prefix_length = (col("n_shared") - config.needed_overlap("size") + 1).cast("int")
    return materialize(
        ordered_sets.where(prefix_length > 0).withColumn(
            "prefix", F.slice("shared", 1, prefix_length)
        )
    )


def _find_components_and_links(
    sets: DataFrame, blocks: DataFrame, config: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each linked non-root document with its component root (the smallest id), and the verified links."""
    tile_members = blocks.select(
        explode(array("doc_id", "hub")).alias("doc_id"), col("block").alias("tile")
    )
    intra_block_links = _search_tiles(
        tile_members.distinct().withColumn("label", col("doc_id")), sets, config
    )
    roots = connected_components(intra_block_links.select("label", "root")).toDF(
        "doc_id", "root"
    )
    labelled_blocks = blocks.join(roots, "doc_id", "left").withColumn(
        "label", coalesce("root", "doc_id")
    )
    cross_group_postings, metrics = materialize_with_metrics(
        _find_cross_group_postings(sets.join(labelled_blocks, "doc_id"), config)
    )
    if not metrics["rows"]:
        return roots, intra_block_links
    cross_block_links = _search_tiles(
        _find_candidate_tiles(_repack_postings(cross_group_postings, config)),
        sets,
        config,
    )
    return connected_components(
        roots.union(cross_block_links.select("label", "root"))
    ), intra_block_links.union(cross_block_links)


def _assign_hub_blocks(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Assign each document a ``hub`` (the most typical document sharing a prefix shingle) and a ``block`` under it."""
    postings = sets.select(
        "doc_id", "n_shared", "typicality", explode("prefix").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        max_by("doc_id", "typicality").alias("hub"),
        F.max("typicality").alias("best"),
        count("*").alias("holders"),
    )
    hub_candidates = postings.drop("typicality").join(
        materialize(shingle_stats.where("holders > 1")), "shingle"
    )
    hubs = hub_candidates.groupBy("doc_id", "n_shared").agg(
        F.max(struct("best", "hub"))["hub"].alias("hub")
    )
    load = greatest(
        col("n_shared") / config.block_shingles, lit(1 / _FIRST_BLOCK_DOCUMENTS)
    )
    return _pack_into_blocks(hubs, ["hub"], load)


def _pack_into_blocks(docs: DataFrame, keys: list[str], load: Column) -> DataFrame:
    """Hash-partition documents with the same ``keys`` into blocks whose total ``load`` is about 1."""
    docs = materialize(docs)
    block_counts = materialize(
        docs.groupBy(*keys).agg(ceil(F.sum(load)).alias("n_blocks"))
    )
    block_id = xxhash64(*keys, pmod(xxhash64("doc_id"), col("n_blocks")))
    return materialize(
        docs.join(block_counts, keys).select("doc_id", *keys, block_id.alias("block"))
    )


def _build_prefix_postings(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return one row per prefix ``shingle``. ``reach`` is the maximum size of a set whose first overlap is there."""
    postings = sets.select("*", posexplode("prefix").alias("position", "shingle")).drop(
        "shared", "prefix"
    )
    return postings.withColumn(
        "reach", config.largest_partner("size", "n_shared - position")
    )


def _find_cross_group_postings(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the postings of shingles that span multiple blocks and multiple components.

    ``is_main`` flags the shingle's main component: that of its most typical document.
    """
    postings = _build_prefix_postings(sets, config)
    is_cross_group = (F.min("label") < F.max("label")) & (
        F.min("block") < F.max("block")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        max_by("label", "typicality").alias("main"), is_cross_group.alias("open")
    )
    cross_group_postings = postings.join(
        materialize(shingle_stats.where("open").drop("open")), "shingle"
    )
    is_main = (col("label") == col("main")).alias("is_main")
    return cross_group_postings.select(
        "shingle", "doc_id", "size", "n_shared", "hub", "label", "reach", is_main
    )


def _repack_postings(postings: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Reassign ``postings`` to full-size blocks, packing each hub's outliers together to limit the block pairs."""
    docs = postings.groupBy("doc_id", "hub", "n_shared").agg(
        bool_and("is_main").alias("is_insider")
    )
    blocks = _pack_into_blocks(
        docs, ["hub", "is_insider"], col("n_shared") / config.block_shingles
    )
    return materialize(postings.join(blocks.select("doc_id", "block"), "doc_id"))


def _find_candidate_tiles(postings: DataFrame) -> DataFrame:
    """Return the block pairs (``tile``) in which each document may match a document from another component.

    Documents are joined to per-block aggregates rather than to each other, and a shingle's main component is never
    joined to itself, so the cost of a large cluster scales with its number of outliers.
    """
    block_stats = postings.groupBy(
        "shingle", col("is_main").alias("side"), col("block").alias("host")
    ).agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    probe_sides = when(col("is_main"), lit([False])).otherwise(lit([False, True]))
    joined = postings.withColumn("side", explode(probe_sides)).join(
        materialize(block_stats), ["shingle", "side"]
    )
    candidates = joined.where(
        "NOT only_label <=> label AND smallest <= reach AND size <= farthest"
    )
    tile_id = xxhash64(least("block", "host"), greatest("block", "host"))
    return candidates.select("doc_id", "label", tile_id.alias("tile")).distinct()


def _count_neighbours(
    sets: DataFrame,
    blocks: DataFrame,
    representatives: DataFrame,
    config: JaccardJoinConfig,
) -> DataFrame:
    """For each candidate representative (``first``), count matching documents with a different set (``n_partners``)."""

    def count_in_tile(tile: pa.Table) -> pa.Table:
        neighbour_counts = _build_tile(tile, config).partner_weights(
            tile["side"].to_numpy(), tile["n_copies"].to_numpy()
        )
        return pa.table({"first": tile["doc_id"], "n_partners": neighbour_counts})

    docs = blocks.join(sets, "doc_id").select("doc_id", "hub", "n_shared")
    full_blocks = _pack_into_blocks(
        docs, ["hub"], col("n_shared") / config.block_shingles
    )
    weights = representatives.select(col("first").alias("doc_id"), "n_copies")
    blocked_sets = materialize(sets.join(full_blocks, "doc_id").join(weights, "doc_id"))
    tile_members = _find_candidate_tiles(
        _build_prefix_postings(blocked_sets, config).withColumns(
            {"label": col("doc_id"), "is_main": lit(False)}
        )
    )
    # Count same-block pairs only in the tile that pairs the block with itself, so each pair is counted once.
    side = when(col("tile") == xxhash64("block", "block"), col("doc_id")).otherwise(
        col("block")
    )
    tile_sets = tile_members.join(blocked_sets, "doc_id").select(
        "tile", "doc_id", side.alias("side"), "n_copies", "size", "shared"
    )
    partial_counts = tile_sets.groupBy("tile").applyInArrow(
        count_in_tile, "first long, n_partners long"
    )
    return materialize(
        partial_counts.groupBy("first").agg(F.sum("n_partners").alias("n_partners"))
    )


def _build_tile(table: pa.Table, config: JaccardJoinConfig) -> Tile:
    return Tile(
        *from_list_array(table["shared"]),
        table["size"].to_numpy(),
        config.ratio,
        config.orders,
    )


def _search_tiles(
    tile_members: DataFrame, sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Run the similarity search in each ``tile`` and return the links that connect its component labels."""

    def search_tile(tile: pa.Table) -> pa.Table:
        index = _build_tile(tile, config)
        doc_ids = tile["doc_id"].to_numpy()
        links = [
            (doc_ids[row], doc_ids[other], *rest)
            for row, other, *rest in index.spanning_links(tile["label"].to_numpy())
        ]
        return pa.Table.from_struct_array(pa.array(links, pa.struct(_LINK_SCHEMA)))

    tile_sets = tile_members.join(sets, "doc_id").select(
        "tile", "doc_id", "label", "size", "shared"
    )
    return materialize(
        tile_sets.groupBy("tile").applyInArrow(
            search_tile, from_arrow_schema(_LINK_SCHEMA)
        )
    )
