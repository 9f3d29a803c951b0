"""Group near-duplicate documents into classes using BagMinHash LSH banding and exact verification.

Identical texts are collapsed into one node. Nodes that share a band hash are candidates, and each LSH bucket is keyed by
its smallest node (the hub). Candidate pairs are never materialized. Instead, nodes are compared in tiles: groups with a
bounded word count, for which a single task computes exact multiset intersections by matrix multiplication. Each tile
emits only a spanning forest of its edges.

1. Assign each node to at most two tiles. This pass is linear and connects nearly all nodes, even in very large groups
   of duplicates.
2. If a hub's nodes still span several classes, compare those outside its largest class with all the others, so every
   candidate pair is either verified or already connected. Nodes with too little overlap with all other nodes combined
   are pruned first, which avoids comparing documents that share only boilerplate.

Texts, buckets, hubs and classes can be arbitrarily skewed, so every join on these keys is salted by key frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wardline.llm import ragged
from wardline.llm.bag_minhash import Bags, compute_band_hashes, compute_signatures
from wardline.llm.corpus import (
    MAX_DOC_ID,
    ROW_KEY,
    select_keyed_text,
    pack_rows,
    staged,
)
from wardline.llm.recurrence import (
    FingerprintBatch,
    find_duplicate_positions,
    make_record_array,
)
from wardline.llm.workers import make_arrow_udf, map_batches
from wardline.operators.graph import connected_components, merge_components
from wardline.operators.joins import lookup_join
from wardline.sources.scratch import stage

# Each text counts as at least this many shingles when sizing tiles, which bounds the number of texts per tile.
MIN_NODE_COST = 256
# Edges are reduced to spanning forests in batches of this size before the connected components step shuffles them.
LINKS_PER_TASK = 2_000_000

_TEXT_KEY = ["text_hash", "text_check"]


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts are near-duplicates if the weighted Jaccard similarity of their shingles is at least ``threshold``.

    Comparison ignores ASCII case and ASCII punctuation. With the default bands, the false negative rate is 1 in 20,000
    at similarity 0.8 and 1 in 2 million at 0.85. ``block_shingles`` sets the tile size and does not affect the matches.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_shingles: int = 2**18


@staged
def near_duplicate_classes(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``is_representative`` and ``ROW_KEY`` for each input row.

    A class is a connected component of near-duplicate or identical texts. Its representative is the row with the
    smallest id, with ties broken by text hash. That id becomes the ``class_id``.

    Texts without words, including null and empty texts, match only identical texts. Duplicate rows get the same result
    and all count towards the class size. Null ids sort last, and a class with only null ids has a null ``class_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    sketches = stage(_compute_sketches(select_keyed_text(docs), rule))
    first_doc = F.min(struct("doc", "sketch")).alias("first")
    distinct_texts = sketches.groupBy(*_TEXT_KEY).agg(
        first_doc, count("*").alias("copies")
    )
    node_id = monotonically_increasing_id().alias("node")
    nodes = stage(
        distinct_texts.select(
            *_TEXT_KEY, "copies", "first.doc", "first.sketch.*", node_id
        )
    )
    candidates = stage(_find_candidate_groups(nodes))
    texts = _get_node_texts(
        select_keyed_text(docs), nodes.join(candidates, "node", "left_semi")
    )

    initial_components = _find_components(
        _verify_candidates(_assign_overlapping_tiles(candidates, rule), texts, rule)
    )
    unresolved = _prune_candidates(
        stage(_find_unresolved_groups(candidates, initial_components)), texts, rule
    )
    component_merges = _find_components(
        _verify_candidates(_assign_exhaustive_tiles(unresolved, rule), texts, rule)
    )

    labelled = stage(
        _add_component_labels(
            nodes.drop("bands"), merge_components(initial_components, component_merges)
        )
    )
    representative = F.min(struct(*ROW_KEY)).alias("head")
    classes = stage(
        labelled.groupBy("label").agg(
            representative, F.sum("copies").alias("class_size")
        )
    )
    classes_by_text = lookup_join(
        labelled.select(*_TEXT_KEY, "label"), classes, ["label"]
    )
    return lookup_join(sketches.drop("sketch"), classes_by_text, _TEXT_KEY).select(
        "doc_id",
        nullif("head.doc", lit(MAX_DOC_ID)).alias("class_id"),
        "class_size",
        (col("head") == struct(*ROW_KEY)).alias("is_representative"),
        *ROW_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep only the representative of each class from ``near_duplicate_classes``, leaving the input columns unchanged.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    representatives = (
        near_duplicate_classes(docs, rule)
        .where("is_representative")
        .groupBy(*ROW_KEY)
        .count()
    )
    deduped = pack_rows(docs).join(
        representatives.where("count = 1"), ROW_KEY, "left_semi"
    )
    duplicate_keys = representatives.where("count > 1")
    if not duplicate_keys.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(*ROW_KEY).orderBy(xxhash64(to_json("row")))
        )
        first_per_key = (
            pack_rows(docs)
            .withColumn("number", row_number)
            .where("number = 1")
            .drop("number")
        )
        deduped = deduped.unionByName(
            first_per_key.join(duplicate_keys, ROW_KEY, "left_semi")
        )
    return deduped.select("row.*")


def _compute_sketches(rows: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        bags = Bags.of(texts, rule.shingle_words)
        sizes = bags.sizes()
        bands = compute_band_hashes(
            compute_signatures(bags, rule.bands * rule.band_size), rule.bands
        )[sizes > 0]
        offsets = ragged.sizes_to_offsets(sizes > 0) * rule.bands
        return ragged.to_struct(
            size=sizes, bands=ragged.to_list_array(bands.ravel(), offsets)
        )

    sketch = make_arrow_udf(
        rows.sparkSession, sketch_batch, "size bigint, bands array<bigint>"
    )("text")
    return rows.select(
        "doc_id",
        *ROW_KEY,
        xxhash64(lit(1), "text").alias("text_check"),
        sketch.alias("sketch"),
    )


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``(hub, node, size)`` for every node in an LSH bucket with multiple nodes, including the hub itself."""
    node_buckets = nodes.select("node", "size", explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    hubs = stage(buckets.where("nodes > 1").drop("nodes"))
    return (
        lookup_join(node_buckets, hubs, ["bucket"])
        .select("hub", "node", "size")
        .distinct()
    )


@staged
def _get_node_texts(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    return (
        rows.join(nodes.select(*ROW_KEY, "node"), ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _assign_overlapping_tiles(candidates: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Assign each node to one block of its smallest hub and one of a pseudorandom hub, so that the blocks overlap."""
    hubs = array(F.min("hub"), min_by("hub", xxhash64("node", "hub")))
    hubs_by_node = candidates.groupBy("node", "size").agg(hubs.alias("hubs"))
    hub_assignments = stage(
        hubs_by_node.select("node", "size", posexplode("hubs").alias("turn", "hub"))
    )
    num_blocks = _count_blocks(lit(True), rule).alias("blocks")
    hub_sizes = hub_assignments.groupBy("hub").agg(
        num_blocks, count_distinct("node").alias("nodes")
    )
    tile_id = xxhash64("hub", pmod(xxhash64("node", "turn"), col("blocks")))
    tile_assignments = (
        lookup_join(hub_assignments, stage(hub_sizes.where("nodes > 1")), ["hub"])
        .select(tile_id.alias("tile"), "node")
        .distinct()
    )
    return tile_assignments.withColumns(
        {"label": col("node"), "asks": lit(True), "answers": lit(True)}
    )


def _find_unresolved_groups(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(leader, node, label, size)`` for hubs that span multiple classes.

    ``leader`` is the label of a hub's largest class. Hubs with the same ``leader`` are merged.
    """
    labelled = stage(_add_component_labels(candidates, components))
    largest_class = F.max(struct("count", "label"))["label"]
    class_counts = labelled.groupBy("hub", "label").count()
    hubs = class_counts.groupBy("hub").agg(
        largest_class.alias("leader"), count("*").alias("classes")
    )
    unresolved = lookup_join(labelled, stage(hubs.where("classes > 1")), ["hub"])
    return unresolved.select("leader", "node", "label", "size").distinct()


@staged
def _prune_candidates(
    unsettled: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Drop candidates that cannot match: a near-duplicate must share at least the threshold fraction of its shingles."""
    node_sizes = unsettled.select("node", "size").distinct()
    total_shingles = node_sizes.agg(F.sum("size")).first()[0] or 0
    candidate_texts = texts.join(node_sizes, "node", "left_semi")
    shared_positions = find_duplicate_positions(
        candidate_texts, ["node"], _SharedShingles(rule.shingle_words), total_shingles
    )
    shared_counts = unsettled.join(
        shared_positions.select("node", size("positions").alias("shared")), "node"
    )
    return shared_counts.where(
        col("shared") >= floor(col("size") * rule.threshold)
    ).drop("shared")


@dataclass(frozen=True)
class _SharedShingles:
    """Flags shingles that also occur in another text. A hash collision only causes extra verification."""

    shingle_words: int
    entry = np.dtype([("tag", "<u4"), ("place", "<u4"), ("rank", "u1")])

    def mark(self, batch: pa.RecordBatch) -> FingerprintBatch:
        bags = Bags.of(batch["text"], self.shingle_words)
        hashes = bags.numbered()
        entries = make_record_array(
            self.entry, tag=hashes, place=np.arange(len(hashes)), rank=0
        )
        return FingerprintBatch(entries, hashes, ragged.sizes_to_offsets(bags.sizes()))

    def judge(self, entries: np.ndarray) -> np.ndarray:
        group_ids = _factorize(entries["tag"])
        return np.bincount(group_ids)[group_ids] > 1


def _assign_exhaustive_tiles(unsettled: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Build a tile grid per ``leader``: rows are blocks of nodes outside that class, columns are blocks of all its nodes."""
    outside_largest_class = col("label") != col("leader")
    grids = unsettled.groupBy("leader").agg(
        _count_blocks(outside_largest_class, rule).alias("rows"),
        _count_blocks(lit(True), rule).alias("columns"),
        (F.min("label") != F.max("label")).alias("mixed"),
    )
    row, column = (
        pmod(xxhash64("node"), col(dimension)) for dimension in ("rows", "columns")
    )

    def make_cell(row_index: Column, column_index: Column) -> Column:
        return struct(row_index.alias("row"), column_index.alias("column"))

    column_cells = transform(
        sequence(lit(0), col("rows") - 1), lambda index: make_cell(index, column)
    )
    row_cells = transform(
        sequence(lit(0), col("columns") - 1), lambda index: make_cell(row, index)
    )
    cells = when(outside_largest_class, array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    tile_assignments = lookup_join(
        unsettled, stage(grids.where("mixed")), ["leader"]
    ).withColumn("cell", explode(cells))
    return tile_assignments.select(
        xxhash64("leader", "cell").alias("tile"),
        "node",
        "label",
        (outside_largest_class & (col("cell.row") == row)).alias("asks"),
        (col("cell.column") == column).alias("answers"),
    )


def _count_blocks(condition: Column, rule: SimilarityRule) -> Column:
    return ceil(
        F.sum(when(condition, greatest("size", lit(MIN_NODE_COST))))
        / rule.block_shingles
    )


@staged
def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Compare queries (``asks``) with targets (``answers``) per tile and return ``(node, other)`` edges between labels."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        labels, query_mask, target_mask = (
            tile[name].to_numpy() for name in ("label", "asks", "answers")
        )
        bags = Bags.of(tile["text"], rule.shingle_words)
        sizes = bags.sizes()
        intersection_sizes = _compute_intersection_sizes(bags, query_mask, target_mask)
        union_sizes = sizes[query_mask, None] + sizes[target_mask] - intersection_sizes
        query_indices, target_indices = np.nonzero(
            intersection_sizes / union_sizes >= rule.threshold
        )
        return pa.table(
            _build_spanning_forest(
                labels,
                np.flatnonzero(query_mask)[query_indices],
                np.flatnonzero(target_mask)[target_indices],
            )
        )

    return (
        tiles.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "node bigint, other bigint")
    )


def _compute_intersection_sizes(
    bags: Bags, asks: np.ndarray, answers: np.ndarray, columns_per_chunk: int = 2048
) -> np.ndarray:
    """Return the intersection size of each query bag (``asks``) with each target bag (``answers``).

    The intersection of a bag with itself is undercounted.
    """
    bag_ids = ragged.parent_indices(bags.sizes())
    element_ids = _factorize(bags.numbered())
    is_shared_with_query = (np.bincount(element_ids) > 1) & (
        np.bincount(element_ids, asks[bag_ids]) > 0
    )
    keep_mask = is_shared_with_query[element_ids]
    bag_ids = bag_ids[keep_mask]
    column_indices = (np.cumsum(is_shared_with_query) - 1)[element_ids[keep_mask]]
    intersection_sizes = np.zeros((asks.sum(), answers.sum()))
    num_columns = is_shared_with_query.sum()
    for chunk_start in range(0, num_columns, columns_per_chunk):
        chunk_mask = (column_indices >= chunk_start) & (
            column_indices < chunk_start + columns_per_chunk
        )
        incidence_matrix = np.zeros(
            (bags.texts, min(columns_per_chunk, num_columns - chunk_start)), np.float32
        )
        incidence_matrix[
            bag_ids[chunk_mask], column_indices[chunk_mask] - chunk_start
        ] = 1
        intersection_sizes += incidence_matrix[asks] @ incidence_matrix[answers].T
    return intersection_sizes


def _build_spanning_forest(
    labels: np.ndarray, src_indices: np.ndarray, dst_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce edges, given as indices into ``labels``, to one from each non-root label to its component's smallest label."""
    unique_labels, label_ids = np.unique(labels, return_inverse=True)
    root = np.arange(len(unique_labels))
    edges = np.array([label_ids[src_indices], label_ids[dst_indices]])
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    non_roots = np.flatnonzero(unique_labels[root] != unique_labels)
    return {"node": unique_labels[non_roots], "other": unique_labels[root[non_roots]]}


def _find_components(edges: DataFrame) -> DataFrame:
    def reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [np.column_stack([batch["node"], batch["other"]]) for batch in batches]
        labels = np.concatenate([np.empty((0, 2), np.int64), *pairs]).ravel()
        yield pa.record_batch(
            _build_spanning_forest(
                labels, np.arange(0, len(labels), 2), np.arange(1, len(labels), 2)
            )
        )

    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    return connected_components(
        map_batches(
            edges.repartition(num_partitions), reduce_edges, "node bigint, other bigint"
        )
    )


def _add_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Label each node with its component root. A node has at most one row per band, so this join needs no salting."""
    return (
        rows.join(components, "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, using hashing rather than sorting."""
    return pa.array(values).dictionary_encode().indices.to_numpy()
