"""Near-duplicate clustering with MinHash LSH, Bayesian pruning and exact verification.

Documents with identical shingle sets are first collapsed into one *node*. LSH buckets that share
the same minimum node, their *leader*, form a *neighbourhood*, whose nodes are compared within a
task. Only connected components are needed, so nodes that are already connected are never compared.

A large neighbourhood is split into *tiles* of bounded size, with the leader replicated to each.
This connects most of a large cluster, but can separate a similar pair. These nodes are therefore
re-bucketed by exact prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008), which separates nodes that share only boilerplate without losing any edge.
Nodes outside a bucket's largest cluster then probe more of its tiles on each iteration, until one
cluster remains or every tile has been probed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendscope.llm.arrays import sizes_to_offsets, run_start_mask, chunk_slices
from sendscope.llm.corpus import (
    DOCUMENT_KEY,
    filter_documents_by_keys,
    read_table,
    stored,
    text_bytes,
    text_key,
)
from sendscope.llm.minhash import SKETCH_SCHEMA, MinHash
from sendscope.operators.components import connected_components, with_root
from sendscope.operators.expand import range_array
from sendscope.operators.joins import broadcast_if_small, lookup_join

# A node occupies one extra tile slot per this many shingles.
_SHINGLES_PER_SLOT = 8192
# The number of tiles a node probes grows by this factor on each iteration.
_PROBE_GROWTH_FACTOR = 16
_EDGES_PER_TASK = 500_000
_SHINGLE_BATCH_SIZE = 500_000


def cluster_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the cluster.

    Documents without words match nothing. Rows that share an id are clustered by their own text.
    Rows with a null id are clustered like any other, and a cluster of only such rows has a null
    ``component_id``. Each task compares about ``tile_size`` nodes at a time.
    """
    return _with_cluster_representative(documents, minhash, tile_size).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_size: int = 256
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, preserving all columns.

    Ties on id are broken by a hash of the text, and duplicate rows are reduced to one.
    """
    clusters = _with_cluster_representative(documents, minhash, tile_size)
    by_key = clusters.groupBy(
        *DOCUMENT_KEY, F.col("first").eqNullSafe(_document_sort_key()).alias("stays")
    )
    duplicate_keys = by_key.count().filter(~F.col("stays") | (F.col("count") > 1))
    duplicate_keys = stored(duplicate_keys, "near_duplicates")
    unique_docs = filter_documents_by_keys(
        documents, duplicate_keys.select(*DOCUMENT_KEY), "left_anti"
    )
    repeated_keys = duplicate_keys.filter("stays").select(*DOCUMENT_KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = filter_documents_by_keys(documents, repeated_keys, "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _document_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)


def _with_cluster_representative(
    documents: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    """Return each document's key, ``size`` and cluster representative's sort key (``first``)."""
    texts = documents.select(
        F.col("doc_id").cast("long"), text_key(), text_bytes().alias("text")
    )
    sketches = texts.mapInArrow(
        minhash.sketch, f"doc_id long, text_key long, {SKETCH_SCHEMA}"
    )
    sketches = stored(sketches, "sketches")
    by_digest = sketches.filter(F.col("size") > 0).groupBy("digest")
    nodes = by_digest.agg(
        F.min(_document_sort_key()).alias("first"),
        *(F.first(name).alias(name) for name in ("size", "bands", "signature")),
    )
    nodes = stored(
        nodes.withColumn("node", F.monotonically_increasing_id()), "shingle_sets"
    )
    components = _cluster_nodes(nodes, texts, minhash, tile_size)

    members = components.select(
        "root", F.explode(F.array("node", "root")).alias("node")
    )
    member_keys = nodes.select("node", "first").join(
        broadcast_if_small(members), "node"
    )
    representatives = stored(
        member_keys.groupBy("root").agg(F.min("first").alias("of_class")),
        "class_firsts",
    )
    nodes_with_root = with_root(nodes, broadcast_if_small(components), "node", "root")
    clusters = lookup_join(
        nodes_with_root.select("digest", "first", "root"),
        broadcast_if_small(representatives),
        "root",
    )
    representative = F.coalesce("of_class", "first", _document_sort_key()).alias(
        "first"
    )
    return lookup_join(sketches, clusters, "digest").select(
        *DOCUMENT_KEY, "size", representative
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    """Return each connected ``node`` with the ``root`` of its component."""
    neighbours = stored(_band_neighbours(nodes), "neighbours")
    candidates = stored(_with_shingles(nodes, neighbours, texts, minhash), "candidates")
    prefix_index = components = None
    num_probes = 1
    while True:
        num_slots = F.sum(1 + F.floor(F.col("size") / _SHINGLES_PER_SLOT))
        tile_counts = neighbours.groupBy("leader").agg(
            F.ceil(num_slots / tile_size).alias("parts")
        )
        oversized = stored(
            tile_counts.filter(F.col("parts") > 1), "large_neighbourhoods"
        )
        neighbours = lookup_join(
            neighbours, broadcast_if_small(oversized), "leader"
        ).fillna(1, "parts")
        edges = _assign_tiles(neighbours, candidates, num_probes).mapInArrow(
            minhash.link_tiles, "a long, b long"
        )
        components = _find_components(
            edges if components is None else edges.union(components)
        )
        if oversized.filter(F.col("parts") > num_probes).isEmpty():
            return components

        pending = neighbours.filter(F.col("parts") > num_probes)
        if prefix_index is None:
            prefix_index = stored(
                _build_prefix_index(
                    _filter_by_nodes(candidates, pending), minhash.percent
                ),
                "prefixes",
            )
        entries = _filter_by_nodes(prefix_index, pending)
        entries = with_root(entries, broadcast_if_small(components), "node", "root")
        neighbours = stored(_prefix_neighbours(entries, minhash.percent), "neighbours")
        num_probes *= _PROBE_GROWTH_FACTOR


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(nodes.select("node")), "node", "left_semi")


def _band_neighbours(nodes: DataFrame) -> DataFrame:
    """Pair each ``leader`` with the nodes in its LSH buckets, with ``guest`` set to false."""
    members = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_buckets = stored(
        node_ranges.filter(F.col("leader") != F.col("last")).drop("last"),
        "band_buckets",
    )
    neighbours = lookup_join(
        members, broadcast_if_small(shared_buckets), "bucket", "inner"
    ).drop("bucket")
    return neighbours.distinct().withColumns(
        {"root": F.col("node"), "guest": F.lit(False)}
    )


def _with_shingles(
    nodes: DataFrame, neighbours: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the nodes that have neighbours, with their sketches and full ``shingles`` sets."""
    candidates = stored(_filter_by_nodes(nodes, neighbours), "wanted")
    keys = broadcast_if_small(
        candidates.select("node", "first.doc_id", "first.text_key")
    )
    node_texts = lookup_join(texts, keys, DOCUMENT_KEY, "inner").select("node", "text")
    node_texts = node_texts.dropDuplicates(["node"])
    sketches = candidates.select("node", "size", "bands", "signature")
    schema = f"{sketches.schema.toDDL()}, shingles array<long>"
    return sketches.join(node_texts, "node").mapInArrow(minhash.list_shingles, schema)


def _assign_tiles(
    neighbours: DataFrame, candidates: DataFrame, num_probes: int
) -> DataFrame:
    """Partition each neighbourhood into tiles, identified by ``part``.

    The leader is replicated to every tile and a ``guest`` node to at most ``num_probes`` tiles.
    Every other node is assigned to one tile.
    """
    num_tiles = F.col("parts")
    num_replicas = (
        F.when(F.col("node") == F.col("leader"), num_tiles)
        .when(F.col("guest"), F.least(num_tiles, F.lit(num_probes)))
        .otherwise(1)
    )
    tile_id = F.pmod(
        F.hash("leader", "node", F.lit(num_probes)) + F.col("step"), num_tiles
    )
    members = candidates.join(broadcast_if_small(neighbours.drop("size")), "node")
    tiles = members.withColumn("step", F.explode(range_array(num_replicas))).select(
        "leader", tile_id.alias("part"), "root", "bands", "signature", "shingles"
    )
    return tiles.repartition("leader", "part").sortWithinPartitions("leader", "part")


def _build_prefix_index(candidates: DataFrame, threshold_pct: int) -> DataFrame:
    """Index each node by its rarest shingles, so that similar nodes share at least one ``bucket``.

    ``reach`` is an upper bound on a node's overlap with any node it first matches in that bucket.
    """
    postings = candidates.select("node", "size", "shingles").mapInArrow(
        _build_inverted_index,
        "bucket long, holders array<struct<node: long, size: long>>",
    )
    frequencies = postings.groupBy("bucket").agg(
        F.sum(F.size("holders")).alias("count")
    )
    shared_shingles = stored(frequencies.filter(F.col("count") > 1), "shared_shingles")
    shared_postings = lookup_join(
        postings, broadcast_if_small(shared_shingles), "bucket", "inner"
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    )
    entries = shared_postings.select("bucket", "count", F.inline("holders")).select(
        "bucket", "node", "size", max_overlap.cast("long").alias("reach")
    )
    return entries.filter(100 * F.col("reach") >= threshold_pct * F.col("size"))


def _build_inverted_index(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a posting list per shingle and batch, to avoid joining common shingles per node."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(
            sizes_to_offsets(batch["size"].to_numpy()), _SHINGLE_BATCH_SIZE
        )
    )
    for batch in chunks:
        shingles = batch["shingles"].flatten().to_numpy()
        order = np.argsort(shingles)
        run_starts = np.flatnonzero(run_start_mask(shingles[order]))
        row_indices = np.repeat(np.arange(len(batch)), batch["size"].to_numpy())[order]
        postings = batch.select(["node", "size"]).take(row_indices).to_struct_array()
        posting_lists = pa.ListArray.from_arrays(
            np.append(run_starts, len(order)), postings
        )
        yield pa.record_batch(
            {"bucket": shingles[order[run_starts]], "holders": posting_lists}
        )


def _prefix_neighbours(entries: DataFrame, threshold_pct: int) -> DataFrame:
    """Build neighbourhoods from the prefix buckets that span multiple clusters.

    Nodes outside a bucket's largest cluster are flagged as ``guest``. The leader has the smallest
    shingle set, so a node that fails the overlap bound against it fails against every other node.
    """
    clusters = entries.groupBy("bucket", "root").agg(
        F.count("*").alias("members"), F.min(F.struct("size", "node")).alias("smallest")
    )
    buckets = clusters.groupBy("bucket").agg(
        F.count("*").alias("classes"),
        F.max(F.struct("members", "root"))["root"].alias("largest_class"),
        F.min("smallest")["size"].alias("least_size"),
        F.min("smallest")["node"].alias("leader"),
    )
    mixed_buckets = stored(buckets.filter(F.col("classes") > 1), "mixed_buckets")
    can_match = (100 + threshold_pct) * F.col("reach") >= threshold_pct * (
        F.col("size") + F.col("least_size")
    )
    neighbours = lookup_join(
        entries, broadcast_if_small(mixed_buckets), "bucket", "inner"
    ).filter(can_match)
    outside_largest = F.bool_or(F.col("root") != F.col("largest_class"))
    return neighbours.groupBy("leader", "node", "size", "root").agg(
        outside_largest.alias("guest")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Compute connected components after contracting each partition's edges into star graphs."""
    edges = stored(edges, "links")
    coalesced = edges.coalesce(edges.count() // _EDGES_PER_TASK + 1)
    return stored(
        connected_components(coalesced.mapInArrow(_contract_edges, edges.schema)),
        "components",
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    def build_star_edges() -> pa.RecordBatch:
        nodes = list(parents)
        return pa.record_batch({"a": nodes, "b": [find_root(node) for node in nodes]})

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _EDGES_PER_TASK:
            yield build_star_edges()
            parents.clear()
    if parents:
        yield build_star_edges()


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
