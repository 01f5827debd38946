"""Cluster near-duplicate documents using LSH banding over SetSketch registers.

Documents with identical shingle sets are first deduplicated into one *node*. Nodes that match in a
band of registers share a bucket. Candidate pairs from a bucket are filtered by the joint likelihood
of their registers, then verified on the full shingle sets. Only the connected components are
needed, so nodes already known to be connected are never compared:

1. Each node is compared with one leader, the highest-degree node in its buckets. This resolves
   large clusters of near-duplicates in linear time.
2. Buckets that still contain several clusters are split into tiles of bounded size, where all
   cross-cluster pairs are evaluated. Bucket size is not capped, so no candidate pair is lost.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from epiloom.llm.documents import (
    DOCUMENT_KEYS,
    MAX_DOC_ID,
    Corpus,
    assign_document_keys,
    restore_passthrough_columns,
)
from epiloom.llm.set_sketch import (
    REGISTER_DTYPE,
    NUM_REGISTERS,
    JointLikelihood,
    choose_band_width,
    sketch,
)
from epiloom.llm.shingles import SimilarityConfig
from epiloom.llm.tasks import (
    binary_array,
    get_offsets_and_values,
    limit_batch_bytes,
    list_array,
    counts_to_offsets,
)
from epiloom.llm.words import mix64
from epiloom.operators.components import connected_components
from epiloom.operators.joins import salted_join
from epiloom.operators.reuse import materialize, working_tables

# Target nodes per block (one side of a tile). Nodes with over 4000 shingles count as several.
NODES_PER_BLOCK = 256
_SHINGLES_PER_NODE = 4000

_SKETCH_SCHEMA = (
    "id long, variant long, n_shingles long, digest binary, registers binary"
)
_TILE_KEYS = ["bucket", "left_block", "right_block"]
_CANDIDATE_SCHEMA = "bucket long, left_block long, right_block long, node long, label long, partners array<long>"


def flag_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept`, replacing existing columns of the same name.

    `component_id` is the smallest `doc_id` in the connected component, and `kept` flags that
    document. Null texts and texts without words match nothing. Null ids sort last, different texts
    with the same id are separate documents ordered by hash, and rows with the same id and text get
    the same result. No rows are dropped. `block_nodes` does not affect the result.
    """
    clustered_df = _cluster_documents(
        assign_document_keys(docs), resemblance, block_nodes
    )
    result_cols = {
        "n_shingles": col("n_shingles"),
        "component_id": nullif(col("first.id"), lit(MAX_DOC_ID)),
        "kept": col("kept"),
    }
    return restore_passthrough_columns(clustered_df, docs, result_cols)


def one_per_group(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `flag_near_duplicates` marks as `kept`, deduplicated by id and text."""
    corpus = assign_document_keys(docs)
    canonical_df = _cluster_documents(corpus, resemblance, NODES_PER_BLOCK).filter(
        "kept"
    )
    return restore_passthrough_columns(corpus.once_each(canonical_df), docs, {})


def _cluster_documents(
    corpus: Corpus, rule: SimilarityConfig, block_nodes: int
) -> DataFrame:
    keyed_df = corpus.rows
    limit_batch_bytes(keyed_df.sparkSession)
    texts_df = corpus.once_each(keyed_df.drop("row"))
    with working_tables(keyed_df.sparkSession) as retain:
        sketches_df = materialize(
            texts_df.mapInArrow(partial(_compute_sketches, rule=rule), _SKETCH_SCHEMA)
        )
        nodes_df = materialize(_deduplicate_shingle_sets(sketches_df))
        components_df = connected_components(
            _build_similarity_edges(nodes_df, texts_df, rule, block_nodes)
        )
        clusters_df = retain(
            _assign_canonical_documents(sketches_df, nodes_df, components_df)
        )
    return keyed_df.join(
        clusters_df.withColumn("kept", col("first") == struct(*DOCUMENT_KEYS)),
        DOCUMENT_KEYS,
    )


def _deduplicate_shingle_sets(sketches_df: DataFrame) -> DataFrame:
    first_doc = F.min(struct(*DOCUMENT_KEYS, "n_shingles", "registers")).alias("first")
    distinct_sets_df = (
        sketches_df.filter(col("n_shingles") > 0).groupBy("digest").agg(first_doc)
    )
    return distinct_sets_df.select(
        monotonically_increasing_id().alias("node"), "digest", "first.*"
    )


def _build_similarity_edges(
    nodes_df: DataFrame, texts_df: DataFrame, rule: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return verified `(source, target)` edges with the same components as the full match graph."""
    members_df = materialize(_find_candidate_buckets(nodes_df, rule))
    candidate_nodes_df = materialize(
        _select_leaders(members_df).join(nodes_df, "node").join(texts_df, DOCUMENT_KEYS)
    )

    features = struct("n_shingles", "registers", "text")
    followers_df = candidate_nodes_df.select("node", "leader", features.alias("own"))
    leaders_df = candidate_nodes_df.select(
        col("node").alias("leader"), features.alias("other")
    )
    pairs_df = salted_join(followers_df, leaders_df, ["leader"], by=["node"])
    labels_df = materialize(
        pairs_df.mapInArrow(
            partial(_assign_leader_labels, rule=rule), "node long, label long"
        )
    )

    tiles_df = _assign_tiles(members_df.join(labels_df, "node"), block_nodes)
    tiles_df = tiles_df.join(candidate_nodes_df.select("node", "registers"), "node")
    candidates_df = _apply_per_tile(
        tiles_df, partial(_find_candidate_pairs, rule=rule), _CANDIDATE_SCHEMA
    )
    candidates_df = candidates_df.join(
        candidate_nodes_df.select("node", "text"), "node"
    )
    label_edges_df = _apply_per_tile(
        candidates_df,
        partial(_verify_candidate_pairs, rule=rule),
        "source long, target long",
    )
    return labels_df.toDF("source", "target").unionByName(label_edges_df)


def _find_candidate_buckets(nodes_df: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return `(bucket, band, node, n_shingles, count)` for LSH buckets with more than one node."""
    band_width = choose_band_width(rule.threshold, rule.miss)
    band_bytes = band_width * REGISTER_DTYPE.itemsize
    band = explode(sequence(lit(0), lit(NUM_REGISTERS // band_width - 1)))
    band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
    # Store the band index in the low bits so that buckets from different bands never collide.
    bucket = shiftleft(xxhash64(band_values), (NUM_REGISTERS - 1).bit_length()) + col(
        "band"
    )
    members_df = nodes_df.withColumn("band", band).select(
        bucket.alias("bucket"), "band", "node", "n_shingles"
    )
    shared_buckets_df = materialize(
        members_df.groupBy("bucket").count().filter(col("count") > 1)
    )
    # The number of shared buckets grows with the corpus, so avoid a broadcast join.
    return salted_join(
        members_df,
        shared_buckets_df.hint("merge"),
        ["bucket"],
        by=["node"],
        counts=shared_buckets_df,
    )


def _select_leaders(members_df: DataFrame) -> DataFrame:
    """Select each node's leader: the highest-degree node in its buckets, often the original text."""
    degrees_df = members_df.groupBy("node").agg(F.sum("count").alias("mates"))
    bucket_leaders = members_df.join(degrees_df, "node").groupBy("bucket")
    bucket_leaders = bucket_leaders.agg(F.max(struct("mates", "node")).alias("central"))
    leader_candidates_df = salted_join(
        members_df, bucket_leaders, ["bucket"], by=["node"]
    )
    return leader_candidates_df.groupBy("node").agg(
        F.max("central")["node"].alias("leader")
    )


def _assign_tiles(members_df: DataFrame, block_nodes: int) -> DataFrame:
    """Replicate members of multi-label buckets into tiles that cover each cross-label pair once.

    Members of the bucket's highest-weight label go to negative-numbered blocks, which need not be
    compared with each other. All other members go to blocks numbered from 0.
    """
    weight = ceil(col("n_shingles") / _SHINGLES_PER_NODE)

    def count_blocks(total_weight: Column) -> Column:
        return ceil(total_weight / block_nodes)

    members_df = materialize(members_df)
    block_counts_df = (
        members_df.groupBy("bucket", "label")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "label"))["label"].alias("main"),
            count_blocks(F.max("weight")).alias("main_blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("other_blocks"),
        )
        .filter(col("other_blocks") > 0)
    )
    has_main_label = col("label") == col("main")
    node_hash = xxhash64("node")
    block = when(has_main_label, -1 - pmod(node_hash, "main_blocks")).otherwise(
        pmod(node_hash, "other_blocks")
    )
    min_paired_block = when(has_main_label, 0).otherwise(-col("main_blocks"))
    return (
        salted_join(members_df, block_counts_df, ["bucket"], by=["node"])
        .withColumn("block", block)
        .withColumn(
            "meets", explode(sequence(min_paired_block, col("other_blocks") - 1))
        )
        .withColumn("left_block", least("block", "meets"))
        .withColumn("right_block", greatest("block", "meets"))
        .select(*_TILE_KEYS, "block", "band", "node", "label", "n_shingles")
    )


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        return func(tile.sort_by("node").combine_chunks().to_batches()[0])

    return df.groupBy(*_TILE_KEYS).applyInArrow(process_tile, schema)


def _assign_canonical_documents(
    sketches_df: DataFrame, nodes_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return `(id, variant, n_shingles, first)`, where `first` is the cluster's smallest key."""
    doc_key = struct(*DOCUMENT_KEYS)
    connected_df = materialize(
        nodes_df.select("node", *DOCUMENT_KEYS).join(components_df, "node")
    )
    canonical_df = connected_df.groupBy("component").agg(F.min(doc_key).alias("first"))
    connected_df = salted_join(
        connected_df, canonical_df, ["component"], by=["node"]
    ).select("node", "first")
    canonical_key = coalesce("first", doc_key).alias("first")
    digest_lookup_df = nodes_df.join(connected_df, "node", "left").select(
        "digest", canonical_key
    )
    clusters_df = salted_join(
        sketches_df, digest_lookup_df, ["digest"], by=DOCUMENT_KEYS, how="left"
    )
    return clusters_df.select(*DOCUMENT_KEYS, "n_shingles", canonical_key)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingle_sets = rule.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        registers = sketch(counts_to_offsets(sizes), np.concatenate(shingle_sets))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOCUMENT_KEYS},
                "n_shingles": sizes,
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "registers": binary_array(
                    np.arange(len(shingle_sets) + 1) * NUM_REGISTERS, registers.ravel()
                ),
            }
        )


def _assign_leader_labels(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Label each node with its leader's id if they are near-duplicates, otherwise with its own."""
    for batch in batches:
        node_features, leader_features = (
            pa.RecordBatch.from_struct_array(batch[side]) for side in ("own", "other")
        )
        node_ids = batch["node"].to_numpy()
        leader_ids = batch["leader"].to_numpy()
        sizes = (
            side["n_shingles"].to_numpy() for side in (node_features, leader_features)
        )
        likelihood = JointLikelihood(
            _decode_registers(node_features), _decode_registers(leader_features), *sizes
        )
        candidates = np.flatnonzero(
            likelihood.may_reach(rule.threshold, rule.miss) & (node_ids != leader_ids)
        )
        shingle_sets = (
            rule.shingle_sets(side["text"].take(candidates))
            for side in (node_features, leader_features)
        )
        is_match = np.zeros(len(node_ids), bool)
        is_match[candidates] = list(map(rule.links, *shingle_sets))
        yield pa.record_batch(
            {"node": node_ids, "label": np.where(is_match, leader_ids, node_ids)}
        )


def _find_candidate_pairs(tile: pa.RecordBatch, rule: SimilarityConfig) -> pa.Table:
    """Return the tile's nodes that are in a candidate pair, listing each pair once in `partners`.

    A pair is evaluated only in the first band that its nodes share.
    """
    node_ids, labels, blocks, sizes = (
        tile[name].to_numpy() for name in ("node", "label", "block", "n_shingles")
    )
    registers = _decode_registers(tile)
    band_width = choose_band_width(rule.threshold, rule.miss)
    pair_mask = np.triu(labels[:, None] != labels)
    if tile["left_block"][0] != tile["right_block"][0]:
        pair_mask &= blocks[:, None] != blocks
    left, right = np.nonzero(pair_mask)
    band = tile["band"][0].as_py()
    prior_bands = (
        registers[:, : band * band_width]
        .reshape(len(node_ids), band, band_width)
        .astype(np.uint64)
    )
    prior_bands = prior_bands @ mix64(np.arange(1, band_width + 1, dtype=np.uint64))
    # Most similar pairs share one of the first few bands, so prune the pairs incrementally.
    for band_hashes in (
        prior_bands[:, start : start + 8] for start in range(0, band, 8)
    ):
        is_unseen = (band_hashes[left] != band_hashes[right]).all(axis=1)
        left, right = left[is_unseen], right[is_unseen]
    if len(left):
        likelihood = JointLikelihood(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        is_candidate = likelihood.may_reach(rule.threshold, rule.miss)
        left = left[is_candidate]
        right = right[is_candidate]

    candidate_indices = np.union1d(left, right)
    partners = list_array(
        np.append(np.searchsorted(left, candidate_indices), len(left)), node_ids[right]
    )
    candidates = tile.select([*_TILE_KEYS, "node", "label"]).take(candidate_indices)
    return pa.table(candidates.append_column("partners", partners))


def _verify_candidate_pairs(tile: pa.RecordBatch, rule: SimilarityConfig) -> pa.Table:
    """Return verified edges between the tile's labels, using union-find to skip connected pairs."""
    node_ids = tile["node"].to_pylist()
    labels = tile["label"].to_pylist()
    shingle_sets = dict(zip(node_ids, rule.shingle_sets(tile["text"])))
    label_by_node = dict(zip(node_ids, labels))
    parents = {}

    def find_root(node: int) -> int:
        while label_by_node[node] in parents:
            label_by_node[node] = parents[label_by_node[node]]
        return label_by_node[node]

    for node, partners in zip(node_ids, tile["partners"].to_pylist()):
        for partner in partners:
            if find_root(node) != find_root(partner) and rule.links(
                shingle_sets[node], shingle_sets[partner]
            ):
                parents[find_root(partner)] = find_root(node)
    edge_columns = {"source": parents.keys(), "target": parents.values()}
    return pa.table(
        {
            name: pa.array(list(values), pa.int64())
            for name, values in edge_columns.items()
        }
    )


def _decode_registers(batch: pa.RecordBatch) -> np.ndarray:
    return get_offsets_and_values(batch["registers"], REGISTER_DTYPE)[1].reshape(
        -1, NUM_REGISTERS
    )
