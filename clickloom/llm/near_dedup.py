"""Near-duplicate document detection with b-bit MinHash.

Documents that share an LSH band key (a *bucket*) are candidates. Their similarity is estimated from
packed signatures, and pairs that may reach the threshold are verified on exact shingle sets.

Candidate pairs are never materialised, because a single bucket can hold much of the corpus.
Instead, documents are compared in *blocks* of bounded size, where each task skips pairs that are
already connected and emits one edge per merged component:

1. Exact duplicates are linked by digest, and only one representative is processed further.
2. Each document is assigned to one primary block with its likely matches, along with the leader
   (smallest id) of each of its buckets. This connects even a very large component in linear work.
3. In the few buckets that still span multiple components and blocks, members outside the largest
   component are compared with all others, block by block, so no candidate pair is missed.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    inline,
    log2,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from clickloom import storage
from clickloom.llm.components import connected_components
from clickloom.llm.frames import clean_up_shuffle_files, with_struct_fields
from clickloom.llm.joins import GROUP_SIZE, join_group_members, salted_join, anti_join
from clickloom.llm.minhash import MinHash
from clickloom.operators.sieve import split_by_bloom_filter

THRESHOLD = Fraction(4, 5)

# A document's size is its text bytes plus a fixed overhead, which bounds the documents per block.
BLOCK_BYTES = 2**21
DOCUMENT_BYTES = 2**12

# Prune pairs whose estimated similarity is more than this many standard errors below the threshold.
MARGIN = 6


@storage.keeps_only_result
def find_near_duplicates(
    docs: DataFrame,
    threshold: Fraction = THRESHOLD,
    minhash: MinHash = MinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Null, empty and blank texts are never linked. Neither are rows with a null id, which are kept
    and have a null component. Rows that share an id are treated as one document, linked through any
    of its texts, and all receive its result. Texts are never truncated, other columns are ignored,
    and empty input produces an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = storage.stage(
        _with_sketches(texts, minhash).select(
            "doc_id",
            "n_shingles",
            "bands",
            unhex(sha2("text", 256)).alias("digest"),
            (octet_length("text") + DOCUMENT_BYTES).alias("bytes"),
        )
    )
    unique_sketches, duplicate_edges = _merge_exact_duplicates(
        _filter_valid_sketches(sketches)
    )
    primary_blocks = _assign_blocks(_find_bucket_members(unique_sketches), block_bytes)
    clean_up_shuffle_files(docs.sparkSession)

    # Few documents share a bucket, so recomputing their sketches is cheaper than joining all signatures.
    candidates = storage.stage(
        _filter_valid_sketches(
            _with_sketches(
                split_by_bloom_filter(texts, primary_blocks, ["doc_id"])[0], minhash
            )
        )
    )
    find_edges = partial(
        _find_edges_in_blocks,
        candidates=candidates,
        threshold=threshold,
        minhash=minhash,
    )
    components = connected_components(
        _build_similarity_edges(primary_blocks, find_edges, block_bytes).union(
            duplicate_edges
        )
    )

    labelled = _with_component(sketches.select("doc_id", "n_shingles"), components)
    is_representative = col("component").eqNullSafe(col("doc_id"))
    return labelled.withColumn("kept", is_representative).withColumnRenamed(
        "component", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: Fraction = THRESHOLD, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns."""
    duplicates = find_near_duplicates(docs, threshold, minhash).filter(~col("kept"))
    id_type = docs.select("doc_id").schema[0].dataType
    return anti_join(docs, duplicates.select(col("doc_id").cast(id_type)), ["doc_id"])


def _with_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    return with_struct_fields(texts, minhash.sketch(col("text")))


def _filter_valid_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))


def _merge_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct text with its smallest id, and edges from duplicates to that id."""
    first_values = [first(name).alias(name) for name in ("bands", "bytes")]
    digest_groups = sketches.groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("original"), count("*").alias(GROUP_SIZE), *first_values
    )
    digest_groups = storage.stage(digest_groups)
    duplicate_groups = digest_groups.filter(col(GROUP_SIZE) > 1).select(
        "digest", "original", GROUP_SIZE
    )
    duplicates = join_group_members(
        sketches.select("digest", "doc_id"), duplicate_groups, ["digest"], "doc_id"
    )
    return digest_groups.withColumnRenamed("original", "doc_id"), duplicates.select(
        "doc_id", "original"
    )


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, bytes, leader, load) for buckets with more than one member."""
    members = sketches.select(explode("bands").alias("bucket"), "doc_id", "bytes")
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        F.sum("bytes").alias("load"),
        count("*").alias(GROUP_SIZE),
    )
    shared_buckets = storage.stage(buckets.filter(col(GROUP_SIZE) > 1))
    return join_group_members(members, shared_buckets, ["bucket"], "doc_id")


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Collect each document's ``buckets`` and assign it a ``block`` by its smallest bucket leader.

    A block holds at most about ``block_bytes`` from any one bucket. All its members come from the
    buckets of a single leader, so its size is bounded by the number of bands.
    """
    num_salts = F.pow(2, ceil(log2(ceil(F.max("load") / block_bytes)))).cast("long")
    block = xxhash64(F.min("leader"), pmod(xxhash64("doc_id"), num_salts))
    buckets = collect_set(struct("bucket", "leader", "bytes"))
    docs = members.groupBy("doc_id").agg(block.alias("block"), buckets.alias("buckets"))
    return storage.stage(docs)


def _build_similarity_edges(
    primary_blocks: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    block_bytes: int,
) -> DataFrame:
    """Return enough edges to connect every similar pair that shares a bucket."""
    doc_and_leader_ids = explode(array_union(array("doc_id"), "buckets.leader"))
    assignments = primary_blocks.select(
        doc_and_leader_ids.alias("doc_id"), "block"
    ).distinct()
    components = connected_components(
        find_edges(assignments.withColumn("component", col("doc_id")))
    )

    members = (
        _with_component(primary_blocks, components)
        .select("*", inline("buckets"))
        .drop("buckets")
    )
    non_leaders = storage.stage(members.filter(col("doc_id") != col("leader")))
    unresolved_buckets = storage.stage(_find_unresolved_buckets(non_leaders))
    if unresolved_buckets.isEmpty():
        return components
    return components.union(
        find_edges(
            _with_component(
                _assign_comparison_blocks(non_leaders, unresolved_buckets, block_bytes),
                components,
            )
        )
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components and blocks.

    ``main`` is the bucket's largest component by bytes, and ``load`` is the total size of the rest.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias(GROUP_SIZE),
        F.sum("bytes").alias("bytes"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(struct("bytes", "component"))["component"].alias("main"),
        (F.sum("bytes") - F.max("bytes")).alias("load"),
        F.sum(GROUP_SIZE).alias(GROUP_SIZE),
        ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("unsettled"),
    )
    return buckets.filter("unsettled").drop("unsettled")


def _assign_comparison_blocks(
    members: DataFrame, unresolved_buckets: DataFrame, block_bytes: int
) -> DataFrame:
    """Return (doc_id, block) assignments for the unresolved buckets.

    Each member outside a bucket's main component shares a block with every other member.
    """
    members = storage.stage(
        join_group_members(members, unresolved_buckets, ["bucket"], "doc_id")
    )
    minority_blocks = _assign_blocks(
        members.filter(col("component") != col("main")), block_bytes
    )
    minority_members = minority_blocks.select(
        explode("buckets.bucket").alias("bucket"), "doc_id", "block"
    )
    minority_members = minority_members.withColumnRenamed("block", "party")
    all_members = members.select("bucket", "doc_id", "block")

    def assign_block_pairs(side: DataFrame, other_side: DataFrame) -> DataFrame:
        other_blocks = other_side.drop("doc_id").distinct()
        joined = salted_join(
            side, other_blocks, ["bucket"], "doc_id", sizes=unresolved_buckets
        )
        return joined.select("doc_id", xxhash64("party", "block").alias("block"))

    return (
        assign_block_pairs(minority_members, all_members)
        .union(assign_block_pairs(all_members, minority_members))
        .distinct()
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _find_edges_in_blocks(
    visits: DataFrame, candidates: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Compare documents within each block and return edges between the components that merge."""

    def find_block_edges(block: pa.Table) -> pa.Table:
        old_labels = block["component"].to_numpy()
        new_labels = _merge_component_labels(block, threshold, minhash)
        return pa.table(
            {
                "node": old_labels[new_labels != old_labels],
                "component": new_labels[new_labels != old_labels],
            }
        )

    blocks = visits.join(candidates, "doc_id").groupBy("block")
    return blocks.applyInArrow(find_block_edges, "node long, component long")


def _merge_component_labels(
    block: pa.Table, threshold: Fraction, minhash: MinHash
) -> np.ndarray:
    """Return each row's component label after band matching, estimation and exact verification."""
    labels = block["component"].to_numpy().copy()
    bands, signatures = (
        block[name].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        for name in ("bands", "signature")
    )
    shingle_sets = minhash.exact_sets(block["text"].combine_chunks())
    last_seen_row = np.full(max(shingles.max() for shingles in shingle_sets) + 1, -1)
    min_estimate = threshold - MARGIN * minhash.standard_error(threshold)
    numerator, denominator = threshold.as_integer_ratio()

    for row, row_shingles in enumerate(shingle_sets):
        candidate_rows = np.flatnonzero(labels[:row] != labels[row])
        candidate_rows = candidate_rows[
            (bands[candidate_rows] == bands[row]).any(axis=1)
        ]
        estimates = minhash.estimate(signatures[candidate_rows], signatures[row])
        ranked_indices = np.argsort(-estimates)[
            : np.count_nonzero(estimates >= min_estimate)
        ]
        pending = candidate_rows[ranked_indices]
        last_seen_row[row_shingles] = row
        while len(pending):
            other, pending = pending[0], pending[1:]
            intersection_size = np.count_nonzero(
                last_seen_row[shingle_sets[other]] == row
            )
            if denominator * int(intersection_size) >= numerator * int(
                len(row_shingles) + len(shingle_sets[other]) - intersection_size
            ):
                min_label, max_label = sorted(labels[[row, other]])
                labels[labels == max_label] = min_label
                pending = pending[labels[pending] != min_label]
    return labels
