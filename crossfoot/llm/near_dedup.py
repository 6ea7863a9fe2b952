"""Near-duplicate document detection with weighted MinHash.

Each text is represented as a TF-IDF vector over its word shingles, which down-weights boilerplate. Improved
consistent weighted sampling (Ioffe, 2010) produces samples whose collision probability equals the weighted Jaccard
similarity of the vectors. LSH banding generates candidate pairs, which are then verified against the full vectors.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, first, struct

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.documents import document_key, temp_column_name
from crossfoot.llm.frequencies import BLOCK_BYTES, TextBlock, Corpus
from crossfoot.llm.linking import (
    SIMILARITY_TOLERANCE,
    LshBanding,
    SparseVectors,
    assign_node_ids,
    cluster_nodes,
)
from crossfoot.llm.segments import (
    from_binary_array,
    segment_ids,
    slice_by_size,
    segment_sums,
    to_binary_array,
)
from crossfoot.llm.tasks import eager_shuffle_cleanup
from crossfoot.llm.words import hash_multipliers
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.primitives.sieve import split_by_prefilter
from crossfoot.sources.scratch import materialize

_VECTORS_SCHEMA = "text_key binary, size long, buckets array<long>, features struct<shingles: binary, weights: binary>"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    idf_floor: float = 0.5,
    samples: int = 128,
    recall: float = 0.9999,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents into connected components, linking pairs with weighted Jaccard similarity >= `threshold`.

    Returns `doc`, `doc_id`, `group_id` (the group's lowest id), `group_size` (in rows) and `is_kept` for every row.
    `is_kept` is true for one document per group: the one with the lowest id, with ties broken by the lowest hash.
    A pair exactly at the threshold shares an LSH bucket with probability `recall`, and more similar pairs with
    higher probability. Candidate pairs are verified, so there are no false-positive links.

    Tokenization ignores case and punctuation. A shingle's weight is its count times its IDF over the corpus's
    distinct texts, scaled from `idf_floor` (present in every text) to 1 (unique). With a floor of 0, the more near
    duplicates a text had, the less their shared content would weigh relative to their edits.

    A text shorter than one shingle is treated as a single shingle. A text with no words (null, empty or punctuation
    only) is grouped only with its exact duplicates. Texts are never truncated. Duplicate rows and rows with a null
    id each get a result. Other columns are dropped, and empty input produces empty output.
    """
    banding = LshBanding.tuned(threshold, samples, recall)
    with eager_shuffle_cleanup(docs.sparkSession):
        corpus = Corpus(docs, block_bytes)
        sketch_fn = partial(
            _compute_sketches,
            n_texts=corpus.n_texts,
            idf_floor=idf_floor,
            threshold=threshold,
            banding=banding,
        )
        vectors = assign_node_ids(
            corpus.map_blocks(shingle_words, sketch_fn, _VECTORS_SCHEMA)
        )
        clusters = cluster_nodes(vectors, _deserialize_vectors, threshold)
        representatives = _select_representatives(
            corpus.texts, clusters.select("text_key", "group")
        )
    is_kept = (col("text_key") == col("leader.text_key")) & col(
        "doc.doc_id"
    ).eqNullSafe(col("leader.first_id"))
    result_cols = alias_columns(
        group_id=col("leader.first_id"), group_size="group_size", is_kept=is_kept
    )
    return skew_safe_join(corpus.members, representatives, "text_key").select(
        "doc", "doc.doc_id", *result_cols
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row, with all its columns, from each group found by `find_near_duplicates`.

    Documents without duplicates are not shuffled. The rest are matched to their `is_kept` flags in a single
    aggregation, which also deduplicates identical rows before the shuffle.
    """
    key_col = temp_column_name()
    keep_flags = find_near_duplicates(docs, **options).filter("group_size > 1")
    keep_flags = materialize(keep_flags.select(col("doc").alias(key_col), "is_kept"))
    candidates, unique_docs = split_by_prefilter(
        docs.withColumn(key_col, document_key()), keep_flags, key_col
    )
    combined = candidates.select(key_col, struct("*").alias("row")).unionByName(
        keep_flags, allowMissingColumns=True
    )
    flagged = combined.groupBy(key_col).agg(
        *alias_columns(row=first("row", ignorenulls=True), is_kept=bool_and("is_kept"))
    )
    deduplicated = flagged.filter("is_kept IS NOT FALSE").select("row.*")
    return deduplicated.union(unique_docs).drop(key_col)


def _select_representatives(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the group representative and group size for each text."""
    sort_key = struct(
        col("first_id").isNull().alias("has_no_id"), "first_id", "text_key"
    )
    texts = materialize(
        texts.join(clusters, "text_key", "left").withColumn("leader", sort_key)
    )
    clustered = texts.filter("group IS NOT NULL")
    singletons = texts.filter("group IS NULL")
    groups = materialize(
        clustered.groupBy("group").agg(
            *alias_columns(leader=F.min("leader"), group_size=F.sum("rows"))
        )
    )
    with_representative = skew_safe_join(
        clustered.select("text_key", "group"), groups, "group"
    ).drop("group")
    return materialize(
        with_representative.union(singletons.select("text_key", "leader", "rows"))
    )


def _compute_sketches(
    block: TextBlock,
    frequencies: np.ndarray,
    n_texts: int,
    idf_floor: float,
    threshold: float,
    banding: LshBanding,
) -> pa.Table:
    """Compute the TF-IDF vector and LSH buckets for each text in a block.

    Two optimizations leave similarities unchanged. Shingles unique to one text only contribute to the Jaccard union,
    so they are collapsed into one element with their total weight. A text is pruned if its unique shingles alone
    prevent it from reaching the threshold.
    """
    idf = idf_floor + (1 - idf_floor) * np.log(
        (n_texts + 1) / frequencies.clip(max=n_texts)
    ) / np.log(n_texts + 1)
    is_shared = frequencies > 1
    text_indices = segment_ids(block.shingle_offsets)
    is_candidate = segment_sums(idf * is_shared, block.shingle_offsets) >= (
        threshold - SIMILARITY_TOLERANCE
    ) * segment_sums(idf, block.shingle_offsets)
    text_hashes = from_binary_array(block.text_keys, np.uint64)[0][::2]
    shingle_mask = is_candidate[text_indices]
    elements = np.where(is_shared, block.shingles, text_hashes[text_indices])
    elements, weights, offsets = SparseVectors.summing(
        text_indices[shingle_mask], elements[shingle_mask], idf[shingle_mask]
    )

    weights = weights.astype(np.float32)
    features = [to_binary_array(elements, offsets), to_binary_array(weights, offsets)]
    columns = {
        "text_key": block.text_keys.filter(is_candidate),
        "size": np.diff(offsets),
        "buckets": banding.buckets(
            weighted_minhash(elements, weights, offsets, banding.samples)
        ),
        "features": pa.StructArray.from_arrays(features, ["shingles", "weights"]),
    }
    return pa.table(columns)


@cache
def _gamma_quantiles() -> np.ndarray:
    """Return 65,536 evenly spaced quantiles of the Gamma(2, 1) distribution."""
    grid = np.geomspace(1e-4, 20, 1 << 18)
    return np.interp(
        (np.arange(1 << 16) + 0.5) / (1 << 16), 1 - np.exp(-grid) * (1 + grid), grid
    ).astype(np.float32)


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, samples: int
) -> np.ndarray:
    """Compute one weighted MinHash signature per non-empty segment of well-mixed hashes and their weights.

    The variables r, c, beta, t and a follow the notation of Ioffe (2010). Random values are derived from each
    element's hash, so no vocabulary is needed.
    """
    gamma = _gamma_quantiles()
    log_gamma = np.log(_gamma_quantiles())
    signatures = np.empty((len(offsets) - 1, samples), np.uint64)
    for batch in slice_by_size(np.diff(offsets), 1 << 15):
        bounds = offsets[batch.start : batch.stop + 1]
        hashes = elements[bounds[0] : bounds[-1]]
        log_weights = np.log(weights[bounds[0] : bounds[-1]])
        starts = bounds[:-1] - bounds[0]
        sizes = np.diff(bounds)
        for sample, multiplier in enumerate(hash_multipliers(samples)):
            bits = (hashes * multiplier).view("<u2")
            r = gamma.take(bits[3::4])
            log_c = log_gamma.take(bits[2::4])
            beta = bits[1::4] / np.float32(1 << 16)
            t = np.floor(log_weights / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_positions = np.flatnonzero(
                log_a == np.repeat(np.minimum.reduceat(log_a, starts), sizes)
            )
            argmins = min_positions[np.searchsorted(min_positions, starts)]
            signatures[batch, sample] = hashes[argmins] + t[argmins].astype(
                np.int64
            ).view(np.uint64)
    return signatures


def _deserialize_vectors(features: pa.StructArray) -> SparseVectors:
    elements, offsets = from_binary_array(features.field("shingles"), np.uint64)
    return SparseVectors(
        elements,
        from_binary_array(features.field("weights"), np.float32)[0].astype(np.float64),
        offsets,
    )
