"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

1. Compute a signature for each text by consistent weighted sampling and band it into LSH buckets.
   Exact duplicates are reduced to one representative for the remaining steps.
2. Compare each document that shares a bucket with the most central document in its buckets, using exact
   weighted Jaccard similarity. This takes one comparison per document and links almost all near duplicates.
3. Resolve buckets that still span several groups exactly, regardless of size, using the rarest shingles
   their documents share across groups (prefix filtering; Xiao et al., 2008). Documents in the same group
   are never paired, and boilerplate shared by many dissimilar documents generates no candidate pairs.

Buckets are never capped or collected. A link is missed only if its documents share no bucket. With the
default bands, the probability is below 2 in 1,000 at a similarity of 0.8, and 5 in 100,000 at 0.85.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import ROW_BYTES, mix64, slice_by_size, to_lists
from tillhouse.llm.shingles import TfIdf, WeightedSampler, fit_tf_idf
from tillhouse.llm.tasks import make_text_udf
from tillhouse.operators.components import connected_components, map_to_components
from tillhouse.operators.joins import lookup
from tillhouse.workspace import materialize

# Allow for floating-point error in weight sums so that pairs exactly at the threshold still match.
_TOLERANCE = 1e-9
_PAIR_BYTES = 2**19
# Factor by which the candidate budget grows on each pass over large buckets.
_GROWTH = 8
_SIEVE_WORD_BITS = 22
_MIXED = "min(`group`) < max(`group`) AS mixed"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection. See ``fit_tf_idf`` for ``rare_share``."""

    threshold: float = 0.8
    shingle_words: int = 5
    rare_share: float = 0.02
    bands: int = 21
    samples_per_band: int = 6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.rare_share <= 1):
            raise ValueError("threshold and rare_share must be above 0 and at most 1.")


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each distinct ``doc_id`` with its ``class_id``, the lowest ID in its near-duplicate cluster.

    Clusters are transitive. Null, empty and blank texts form one cluster. Rows with the same ID count as
    one document, which is bucketed by one of its texts. Rows with a null ID are excluded. ``docs`` is read
    several times, so pass a plain scan.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(
        F.col("doc_id").isNotNull()
    )
    weights = fit_tf_idf(docs, config.shingle_words, config.rare_share)
    sampler = WeightedSampler(config.bands * config.samples_per_band)
    buckets = make_text_udf(
        partial(_compute_lsh_buckets, weights, sampler, config.bands), "array<bigint>"
    )(F.col("text"))
    signature = F.struct(
        F.unhex(F.sha2("text", 256)).alias("digest"), buckets.alias("buckets")
    )
    by_id = docs.select("doc_id", signature.alias("signature")).groupBy("doc_id")
    signatures = materialize(
        by_id.agg(F.min("signature").alias("signature")).select("doc_id", "signature.*")
    )

    canonical_ids = signatures.groupBy("digest").agg(F.min("doc_id").alias("original"))
    exact_duplicates = materialize(
        lookup(signatures, canonical_ids, "digest")
        .select("doc_id", "original")
        .filter("doc_id != original")
    )
    bucket_members = _find_shared_buckets(
        signatures.join(exact_duplicates, "doc_id", "left_anti")
    )
    candidate_ids = bucket_members.select("doc_id").distinct()
    texts = materialize(
        _prefilter_by_bitmap(docs, candidate_ids, "left_semi").join(
            candidate_ids, "doc_id", "left_semi"
        )
    )
    verify = partial(_verify_pairs, texts, weights, config.threshold)

    groups = connected_components(verify(_pair_with_central_documents(bucket_members)))
    unresolved_docs = texts.join(
        _find_cross_group_documents(bucket_members, groups), "doc_id"
    )
    groups = _resolve_cross_group_links(
        _select_prefix_shingles(unresolved_docs, weights, config.threshold),
        groups,
        verify,
    )
    return _assign_class_ids(signatures.select("doc_id"), exact_duplicates, groups)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row for the lowest ``doc_id`` in each cluster. Rows with a null ID are all kept."""
    duplicate_ids = materialize(
        cluster_near_duplicates(docs, config)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).filter(
        F.col("doc_id").isNotNull()
    )
    affected_ids = duplicate_ids.union(
        rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    ranked = (
        _prefilter_by_bitmap(rows, affected_ids, "left_semi")
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("rank", rank)
    )
    deduplicated = _prefilter_by_bitmap(rows, affected_ids, "left_anti").union(
        ranked.filter("rank = 1").drop("rank")
    )
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def _prefilter_by_bitmap(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Return rows whose ID may be in ``ids`` (``left_semi``) or is definitely not (``left_anti``).

    The IDs are hashed into a fixed-size bitmap, which is broadcast to avoid shuffling ``rows``. Its false
    positive rate rises as it fills.
    """
    word = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _SIEVE_WORD_BITS)
    bit = F.expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    bitmap = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.join(
        F.broadcast(bitmap),
        (word == F.col("word")) & (bit.bitwiseAND(F.col("bits")) != 0),
        how,
    )


def _compute_lsh_buckets(
    weights: TfIdf, sampler: WeightedSampler, bands: int, texts: pa.Array
) -> pa.ListArray:
    samples = sampler.sample(*weights.weigh(texts))
    positional_hashes = mix64(samples + np.arange(samples.shape[1], dtype=np.uint64))
    buckets = (
        positional_hashes.reshape(len(texts) * bands, -1).sum(axis=1).view(np.int64)
    )
    return to_lists(buckets, bands * np.arange(len(texts) + 1))


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and bucket ``size`` for buckets with more than one document."""
    doc_buckets = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = (
        doc_buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(lookup(doc_buckets, sizes, "bucket"))


def _pair_with_central_documents(bucket_members: DataFrame) -> DataFrame:
    """Pair each document with the most central document in its buckets, ranked by total bucket size."""
    ranks = bucket_members.groupBy("doc_id").agg(
        F.struct((-F.sum("size")).alias("crowd"), "doc_id").alias("rank")
    )
    centres = (
        bucket_members.join(ranks, "doc_id")
        .groupBy("bucket")
        .agg(F.min("rank").alias("rank"))
    )
    pairs = (
        lookup(bucket_members, centres, "bucket")
        .groupBy("doc_id")
        .agg(F.min("rank")["doc_id"])
    )
    return pairs.toDF("a", "b").filter("a != b")


def _verify_pairs(
    texts: DataFrame, weights: TfIdf, threshold: float, pairs: DataFrame
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose weighted Jaccard similarity is at least ``threshold``."""

    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        sizes = (
            pc.binary_length(left).to_numpy()
            + pc.binary_length(right).to_numpy()
            + ROW_BYTES
        )
        chunks = slice_by_size(sizes, _PAIR_BYTES)
        return pa.array(
            np.concatenate(
                [weights.similarity(left[chunk], right[chunk]) for chunk in chunks]
            )
        )

    text_pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    return text_pairs.filter(
        F.arrow_udf(similarity, "double")("text_a", "text_b") >= threshold - _TOLERANCE
    ).select("a", "b")


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return map_to_components(rows.withColumn("group", F.col("doc_id")), "group", groups)


def _find_cross_group_documents(
    bucket_members: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for documents that share a bucket with another group."""
    members_with_group = _with_group(bucket_members, groups)
    mixed_buckets = (
        members_with_group.groupBy("bucket").agg(F.expr(_MIXED)).filter("mixed")
    )
    return materialize(
        lookup(members_with_group, mixed_buckets, "bucket")
        .select("doc_id", "group")
        .distinct()
    )


def _select_prefix_shingles(
    docs: DataFrame, weights: TfIdf, threshold: float
) -> DataFrame:
    """Apply prefix filtering to select the shingles that could still link each document to another group.

    The overlap of two documents is bounded by the weight of their rarest shared shingle plus all more frequent
    ones. This gives ``room``, an upper bound on the ``total`` weight of a match through that shingle. The
    lower-weight document of a pair must satisfy ``room >= total`` (flagged as ``lighter``). Among those
    documents, ``favourite`` is the one with the largest ``room`` for the shingle.
    """

    def compute_shingle_weights(texts: pa.Array) -> pa.Array:
        shingles, shingle_weights, offsets = weights.weigh(texts)
        totals = np.repeat(
            np.add.reduceat(shingle_weights, offsets[:-1]), np.diff(offsets)
        )
        return to_lists(
            pa.StructArray.from_arrays(
                [shingles, shingle_weights, totals], ["shingle", "weight", "total"]
            ),
            offsets,
        )

    shingles_udf = make_text_udf(
        compute_shingle_weights,
        "array<struct<shingle: bigint, weight: double, total: double>>",
    )
    doc_shingles = docs.select("doc_id", "group", F.inline(shingles_udf(F.col("text"))))
    doc_freqs = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.expr(_MIXED)
    )
    frequency_window = Window.partitionBy("doc_id", "total").orderBy(
        F.desc("holders"), "shingle"
    )
    max_match_weight = F.sum("weight").over(frequency_window) * (
        1 + 1 / (threshold - 2 * _TOLERANCE)
    ) - F.col("total")
    prefixes = lookup(doc_shingles, doc_freqs.filter("mixed"), "shingle").select(
        "doc_id", "shingle", "total", max_match_weight.alias("room")
    )
    prefixes = materialize(prefixes.filter(F.col("room") >= threshold * F.col("total")))
    prefixes = prefixes.withColumn("lighter", F.col("room") >= F.col("total"))

    shingle_stats = prefixes.filter("lighter").groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        *map(
            F.expr,
            (
                "min(total) lightest",
                "count(*) partners",
                "max_by(doc_id, room) favourite",
            ),
        )
    )
    return materialize(
        lookup(prefixes, shingle_stats, "shingle")
        .filter("room >= lightest")
        .drop("lightest")
    )


def _resolve_cross_group_links(
    shingles: DataFrame, groups: DataFrame, verify: partial
) -> DataFrame:
    """Find all links between different groups and merge the linked groups.

    When many candidate pairs remain, a pass checks only each shingle's ``favourite`` and a sample of the other
    candidates, because one link eliminates all pairs between two groups. The final pass checks all remaining pairs.
    """
    budget = 1
    while True:
        rows = _with_group(shingles, groups)
        budget = budget * _GROWTH
        cross_group_count = F.max("partners") - F.count_if("lighter")
        sizes = rows.groupBy("shingle", "group").agg(
            F.count("*").cast("double").alias("rows"), cross_group_count.alias("rivals")
        )
        row_count, pair_count = sizes.agg(
            F.sum("rows"), F.sum(F.col("rows") * F.col("rivals"))
        ).first()
        if not pair_count:
            return groups
        sample_fraction = budget * row_count / pair_count
        is_sampled = (
            F.pmod(F.xxhash64("doc_id", F.lit(budget)), F.lit(2**40))
            < sample_fraction * 2**40
        )
        candidates = rows.filter(
            F.col("lighter") & (is_sampled | (F.col("doc_id") == F.col("favourite")))
        )
        groups = _merge_linked_groups(
            groups, verify(_find_cross_group_pairs(rows, candidates))
        )
        if sample_fraction >= 1:
            return groups


def _find_cross_group_pairs(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return pairs of documents that satisfy each other's weight bound.

    Rows are joined at the group level first, so pairs within a group are never generated.
    """
    candidates = candidates.selectExpr(
        "shingle",
        "`group` AS rival",
        "doc_id AS b",
        "total AS total_b",
        "room AS room_b",
    )
    group_bounds = candidates.groupBy("shingle", "rival").agg(
        F.min("total_b").alias("least"), F.max("room_b").alias("most")
    )
    group_matches = lookup(rows, group_bounds, "shingle").filter(
        "`group` != rival AND least <= room AND total <= most"
    )
    pairs = group_matches.join(candidates, ["shingle", "rival"]).filter(
        "total_b <= room AND total <= room_b"
    )
    return pairs.selectExpr(
        "least(doc_id, b) AS a", "greatest(doc_id, b) AS b"
    ).distinct()


def _merge_linked_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups connected by ``links`` and return the updated assignments."""
    merged = connected_components(
        map_to_components(map_to_components(links, "a", groups), "b", groups)
    )
    return materialize(
        map_to_components(groups, "component", merged).union(
            merged.join(groups, "node", "left_anti")
        )
    )


def _assign_class_ids(
    ids: DataFrame, copies: DataFrame, groups: DataFrame
) -> DataFrame:
    min_ids = lookup(
        groups,
        groups.groupBy("component").agg(F.min("node").alias("lowest")),
        "component",
    )
    canonical_ids = copies.groupBy("doc_id").agg(F.min("original"))
    assignments = map_to_components(
        ids.withColumn("class_id", F.col("doc_id")), "class_id", canonical_ids
    )
    return map_to_components(assignments, "class_id", min_ids.select("node", "lowest"))
