"""Near-duplicate detection using MinHash LSH with tensored banding.

1. A single scan computes a few half keys per document. Identical shingle sets are deduplicated to
   one representative.
2. Each pair of half keys forms a bucket key. A half key unique to one set cannot produce a
   collision, so most documents generate no bucket keys.
3. Each bucket member is verified only against the bucket's leader, its most central member.
4. If a bucket still spans multiple connected components, its remaining pairs are pruned with an
   exact prefix filter and then verified. Buckets are never capped or expanded into all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm import arrays
from roomtide.llm.components import connected_components
from roomtide.llm.minhash import ShingleSets, TensoredLsh
from roomtide.llm.repeated_rows import drop_duplicate_rows
from roomtide.llm.staging import ScratchTables, broadcast_if_small, materialize
from roomtide.llm.tasks import Columns, select_id_and_text, map_chunks
from roomtide.operators.joins import null_safe_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``shingle_words``) and minimum Jaccard similarity (``percent``) for a match."""

    shingle_words: int = 5
    percent: int = 75

    def reached(self, overlap, size, other_size):
        """Return whether the overlap and set sizes meet the threshold. Accepts arrays or Columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def near_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    lsh: TensoredLsh = TensoredLsh(),
) -> DataFrame:
    """Cluster near duplicates and return each document's ``n_shingles``, ``component_id`` and ``kept``.

    The component id is the smallest ``doc_id`` in the connected component, and that document is
    kept. Matches are verified on the full shingle sets; ``TensoredLsh.miss_probability`` gives the
    probability of a false negative. The similarity threshold is inclusive.

    Texts are never truncated, and null, empty or blank texts match nothing. Rows with a null
    ``doc_id`` are excluded. Rows that share a ``doc_id`` each get a result and belong to the same
    component. Empty input returns no rows, and other columns are not read.
    """
    texts = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    with ScratchTables(documents.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.table(_compute_signatures(texts, similarity, lsh))
        distinct_sets = scratch.table(_distinct_shingle_sets(signatures))

        candidates = scratch.table(
            _leader_member_pairs(_lsh_bucket_keys(distinct_sets, scratch))
        )
        candidate_ids = broadcast_if_small(scratch.table(_distinct_doc_ids(candidates)))
        candidate_texts = scratch.table(
            drop_duplicate_rows(texts).join(candidate_ids, "doc_id", "left_semi")
        )
        components = connected_components(
            _verified(candidates, candidate_texts, similarity), scratch
        )

        unresolved = scratch.table(
            candidate_texts.join(
                _unresolved_candidates(candidates, components), "doc_id", "left_semi"
            )
        )
        prefixes = _with_component(
            _prefix_shingles(unresolved, similarity), components, "doc_id", "component"
        )
        extra_edges = _verified(
            _prefix_filter_pairs(scratch.table(prefixes), similarity),
            unresolved,
            similarity,
        )

        components = connected_components(
            components.union(extra_edges).union(
                _link_to_representatives(signatures, distinct_sets)
            ),
            scratch,
        )
        shingle_counts = signatures.select("doc_id", "n_shingles")
        clusters = _with_component(shingle_counts, components, "doc_id", "component_id")
        is_kept = F.col("doc_id") == F.col("component_id")
        return materialize(
            clusters.withColumn("kept", is_kept), "near-duplicate-classes"
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    lsh: TensoredLsh = TensoredLsh(),
) -> DataFrame:
    """Keep only the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns.

    Rows are also deduplicated on ``doc_id`` and ``text``. Rows with a null id are never matched as
    near duplicates, so they are retained.
    """
    clusters = near_duplicate_classes(documents, similarity, lsh)
    duplicate_ids = broadcast_if_small(clusters.filter("NOT kept").select("doc_id"))
    deduplicated = drop_duplicate_rows(documents)
    return deduplicated.join(
        duplicate_ids, deduplicated["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, lsh: TensoredLsh
) -> DataFrame:
    def compute_chunk_signatures(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = ShingleSets(chunk["text"], similarity.shingle_words)
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": shingle_sets.sizes,
            "digest": shingle_sets.digests(),
            "half_keys": lsh.half_keys(shingle_sets),
        }

    schema = "doc_id long, n_shingles long, digest long, half_keys array<long>"
    return map_chunks(texts, compute_chunk_signatures, schema)


def _distinct_shingle_sets(signatures: DataFrame) -> DataFrame:
    grouped = signatures.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "half_keys"
    )
    return grouped.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))


def _link_to_representatives(
    signatures: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Return an edge from each document with a duplicated shingle set to that set's representative."""
    key_cols = ["digest", "n_shingles", F.xxhash64("half_keys").alias("keys")]
    duplicated_sets = distinct_sets.filter("copies > 1").select("id", *key_cols)
    edges = signatures.select("doc_id", *key_cols).join(
        duplicated_sets, ["digest", "n_shingles", "keys"]
    )
    return edges.select("doc_id", "id")


def _lsh_bucket_keys(distinct_sets: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return one row per shingle set and LSH table in which it may collide with another set.

    ``weight`` increases with the frequency of a set's half keys. Among edited copies it is
    therefore highest for the original text, which is similar to most of them.
    """
    half_keys = distinct_sets.select("id", F.explode("half_keys").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    weight = F.shiftleft(F.sum("count"), 20) + F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    keys_per_set = (
        _join_without_broadcast(half_keys, shared_keys, "half")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"), weight.alias("weight")
        )
        .filter(F.size("halves") > 1)
    )
    first_keys = scratch.table(keys_per_set).select(
        "*", F.posexplode("halves").alias("place", "first")
    )
    pairs = first_keys.withColumn(
        "second", F.explode(F.slice("halves", 1, F.col("place")))
    )
    return pairs.select("id", "weight", F.xxhash64("first", "second").alias("bucket"))


def _leader_member_pairs(bucket_keys: DataFrame) -> DataFrame:
    buckets = bucket_keys.groupBy("bucket").agg(
        F.max_by("id", "weight").alias("leader"), F.count("*").alias("members")
    )
    with_leader = _join_without_broadcast(
        bucket_keys.drop("weight"), buckets.filter("members > 1"), "bucket"
    )
    return (
        with_leader.filter("id != leader")
        .select("leader", F.col("id").alias("member"))
        .distinct()
    )


def _join_without_broadcast(
    exploded: DataFrame, aggregated: DataFrame, key: str
) -> DataFrame:
    """Inner join with a sort-merge hint.

    Spark estimates the size of exploded rows from their input, so it could otherwise broadcast far
    too much data.
    """
    return null_safe_join(exploded, aggregated.hint("merge"), [key], "inner")


def _distinct_doc_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(*pairs.columns)).alias("doc_id")).distinct()


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the id pairs whose full shingle sets meet the similarity threshold."""

    def verify_chunk(chunk: pa.RecordBatch) -> Columns:
        left, right = (
            ShingleSets(chunk[name], similarity.shingle_words) for name in text_cols
        )
        is_match = similarity.reached(left.overlaps(right), left.sizes, right.sizes)
        return {name: chunk[name].filter(is_match) for name in ("a", "b")}

    text_cols = ("text_a", "text_b")
    text_pairs = pairs.toDF("a", "b").join(texts.toDF("a", text_cols[0]), "a")
    text_pairs = text_pairs.join(texts.toDF("b", text_cols[1]), "b")
    return map_chunks(text_pairs, verify_chunk, "a long, b long", text_cols)


def _with_component(
    rows: DataFrame, components: DataFrame, key: str, name: str
) -> DataFrame:
    joined = rows.join(components.toDF(key, name), key, "left")
    return joined.withColumn(name, F.coalesce(name, key))


def _unresolved_candidates(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ids of leaders with a member in another component, and of all their members."""
    with_leader_component = _with_component(candidates, components, "leader", "home")
    cross_component = _with_component(
        with_leader_component, components, "member", "away"
    ).filter("home != away")
    return _distinct_doc_ids(
        candidates.join(cross_component.select("leader"), "leader", "left_semi")
    )


def _prefix_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's prefix: the shingles that could be the rarest one shared with a match.

    ``room`` counts the text's shingles from that one onward, rarest first, and is an upper bound
    on the overlap.
    """

    def compute_shingles(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = ShingleSets(chunk["text"], similarity.shingle_words)
        shingles = arrays.to_list_array(
            shingle_sets.bounds, shingle_sets.hashes.view(np.int64)
        )
        return {
            "doc_id": chunk["doc_id"],
            "size": shingle_sets.sizes,
            "shingles": shingles,
        }

    shingle_lists = map_chunks(
        texts, compute_shingles, "doc_id long, size long, shingles array<long>"
    )
    postings = shingle_lists.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )
    return (
        _join_without_broadcast(postings, shared_shingles, "shingle")
        .groupBy("doc_id", "size")
        .agg(by_frequency_desc["shingle"].alias("shingles"))
        .select("doc_id", "size", F.posexplode("shingles").alias("place", "shingle"))
        .select(
            "doc_id", "size", "shingle", (F.col("place") + 1).cast("long").alias("room")
        )
        .filter(similarity.reached(F.col("room"), F.col("size"), F.col("room")))
    )


def _prefix_filter_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and could still meet the threshold.

    For each shingle, one component (most likely the largest) is excluded from the probe side of
    the join. This avoids a quadratic self-join within a large cluster of duplicates.
    """
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min_by("component", F.xxhash64("doc_id", "shingle")).alias("resting"),
        F.min("size").alias("smallest"),
    )
    probes = (
        null_safe_join(prefixes, shingle_stats, ["shingle"], "inner")
        .filter("component != resting")
        .filter(similarity.reached(F.col("room"), F.col("size"), F.col("smallest")))
    )
    max_overlap = F.least("a.room", "b.room")
    return (
        probes.alias("a")
        .join(prefixes.alias("b"), "shingle")
        .filter("b.component = a.resting OR b.component < a.component")
        .filter(similarity.reached(max_overlap, F.col("a.size"), F.col("b.size")))
        .select(F.least("a.doc_id", "b.doc_id"), F.greatest("a.doc_id", "b.doc_id"))
        .distinct()
    )
