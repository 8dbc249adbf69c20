"""Cluster near-duplicate documents by the similarity of their bags of word shingles.

1. Exact duplicates are merged, and each distinct text gets a BagMinHash signature, split into LSH
   bands.
2. Texts that share a band are compared only with one pivot, by exact multiset overlap. The pivot is
   the text with the most collisions over all bands, so it lies at the centre of its group of near
   duplicates and resolves a group of any size in linear work.
3. A bucket whose other members still span several clusters may contain further edges. Its texts go
   through an exact prefix filter (Xiao et al., 2008), which finds every edge between clusters and
   prunes the many texts that share only a passage without pairing them.
4. The clusters are the connected components of the verified edges.

Every edge is verified, and none is lost between texts that share a band. With the default 25 bands
of 5, a pair shares no band once in 20,000 times at similarity 0.8, and once in 5 billion at 0.9.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    unhex,
)

from tripmill.frames import aggregate
from tripmill.llm.arrays import to_list_array
from tripmill.llm.bag_minhash import Bags, band_keys, compute_signatures
from tripmill.llm.components import connected_components
from tripmill.llm.documents import (
    DOC_KEY,
    Columns,
    map_texts,
    doc_rank,
    in_small_batches,
    join_on_doc_key,
    text_hash,
)
from tripmill.llm.joins import salted_join
from tripmill.runtime import Scratch, materialize

_DOCUMENTS_PER_FILE = 20_000


@in_small_batches
def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    words_per_shingle: int = 5,
    bands: int = 25,
    rows_per_band: int = 5,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `class_id`, `class_size` and a `kept` flag for each row.

    Two texts are linked if the weighted Jaccard similarity of their shingle counts is at least
    `threshold`, and each connected component is a cluster. Its row with the smallest id is kept
    and supplies the `class_id`. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A to Z lowercased, and a text shorter than a shingle counts as one shingle.

    Texts without words match only their exact duplicates, with null treated as empty. Identical
    rows are duplicates, of which one is kept. Null ids sort last, and texts that share an id are
    ordered by hash. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)

    def compute_lsh_buckets(texts: list[bytes]) -> Columns:
        bags = Bags.of_shingles(texts, words_per_shingle)
        keys = band_keys(compute_signatures(bags, bands * rows_per_band), bands)[
            bags.sizes > 0
        ]
        buckets = to_list_array(
            pa.array(keys.ravel()), np.where(bags.sizes > 0, bands, 0)
        )
        return {"weight": bags.totals(), "buckets": buckets}

    def extract_shingle_units(texts: list[bytes]) -> Columns:
        bags = Bags.of_shingles(texts, words_per_shingle)
        return {"units": to_list_array(pa.array(bags.units()), bags.totals())}

    digest = unhex(sha2(coalesce("text", lit("")), 256)).substr(1, 16).alias("digest")
    hashed_docs = map_texts(
        docs,
        compute_lsh_buckets,
        "weight long, buckets array<long>",
        "doc_id",
        doc_rank(),
        text_hash(),
        digest,
    )
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.hold(
            hashed_docs.withColumn("node", monotonically_increasing_id())
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        scratch.max_files = max(parallelism, rows.count() // _DOCUMENTS_PER_FILE)
        first_row_sql = (
            "min(struct(doc_rank, text_hash, node, doc_id, weight, buckets))"
        )
        texts = aggregate(rows, ["digest"], first=first_row_sql, copies="count(*)")
        texts = scratch.hold(texts.select("digest", "copies", "first.*"))

        collisions = scratch.hold(_find_bucket_collisions(texts))
        keys = collisions.select(*DOC_KEY, "node")
        candidate_docs = join_on_doc_key(
            docs.select("doc_id", "text"), keys, "inner", once=True
        )
        bags = scratch.hold(
            map_texts(
                candidate_docs, extract_shingle_units, "units array<long>", "node"
            )
        )

        pivot_pairs = scratch.hold(_pair_with_pivots(collisions))
        length_filter = _meets_threshold_sql(
            "least(weight, pivot_weight)", "weight", "pivot_weight", min_similarity
        )
        pairs = pivot_pairs.filter(length_filter).selectExpr(
            "node", "pivot AS other_node"
        )
        roots = connected_components(
            _verify_pairs(pairs, bags, min_similarity, scratch), scratch
        )

        unresolved = scratch.hold(
            bags.join(_find_unresolved_nodes(pivot_pairs, roots), "node")
        )
        pairs = _prefix_filter_pairs(unresolved, min_similarity, scratch)
        extra_edges = _verify_pairs(
            pairs, unresolved.drop("root"), min_similarity, scratch
        )
        merged_roots = connected_components(
            extra_edges.select("root", "other_root"), scratch
        )
        clusters = _assign_clusters(rows, texts, roots, merged_roots, scratch)
        return materialize(clusters.coalesce(scratch.max_files))


def drop_near_duplicates(docs: DataFrame, **kwargs: float) -> DataFrame:
    """Keep one row of `docs` per near-duplicate cluster, preserving all columns."""
    grouped = group_near_duplicates(docs, **kwargs).withColumn("doc_rank", doc_rank())
    keep_flags = aggregate(
        grouped.filter("class_size > 1"),
        DOC_KEY,
        stays="any(kept)",
        goes="any(NOT kept)",
    )
    duplicates = materialize(keep_flags.filter("goes"))
    retained = join_on_doc_key(docs, duplicates.select(*DOC_KEY), "left_anti")
    if (repeated_keys := duplicates.filter("stays").select(*DOC_KEY)).isEmpty():
        return retained
    return retained.union(join_on_doc_key(docs, repeated_keys, "left_semi", once=True))


def _meets_threshold_sql(
    overlap: str, weight: str, other_weight: str, min_similarity: Fraction
) -> str:
    """Build a SQL predicate for whether this overlap and these weights meet `min_similarity`."""
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    return f"{numerator + denominator}L * {overlap} >= {numerator}L * ({weight} + {other_weight})"


def _find_bucket_collisions(texts: DataFrame) -> DataFrame:
    """Return colliding texts with their shared `buckets` and those buckets' total size (`met`)."""
    node_cols = [*DOC_KEY, "node", "weight"]
    members = texts.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = aggregate(members, ["bucket"], members="count(*)").filter(
        "members > 1"
    )
    collisions = salted_join(members, shared_buckets, ["bucket"], ["node"])
    collisions_by_node = aggregate(
        collisions, ["node"], buckets="collect_list(bucket)", met="sum(members)"
    )
    return texts.select(*node_cols).join(collisions_by_node, "node")


def _pair_with_pivots(collisions: DataFrame) -> DataFrame:
    """Pair each `node` with every distinct `pivot` of its `buckets`, excluding itself."""
    members = collisions.selectExpr(
        "node", "weight", "met", "explode(buckets) AS bucket"
    )
    pivots = aggregate(
        members, ["bucket"], best="max(struct(met, -node AS tie, node, weight))"
    )
    pivots = pivots.selectExpr(
        "bucket", "best.node AS pivot", "best.weight AS pivot_weight"
    )
    pivot_pairs = salted_join(members, pivots, ["bucket"], ["node"]).filter(
        "node != pivot"
    )
    pair_cols = ["node", "weight", "pivot", "pivot_weight"]
    return aggregate(pivot_pairs, pair_cols, buckets="collect_list(bucket)")


def _verify_pairs(
    pairs: DataFrame, bags: DataFrame, min_similarity: Fraction, scratch: Scratch
) -> DataFrame:
    """Keep pairs whose exact similarity meets `min_similarity`. `other_node` may be a hot key."""
    if pairs.isEmpty():
        return pairs
    other_bags = bags.toDF("other_node", "other_units")
    joined = salted_join(pairs, other_bags, ["other_node"], ["node"]).join(bags, "node")
    overlap = "size(array_intersect(units, other_units))"
    is_similar = _meets_threshold_sql(
        overlap, "size(units)", "size(other_units)", min_similarity
    )
    return scratch.hold(joined.filter(is_similar).select(*pairs.columns))


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_unresolved_nodes(pivot_pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `node` and `root` for each bucket's non-pivot members if they span 2+ clusters."""
    members = _with_root(pivot_pairs, roots).selectExpr(
        "node", "root", "explode(buckets) AS bucket"
    )
    mixed_buckets = aggregate(
        members, ["bucket"], mixed="min(root) != max(root)"
    ).filter("mixed")
    return (
        salted_join(members, mixed_buckets, ["bucket"], ["node"])
        .select("node", "root")
        .distinct()
    )


def _prefix_filter_pairs(
    bags: DataFrame, min_similarity: Fraction, scratch: Scratch
) -> DataFrame:
    """Return candidate pairs with different roots, including all that meet `min_similarity`.

    Only units found in several clusters can link them. Each bag's units are ranked rarest first, so
    the overlap of two bags is bounded by the units `left` in either from their first shared unit.
    """
    units = bags.selectExpr(
        "node", "root", "size(units) AS weight", "explode(units) AS unit"
    )
    unit_stats = aggregate(
        units, ["unit"], uses="count(*)", mixed="min(root) != max(root)"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("uses"), "unit")
    ranked = salted_join(units, unit_stats.filter("mixed"), ["unit"], ["node"]).select(
        "unit",
        "node",
        "root",
        "weight",
        row_number().over(frequency_window).alias("left"),
    )
    prefixes = scratch.hold(
        ranked.filter(_meets_threshold_sql("left", "weight", "left", min_similarity))
    )

    cluster_stats = aggregate(
        prefixes, ["unit", "root"], members="count(*)", lightest="min(weight)"
    )
    prefix_stats = aggregate(
        cluster_stats,
        ["unit"],
        classes="count(*)",
        lightest="min(lightest)",
        main_root="max(struct(members, root)).root",
    )
    postings = salted_join(
        prefixes, prefix_stats.filter("classes > 1"), ["unit"], ["node"]
    )
    postings = scratch.hold(
        postings.filter(
            _meets_threshold_sql("left", "weight", "lightest", min_similarity)
        )
    )
    # Members of a unit's largest cluster never need to be compared with each other.
    minority_postings = postings.filter("root != main_root").selectExpr(
        "unit",
        *(f"{name} AS other_{name}" for name in ("node", "root", "weight", "left")),
    )
    candidates = salted_join(postings, minority_postings, ["unit"], ["node"])
    positional_filter = _meets_threshold_sql(
        "least(left, other_left)", "weight", "other_weight", min_similarity
    )
    canonical_order = "(root = main_root OR root > other_root)"
    pairs = candidates.filter(f"{canonical_order} AND {positional_filter}").select(
        "node", "root", "other_node", "other_root"
    )
    return scratch.hold(pairs.distinct())


def _assign_clusters(
    rows: DataFrame,
    texts: DataFrame,
    roots: DataFrame,
    merged_roots: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Assign each row to a cluster by mapping its text through `roots`, then `merged_roots`."""
    texts_with_root = _with_root(texts.drop("buckets", "weight"), roots)
    merged = salted_join(
        texts_with_root, merged_roots.toDF("root", "merged"), ["root"], ["node"], "left"
    )
    members = scratch.hold(merged.withColumn("root", coalesce("merged", "root")))
    first_row_sql = "min(struct(doc_rank, text_hash, node, doc_id))"
    clusters = aggregate(
        members, ["root"], first=first_row_sql, class_size="sum(copies)"
    )
    clusters_by_digest = salted_join(
        members.select("digest", "root"), clusters, ["root"], ["digest"]
    )
    return salted_join(
        rows.drop("buckets"), clusters_by_digest, ["digest"], ["node"]
    ).selectExpr(
        "doc_id",
        "text_hash",
        "first.doc_id AS class_id",
        "class_size",
        "node = first.node AS kept",
    )
