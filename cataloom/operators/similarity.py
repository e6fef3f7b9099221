"""Exact set similarity join: find all pairs whose Jaccard similarity meets a threshold.

Identical sets are deduplicated first. The rest are joined on their rarest members only, since two
similar sets must share one of those (prefix, length and position filters of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Each member also flips one bit of its set's
`bitmap`. The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
difference, which prunes most false positives during the join.

A very large set is never stored in one row. It is partitioned by member into slices, which are matched
instead. No pairs are missed: if two sets are similar, so is at least one pair of their slices.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.fingerprints import fingerprint, set_fingerprint
from cataloom.operators.components import connected_components
from cataloom.operators.groups import lookup_join, with_group_totals
from cataloom.session import checkpoint

SLICE_MEMBERS = 10_000

# A bucket (the sets sharing a prefix member) is treated as skewed when it has more sets than this.
CROWD = 500

_BUCKET_KEY = ("slices", "member")


def deduplicate_sets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate sets given as rows of `set_id` and `member`.

    Returns a mapping from each set_id to its canonical id (`original`, the smallest id of an identical
    set), and the members of the canonical sets with their set's `size`.
    """
    members = checkpoint(members.distinct())
    content_hash = set_fingerprint(fingerprint("member")).alias("content")
    sets = checkpoint(
        members.groupBy("set_id").agg(F.count("*").alias("size"), content_hash)
    )
    canonical_sets = sets.groupBy("size", "content").agg(
        F.min("set_id").alias("original")
    )
    id_mapping = lookup_join(sets, canonical_sets, ["size", "content"]).select(
        "set_id", "original"
    )
    return id_mapping, lookup_join(
        members,
        canonical_sets.selectExpr("original AS set_id", "size"),
        ["set_id"],
        "inner",
    )


def find_similar_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each similar pair of sets `a` < `b` with its intersection (`shared`) and union (`combined`) sizes.

    `members` comes from `deduplicate_sets`, and each member is a bigint such as a hash.
    """
    slices = _build_slices(members, threshold)
    prefixes = _build_prefixes(slices, threshold)
    return _verify_candidates(
        _find_candidate_pairs(prefixes, prefixes, threshold), slices, threshold
    )


def cluster_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected components of the similar pairs, without enumerating all pairs in a large cluster.

    The sets in a skewed bucket are first compared with a single representative, which links most
    near-duplicates of a common set. After that, only pairs that could still merge two clusters are compared.
    """
    slices = _build_slices(members, threshold)
    prefixes = _build_prefixes(slices, threshold)

    def get_verified_edges(candidates: DataFrame) -> DataFrame:
        return _verify_candidates(candidates, slices, threshold).select("a", "b")

    # The set with the fewest exclusive members is the most likely to be similar to all the others.
    representative = F.expr(
        "min_by(struct(set_id, size), struct(at, -length, set_id)) AS centre"
    )
    skewed_buckets = (
        prefixes.groupBy(*_BUCKET_KEY)
        .agg(F.count("*").alias("sets"), representative)
        .filter(f"sets > {CROWD}")
    )
    if skewed_buckets.isEmpty():
        return connected_components(
            get_verified_edges(_find_candidate_pairs(prefixes, prefixes, threshold))
        )

    flagged = checkpoint(lookup_join(prefixes, skewed_buckets, _BUCKET_KEY))
    non_skewed = flagged.filter("centre IS NULL")
    skewed = flagged.filter("centre IS NOT NULL")
    representative_pairs = skewed.selectExpr(
        "centre.set_id AS a", "set_id AS b", "slices", "centre.size + size AS sizes"
    )
    initial_clusters = connected_components(
        get_verified_edges(
            _find_candidate_pairs(non_skewed, non_skewed, threshold).union(
                representative_pairs
            )
        )
    )
    cross_cluster_pairs = _find_cross_cluster_candidates(
        skewed, initial_clusters, threshold
    )
    return connected_components(
        get_verified_edges(cross_cluster_pairs)
        .union(initial_clusters)
        .hint("rebalance")
    )


def _find_cross_cluster_candidates(
    prefixes: DataFrame, roots: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs with at least one set outside the largest known cluster of their bucket."""
    clustered = lookup_join(prefixes, roots.toDF("set_id", "root"), ["set_id"])
    clustered = clustered.withColumn("family", F.coalesce("root", "set_id"))
    cluster_sizes = clustered.groupBy(*_BUCKET_KEY, "family").count()
    largest_clusters = cluster_sizes.groupBy(*_BUCKET_KEY).agg(
        F.max_by("family", F.struct("count", "family")).alias("largest")
    )
    clustered = checkpoint(lookup_join(clustered, largest_clusters, _BUCKET_KEY))
    outside_largest = clustered.filter("family != largest")
    in_largest = clustered.filter("family = largest")
    return _find_candidate_pairs(outside_largest, clustered, threshold).union(
        _find_candidate_pairs(in_largest, outside_largest, threshold)
    )


def _build_slices(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one row per slice with its `length` and the members it shares with other sets, rarest first."""
    with_frequency = with_group_totals(
        members, ["member"], F.count("*").alias("frequency")
    )
    # A pair is compared using the slice count of its larger set.
    max_match_size = f"size * {threshold.denominator} div {threshold.numerator}"
    return checkpoint(
        with_frequency.selectExpr(
            "*",
            f"explode(sequence({_split_depth_sql('size')}, {_split_depth_sql(max_match_size)})) AS cuts",
        )
        .selectExpr("*", "shiftleft(1, cuts) AS slices")
        .groupBy("set_id", "size", "slices", F.expr("pmod(member, slices) AS slice"))
        .agg(
            F.count("*").alias("length"),
            F.expr(
                "bit_xor(shiftleft(1L, hash(member) & 63)) FILTER (WHERE frequency > 1) AS bitmap"
            ),
            F.expr(
                "sort_array(collect_list(struct(frequency, member)) FILTER (WHERE frequency > 1)) AS common"
            ),
        )
    )


def _split_depth_sql(size: str) -> str:
    """Return SQL for the number of times a set of this size is halved to form its slices."""
    return f"int(ceil(log2(greatest(({size}) / {SLICE_MEMBERS}, 1))))"


def _build_prefixes(slices: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each slice's prefix: the members that could be its first overlap with a similar slice.

    `at` is the member's zero-based rank by rarity, and `own` counts the members exclusive to the set.
    """
    min_overlap = f"(length * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    prefix = f"slice(common, 1, greatest(int(size(common) - {min_overlap} + 1), 0))"
    ranked = slices.selectExpr(
        "*", "length - size(common) AS own", f"posexplode({prefix}) AS (rank, entry)"
    )
    return ranked.selectExpr(
        "set_id",
        "set_id AS family",
        "size",
        "slices",
        "length",
        "own",
        "bitmap",
        "own + rank AS at",
        "entry.*",
    )


def _find_candidate_pairs(
    shorter: DataFrame, longer: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find cross-cluster pairs that share a prefix member and pass the position, bitmap and length filters.

    Both sides of a skewed bucket are salted into blocks, and each pair of blocks gets its own join key.
    The number of keys therefore grows with the bucket, while the work per key stays bounded.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    num_blocks = f"ceil(frequency / {4 * CROWD})"
    assigned_block = f"pmod(xxhash64(set_id), {num_blocks})"
    all_blocks = f"explode(sequence(0, {num_blocks} - 1))"
    x = shorter.filter(
        f"(length - at) * {numerator + denominator} >= length * {2 * numerator}"
    ).selectExpr("*", f"{assigned_block} AS x_block", f"{all_blocks} AS y_block")
    y = longer.selectExpr(
        "*", f"{all_blocks} AS x_block", f"{assigned_block} AS y_block"
    )
    candidate_filter = f"""
        (x.length < y.length OR x.length = y.length AND x.set_id < y.set_id)
        AND x.family != y.family
        AND least(x.length - x.at, y.length - y.at) * {numerator + denominator} >= (x.length + y.length) * {numerator}
        AND (x.own + y.own + bit_count(x.bitmap ^ y.bitmap)) * {numerator + denominator} <= (x.length + y.length) * {denominator - numerator}
        AND least(x.size, y.size) * {denominator} >= greatest(x.size, y.size) * {numerator}
        AND slices = shiftleft(1, {_split_depth_sql("greatest(x.size, y.size)")})
    """
    candidates = (
        x.alias("x")
        .join(y.alias("y"), [*_BUCKET_KEY, "x_block", "y_block"])
        .filter(candidate_filter)
    )
    return candidates.selectExpr(
        "x.set_id AS a", "y.set_id AS b", "slices", "x.size + y.size AS sizes"
    )


def _verify_candidates(
    candidates: DataFrame, slices: DataFrame, threshold: Fraction
) -> DataFrame:
    def select_members(side: str) -> DataFrame:
        return slices.selectExpr(
            f"set_id AS {side}", "slices", "slice", f"common.member AS of_{side}"
        )

    # Normalize the pair order, since which set is shorter can differ from slice to slice.
    pairs = candidates.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "slices", "sizes"
    ).distinct()
    with_a_members = lookup_join(pairs, select_members("a"), ["a", "slices"], "inner")
    return (
        lookup_join(
            with_a_members, select_members("b"), ["b", "slices", "slice"], "inner"
        )
        .groupBy("a", "b", "slices", "sizes")
        .agg(F.expr("sum(size(array_intersect(of_a, of_b))) AS shared"))
        .selectExpr("a", "b", "shared", "sizes - shared AS combined")
        .filter(f"shared * {threshold.denominator} >= combined * {threshold.numerator}")
    )
