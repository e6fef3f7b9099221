"""An exact Jaccard self-join on word shingles, using prefix filtering on token combinations.

1. Count every shingle across the corpus, and deduplicate identical texts, keeping the smallest `doc_id`.
2. Compute signatures for each text with enough shared shingles to have a match (see `prefixes`).
3. Group equivalent texts: those with the same shingle count and shared shingles, such as templated documents.
   They have the same overlap with every other text, so only the first one, their leader, is joined.
4. Group likely matches into blocks of bounded size, and join the blocks on their signatures. A large
   near-duplicate cluster then produces a few block pairs instead of one row per text pair.
5. For each block pair, verify the texts that share a signature against their full shingle sets.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.llm.corpus import deduplicate_by_doc_id, select_id_and_text, materialize
from cataloom.llm.prefixes import (
    CLASS_COUNTS,
    assign_arities,
    min_overlap,
    prefix_signatures,
)
from cataloom.llm.repeats import find_repeated_hashes
from cataloom.llm.words import (
    hash_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
    split_words,
    text_slices,
    unpack,
    window_hashes,
)
from cataloom.operators.components import connected_components, find_local_roots
from cataloom.operators.groups import lookup_join, with_group_totals
from cataloom.operators.tasks import coalesce_batches
from cataloom.session import scratch_folder

# A block holds about this many shingles, or this many texts, whichever comes first.
BLOCK_SHINGLES = 1 << 18
BLOCK_TEXTS = 512

# A signature that occurs in more than this many blocks is treated as a hot key.
CROWD_BLOCKS = 24

_MATRIX_CELLS = 1 << 22
_SETS_SCHEMA = """original bigint, copies bigint, n_shingles bigint, n_shared bigint, shape binary,
    shared array<bigint>, signatures array<bigint>"""
_SUMMARIES_SCHEMA = "original bigint, root bigint, links bigint"


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, count_links: bool = True
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and, if `count_links` is set, `n_links` for each document.

    A document's shingle set is its distinct runs of `width` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text forms one shingle. Two documents are linked if their sets' Jaccard
    similarity is at least `percent`. `component_id` is the smallest id in the connected component, and
    `n_links` counts the directly linked documents, including exact duplicates.

    Equivalent texts take linear time regardless of group size. Counting a cluster's other links requires
    comparing all pairs of its blocks. Without `count_links`, texts known to be connected aren't compared.

    Texts are never truncated. Null texts and texts with no words have no links. Null and duplicate ids are
    handled by `deduplicate_by_doc_id`, other columns are ignored, and empty input gives an empty result.
    """
    with scratch_folder(docs.sparkSession, "jaccard") as folder:

        def find_links(blocks: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
            summarize = partial(_summarize_links, percent=percent)
            return materialize(
                _join_block_pairs(blocks, pairs).mapInArrow(
                    summarize, _SUMMARIES_SCHEMA
                ),
                name,
                folder,
            )

        members, sets = _prepare_shingle_sets(docs, width, percent, folder)
        equivalents = materialize(
            _group_equivalent_sets(sets, percent), "twins", folder
        )
        texts = sets.join(equivalents, "original", "left").withColumn(
            "leader", F.coalesce("leader", "original")
        )
        leaders = texts.filter("leader = original").withColumn(
            "copies", F.coalesce("documents", "copies")
        )
        blocks = materialize(_blocks(_assign_families(leaders)), "blocks", folder)
        if count_links:
            links = find_links(
                blocks, _find_candidate_pairs(_build_signature_index(blocks)), "links"
            )
            roots = connected_components(links.drop("links"))
            texts = lookup_join(
                texts,
                links.groupBy("original").sum("links").toDF("leader", "links"),
                ["leader"],
            )
        else:
            roots = _find_components_with_skew(blocks, find_links, folder)
        # Equivalent texts that aren't linked to each other are still connected through any match of their leader.
        leader_roots = roots.union(
            roots.selectExpr("root AS node", "root").distinct()
        ).toDF("leader", "root")
        n_links_sql = "if(are_linked, documents, copies) - 1 + coalesce(links, 0)"
        groups = lookup_join(
            members.drop("copies"),
            lookup_join(texts, leader_roots, ["leader"]),
            ["original"],
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, coalesce(root, if(are_linked, leader, original))) AS component_id",
            *[f"if(n_shingles = 0, 0, {n_links_sql}) AS n_links"] * count_links,
        )
        return materialize(groups, "near_duplicate_groups")


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return the `near_duplicate_groups` links between distinct texts: `doc_id` < `other_id`, and `similarity`.

    Each text is identified by its smallest `doc_id`. The output is quadratic in the size of a near-duplicate cluster.
    """
    with scratch_folder(docs.sparkSession, "jaccard") as folder:
        _, sets = _prepare_shingle_sets(docs, width, percent, folder)
        blocks = materialize(_blocks(_assign_families(sets)), "blocks", folder)
        block_pairs = _join_block_pairs(
            blocks, _find_candidate_pairs(_build_signature_index(blocks))
        )
        schema = "doc_id bigint, other_id bigint, similarity double"
        return materialize(
            block_pairs.mapInArrow(partial(_emit_link_rows, percent=percent), schema),
            "similar_texts",
        )


def _prepare_shingle_sets(
    docs: DataFrame, width: int, percent: int, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Map each document to its `original`, the smallest id with the same text, and build each original's shingle set."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    digests = materialize(
        docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")),
        "digests",
        folder,
    )
    members = with_group_totals(
        digests,
        ["digest"],
        F.min("doc_id").alias("original"),
        F.count("*").alias("copies"),
    )
    members = materialize(members.drop("digest"), "members", folder)
    counts = materialize(
        find_repeated_hashes(
            docs, partial(_shingle_sets, width=width), CLASS_COUNTS[-1]
        ),
        "counts",
        folder,
    )

    originals = (
        members.filter("doc_id = original")
        .join(counts, "doc_id", "left")
        .join(docs, "doc_id")
    )
    sets = originals.mapInArrow(
        partial(_compute_set_signatures, width=width, percent=percent), _SETS_SCHEMA
    )
    return members, materialize(sets, "sets", folder)


def _group_equivalent_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Return each `original` that has equivalents, with its group's `leader`, `documents` count and `are_linked` flag."""
    eligible = sets.filter("shape IS NOT NULL")
    grouped = with_group_totals(
        eligible,
        ["shape"],
        F.min("original").alias("leader"),
        F.sum("copies").alias("documents"),
    )
    are_linked = (
        f"100 * n_shared >= {percent} * (2 * n_shingles - n_shared) AS are_linked"
    )
    return grouped.filter("documents > copies").selectExpr(
        "original", "leader", "documents", are_linked
    )


def _assign_families(sets: DataFrame) -> DataFrame:
    """Give each candidate `text` a blocking key, `family`: its smallest shared shingle, usually equal across matches."""
    text_struct = "struct(original, copies, n_shingles, shared, signatures) AS text"
    return sets.filter("shared IS NOT NULL").selectExpr(
        text_struct, "shared[0] AS family"
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    hashes, offsets = window_hashes(words, width)
    sets = []
    for (start, end), (word_start, word_end) in zip(
        pairwise(offsets), pairwise(words.offsets)
    ):
        shingles = np.sort(hashes[start:end])
        if 0 < word_end - word_start < width:
            shingles = hash_strings(
                [
                    " ".join(
                        words.vocabulary[code]
                        for code in words.codes[word_start:word_end]
                    )
                ]
            )
        sets.append(shingles[find_run_offsets(shingles)[:-1]])
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _compute_set_signatures(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's set size and, if it can match, its shared shingles, signatures and equivalence key `shape`."""
    for batch in text_slices(batches):
        shingles, offsets = _shingle_sets(batch["text"], width)
        (positions, repeat_offsets), (counts, _) = unpack(
            batch["places"], np.uint32
        ), unpack(batch["counts"], np.uint32)
        row_ids = offsets_to_row_indices(repeat_offsets)
        # A shingle that occurs only in exact duplicates of this text doesn't count as shared.
        is_shared = (counts > batch["copies"].to_numpy()[row_ids]) | (
            counts == CLASS_COUNTS[-1]
        )
        tokens = shingles[offsets[row_ids] + positions][is_shared]
        arities = assign_arities(counts[is_shared])
        bounds = np.searchsorted(row_ids[is_shared], np.arange(len(batch) + 1))

        sizes = np.diff(offsets)
        n_shared = np.diff(bounds)
        equivalence_keys, shared, signatures = ([None] * len(batch) for _ in range(3))
        for row in np.flatnonzero(
            (n_shared >= min_overlap(sizes, percent)) & (sizes > 0)
        ):
            span = slice(bounds[row], bounds[row + 1])
            equivalence_keys[row] = xxhash.xxh3_128_digest(
                sizes[row].tobytes() + tokens[span].tobytes()
            )
            shared[row] = tokens[span].view(np.int64)
            signatures[row] = prefix_signatures(
                tokens[span], arities[span], int(sizes[row]), percent
            ).view(np.int64)
        yield pa.record_batch(
            {
                "original": batch["original"],
                "copies": batch["copies"],
                "n_shingles": sizes,
                "n_shared": n_shared,
                "shape": pa.array(equivalence_keys, pa.binary()),
                "shared": pa.array(shared, pa.list_(pa.int64())),
                "signatures": pa.array(signatures, pa.list_(pa.int64())),
            }
        )


def _blocks(texts: DataFrame) -> DataFrame:
    """Group texts into blocks by `family`, salting large families to limit the block size."""
    weighted = texts.withColumn(
        "weight",
        F.greatest(F.size("text.shared"), F.lit(BLOCK_SHINGLES // BLOCK_TEXTS)),
    )
    salted = with_group_totals(
        weighted, ["family"], F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("salts")
    )
    block = F.expr("xxhash64(family, pmod(xxhash64(text.original), salts)) AS block")
    return salted.groupBy("family", block).agg(F.collect_list("text").alias("texts"))


def _build_signature_index(blocks: DataFrame) -> DataFrame:
    signature = "explode(array_distinct(flatten(texts.signatures))) AS signature"
    return blocks.withColumn("size", F.size("texts")).selectExpr(
        "family", "block", "size", signature
    )


def _find_candidate_pairs(
    index: DataFrame, probes: DataFrame | None = None
) -> DataFrame:
    """Find block pairs that share a signature by joining `index` to itself, or to `probes` if given."""
    others = (index if probes is None else probes).selectExpr(
        "block AS other", "signature"
    )
    pairs = lookup_join(
        index.select("block", "signature"), others, ["signature"], "inner"
    ).filter("block <> other")
    return pairs.selectExpr(
        "least(block, other) AS block", "greatest(block, other) AS other"
    )


def _join_block_pairs(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return `texts` and `others` for each block pair, plus a self-pair with null `others` per multi-text block."""
    blocks = blocks.select("block", "texts")
    # Pairs are tiny but expensive to process. An explicit partition count stops Spark coalescing them into one task.
    pairs = pairs.distinct().repartition(
        int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), "other"
    )
    joined = pairs.join(blocks, "block").join(blocks.toDF("other", "others"), "other")
    return joined.unionByName(
        blocks.filter("size(texts) > 1"), allowMissingColumns=True
    ).select("texts", "others")


def _find_components_with_skew(
    blocks: DataFrame, find_links: Callable[..., DataFrame], folder: str
) -> DataFrame:
    """Find connected components, skipping comparisons within large clusters that are already connected.

    Blocks with a hot signature are first compared only with its largest block, which connects most near-duplicates.
    Their texts are then regrouped by component, and only blocks from different components are compared.
    """
    index = _build_signature_index(blocks)
    hot_keys = index.groupBy("signature").agg(
        F.count("*").alias("blocks"), F.max("size").alias("size")
    )
    hot_keys = materialize(
        hot_keys.filter(F.col("blocks") > CROWD_BLOCKS).drop("blocks"), "crowds", folder
    )
    if hot_keys.isEmpty():
        return connected_components(
            find_links(blocks, _find_candidate_pairs(index), "links").drop("links")
        )
    hubs = (
        index.join(hot_keys, ["signature", "size"])
        .groupBy("signature")
        .agg(F.min("block").alias("block"))
    )
    pairs = _find_candidate_pairs(
        lookup_join(index, hot_keys.select("signature"), ["signature"], "anti")
    ).union(_find_candidate_pairs(index, hubs))
    roots = connected_components(find_links(blocks, pairs, "links").drop("links"))

    texts = blocks.selectExpr("family", "explode(texts) AS text").selectExpr(
        "*", "text.original AS node"
    )
    signatures = texts.selectExpr("node", "explode(text.signatures) AS signature")
    hot_nodes = (
        lookup_join(signatures, hot_keys.select("signature"), ["signature"], "semi")
        .select("node")
        .distinct()
    )
    components = with_group_totals(
        hot_nodes.join(roots, "node"), ["root"], F.count("*").alias("texts")
    )
    # Components too small to fill a block stay grouped by family. Odd keys identify components.
    family = f"if(texts >= {BLOCK_TEXTS}, xxhash64(root) | 1, family & -2) AS family"
    regrouped = (
        texts.join(hot_nodes, "node")
        .join(components, "node", "left")
        .selectExpr("text", family)
    )
    blocks = materialize(_blocks(regrouped), "regrouped", folder)

    index = lookup_join(
        _build_signature_index(blocks),
        hot_keys.select("signature"),
        ["signature"],
        "semi",
    )
    sizes = index.filter("family & 1 = 1").groupBy("signature", "family").count()
    largest = sizes.groupBy("signature").agg(
        F.max_by("family", F.struct("count", "family")).alias("family")
    )
    probes = lookup_join(index, largest, ["signature", "family"], "anti")
    return connected_components(
        find_links(blocks, _find_candidate_pairs(index, probes), "more_links")
        .drop("links")
        .union(roots)
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    values = [side.flatten().to_numpy() for side in (left, right)]
    distinct, codes = np.unique(np.concatenate(values), return_inverse=True)
    codes = np.split(codes, [len(values[0])])
    in_both = np.logical_and(
        *(np.bincount(side, minlength=len(distinct)) for side in codes)
    )
    code_to_column = np.where(in_both, np.cumsum(in_both) - 1, -1)
    rows = [offsets_to_row_indices(side.offsets.to_numpy()) for side in (left, right)]

    overlaps, n_columns = np.zeros((len(left), len(right)), np.int64), in_both.sum()
    chunk_size = _MATRIX_CELLS // max(overlaps.shape)
    for start in range(0, n_columns, chunk_size):
        matrices = [
            np.zeros((n_rows, min(chunk_size, n_columns - start)), np.float32)
            for n_rows in overlaps.shape
        ]
        for matrix, row, code in zip(matrices, rows, codes):
            column = code_to_column[code] - start
            in_chunk = (column >= 0) & (column < chunk_size)
            matrix[row[in_chunk], column[in_chunk]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[tuple]:
    """Yield the verified links of each block pair with candidates: both sides' ids and copy counts, and similarity."""
    for batch in batches:
        for texts, others in zip(batch["texts"], batch["others"]):
            left, right = texts.values, (
                others.values if others.is_valid else texts.values
            )
            is_candidate = (
                _intersection_sizes(left.field("signatures"), right.field("signatures"))
                > 0
            )
            is_candidate = is_candidate if others.is_valid else np.triu(is_candidate, 1)
            if not is_candidate.any():
                continue
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            left, right = left.filter(rows), right.filter(columns)
            intersection = _intersection_sizes(
                left.field("shared"), right.field("shared")
            )
            union = (
                np.add.outer(
                    *(side.field("n_shingles").to_numpy() for side in (left, right))
                )
                - intersection
            )
            matches = np.nonzero(
                is_candidate[np.ix_(rows, columns)]
                & (100 * intersection >= percent * union)
            )
            ids, copies = (
                [
                    side.field(name).to_numpy()[indices]
                    for side, indices in zip((left, right), matches)
                ]
                for name in ("original", "copies")
            )
            yield ids, copies, intersection[matches] / union[matches]


def _summarize_links(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate each block pair's links into one row per linked text, with its local root and link count."""

    def summarize(ids: list[np.ndarray], copies: list[np.ndarray]) -> pa.RecordBatch:
        nodes, roots = find_local_roots(*ids)
        link_counts = np.bincount(
            np.searchsorted(nodes, np.concatenate(ids)), np.concatenate(copies[::-1])
        )
        return pa.record_batch(
            {"original": nodes, "root": roots, "links": link_counts.astype(np.int64)}
        )

    return coalesce_batches(
        summarize(ids, copies)
        for ids, copies, _ in _verify_candidates(batches, percent)
    )


def _emit_link_rows(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    return coalesce_batches(
        pa.record_batch(
            {
                "doc_id": np.minimum(*ids),
                "other_id": np.maximum(*ids),
                "similarity": similarity,
            }
        )
        for ids, _, similarity in _verify_candidates(batches, percent)
    )
