"""I-Match fingerprints, with built-in functions only.

After Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection" (2002), and Kolcz
et al., "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon Randomization" (2004).
The lexicon is the terms of middling inverse document frequency, so neither stop words nor typos change
a fingerprint. A text's distinct lexicon terms are sorted and hashed, once whole and once for each random
subset of the lexicon. An edit spoils only the subsets that hold a changed term, and the sparser a subset
is, the more editing it survives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import let
from cataloom.llm.corpus import deduplicate_by_doc_id, select_id_and_text, materialize
from cataloom.operators.groups import broadcast_if_small
from cataloom.session import scratch_folder

# Natural logarithms: from terms in a tenth of all documents to terms in one of ten thousand.
IDF_BAND = (math.log(10), math.log(10_000))

# A crowd of copies makes all its words frequent. A text with this share of frequent terms is taken to be in one.
CROWDED_SHARE = 0.75

# The lexicon is thinned at random to one term in each of these numbers, and then dealt into subsets.
SUBSAMPLING_FACTORS = (1, 4, 16)
SUBSETS_PER_FACTOR = 16

# Text compresses by about a third and 8-byte hashes hardly do, so words below this size are cheaper to shuffle as text.
SHORT_WORD_BYTES = 12

_TERMS = r"array_distinct(array_remove(split(lower(text), r'[^\p{L}\p{M}\p{N}]+'), ''))"


def build_lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """The hashed `term` of every word in at least two documents whose inverse document frequency is in `band`.

    Terms are runs of letters and digits in lower case, counted over all `identified` documents. The
    band's rare end bounds the lexicon's size, however many documents there are. At the frequent end,
    crowds of copies and near copies count as one document, so that they can't turn their own words into
    stop words, whatever share of the rows they hold.
    """
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    terms = docs.selectExpr("doc_id", f"explode({_TERMS}) AS word").selectExpr(
        "doc_id", "xxhash64(word) AS term"
    )
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    frequent_end, rare_end = band
    with scratch_folder(docs.sparkSession, "terms") as folder:
        counts = materialize(
            terms.groupBy("term").count().filter("count > 1").filter(idf <= rare_end),
            "counts",
            folder,
        )
        surplus = _count_cluster_surplus(terms, counts.filter(idf < frequent_end))
        counts = counts.join(surplus, "term", "left").selectExpr(
            "term", "count - coalesce(surplus, 0) AS count"
        )
        return materialize(counts.filter(idf >= frequent_end).select("term"), "lexicon")


def compute_fingerprints(
    docs: DataFrame, lexicon: DataFrame, seed: int = 0, ids_are_unique: bool = False
) -> DataFrame:
    """Per document: `doc_id`, `text_sha256`, `n_terms` in the lexicon, and `fingerprint`.

    A fingerprint is hashes joined by `-`. The first is that of the whole lexicon, by which copies can
    be grouped. The others are those of the subsets, empty where the text has no term of the subset.
    A text without any lexicon term is hashed by all its terms, and one without any term as it is.

    Texts of any length are read whole, and null is empty. Null and repeated ids are settled by
    `identified`, unless the caller knows that `ids_are_unique`. Other columns are ignored.
    """
    docs = (
        select_id_and_text(docs)
        if ids_are_unique
        else deduplicate_by_doc_id(select_id_and_text(docs))
    )
    shared = broadcast_if_small(lexicon)
    # A broadcast join keeps the partitioning, so documents that are dealt out first need no shuffle to be regrouped.
    hashes = _hash_terms(docs, deal_out=shared is not lexicon).select(
        "doc_id", "text_sha256", F.posexplode_outer("hashes").alias("place", "hash")
    )
    # The text's digest rides along with the first word, so that each text is read only once.
    words = hashes.selectExpr(
        "doc_id", "hash", "if(place > 0, NULL, text_sha256) AS digest"
    )
    known = words.join(shared, F.col("hash") == F.col("term"), "left")
    known = known.selectExpr(
        "doc_id", "term", "digest", "if(term IS NULL, hash, NULL) AS other"
    )
    gathered = known.groupBy("doc_id").agg(
        F.collect_list("digest")[0].alias("text_sha256"),
        F.size(F.collect_list("term")).alias("n_terms"),
        F.expr(
            "sort_array(if(size(collect_list(term)) > 0, collect_list(term), collect_list(other))) AS terms"
        ),
    )
    whole = "if(size(terms) = 0, left(text_sha256, 16), lpad(hex(xxhash64(terms)), 16, '0'))"
    subsets = ", ".join(
        _subset_hashes(thinning, seed) for thinning in SUBSAMPLING_FACTORS
    )
    return gathered.selectExpr(
        "doc_id",
        "text_sha256",
        "n_terms",
        f"lower(concat_ws('-', {whole}, {subsets})) AS fingerprint",
    )


def fingerprint_similarity(fingerprint: str | Column, other: str | Column) -> Column:
    """The share of equal hashes, from 0 to 1, among the subsets in which either text has a term."""
    pairs = F.zip_with(
        F.split(fingerprint, "-"),
        F.split(other, "-"),
        lambda own, its: F.when(F.concat(own, its) != "", own == its),
    )
    return F.size(F.filter(pairs, lambda same: same)) / F.size(F.array_compact(pairs))


def _hash_terms(docs: DataFrame, deal_out: bool) -> DataFrame:
    """Per document its `text_sha256` and the `hashes` of its terms; with `deal_out`, partitioned by `doc_id`."""
    texts = docs.selectExpr(
        "doc_id", "sha2(text, 256) AS text_sha256", f"{_TERMS} AS words"
    )
    hashes = F.expr("transform(words, word -> xxhash64(word))")
    if not deal_out:
        return texts.withColumn("hashes", hashes)
    line = F.array_join("words", " ")
    is_short = F.octet_length(line) / SHORT_WORD_BYTES < F.size("words")
    return (
        texts.withColumns(
            {"line": F.when(is_short, line), "hashes": F.when(~is_short, hashes)}
        )
        .drop("words")
        .repartition("doc_id")
        .withColumn("words", F.split("line", " "))
        .withColumn("hashes", F.coalesce("hashes", hashes))
    )


def _count_cluster_surplus(terms: DataFrame, frequent: DataFrame) -> DataFrame:
    """Per `frequent` term, its `surplus`: all but one of the documents in crowds that hold it."""
    frequent = broadcast_if_small(frequent.selectExpr("term AS frequent"))
    marked = terms.join(frequent, F.col("term") == F.col("frequent"), "left")
    texts = marked.groupBy("doc_id").agg(
        F.count("*").alias("n_terms"), F.collect_list("frequent").alias("frequent")
    )
    crowded = texts.filter(F.size("frequent") >= CROWDED_SHARE * F.col("n_terms"))
    return (
        crowded.selectExpr("explode(frequent) AS term")
        .groupBy("term")
        .agg(F.expr("count(*) - 1 AS surplus"))
    )


def _subset_hashes(thinning: int, seed: int) -> str:
    """SQL for a hash of the sorted `terms` in each subset of one thinning."""

    def lot(term: str) -> str:
        return f"pmod(xxhash64({term}, {thinning}, {seed}), {thinning * SUBSETS_PER_FACTOR})"

    drawn = f"filter(terms, term -> {lot('term')} < {SUBSETS_PER_FACTOR})"
    subset = "filter(drawn, (term, place) -> lots[place] = number)"
    digest = let(
        "subset", subset, "if(size(subset) = 0, '', right(hex(xxhash64(subset)), 8))"
    )
    digests = f"transform(sequence(0L, {SUBSETS_PER_FACTOR - 1}), number -> {digest})"
    return let(
        "drawn", drawn, let("lots", f"transform(drawn, term -> {lot('term')})", digests)
    )
