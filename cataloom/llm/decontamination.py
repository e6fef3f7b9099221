"""Find benchmark passages in training documents by winnowing, with built-in functions only.

After Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003). Of the
k-grams in each sliding window, the one with the smallest hash is kept. A window that a document shares
with an item keeps the same k-gram on both sides, so a join on a quarter of the k-grams misses none.
Each hit is then extended to the left and right on the words themselves, which makes the result exact.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import let
from cataloom.llm.corpus import (
    deduplicate_by_doc_id,
    select_id_and_text,
    materialize,
    sanitize_text,
)
from cataloom.operators.groups import broadcast_if_small, lookup_join
from cataloom.session import scratch_folder

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# One pass puts A-Z in lower case and turns every separator into a space, which splits without a regex.
_WORDS = f"""array_remove(split(translate(text,
    string(X'{(string.ascii_uppercase.encode() + _SEPARATORS).hex()}'),
    '{string.ascii_lowercase + " " * len(_SEPARATORS)}'), ' '), '')"""
_WORD_COUNT = f"size(array_remove(split(text, r'[{''.join(f'\\x{byte:02x}' for byte in _SEPARATORS)}]+'), ''))"


def find_benchmark_spans(
    docs: DataFrame, items: DataFrame, width: int = 13
) -> DataFrame:
    """Where documents quote `items`: `doc_id`, `item_id`, and the words from `start` up to `end`, from 0.

    Words are runs of ASCII letters and digits and of anything beyond ASCII, with A-Z in lower case.
    A window is `width` consecutive words of an item, or all the words of a shorter item. Together, the
    spans of an item cover exactly the occurrences of its windows; they may overlap.

    Texts of any length are read whole, and a null one has no words. Repeated items count once, and
    null and repeated document ids are settled by `identified`. Other columns are ignored.
    """
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    items = items.select("item_id", sanitize_text().alias("text")).selectExpr(
        "item_id", f"{_WORDS} AS words"
    )
    with scratch_folder(docs.sparkSession, "decontamination") as folder:
        items = materialize(
            items.withColumn("needed", F.least(F.size("words"), F.lit(width))),
            "items",
            folder,
        )
        items = items.filter("needed > 0")
        # Short items need a finer winnowing. Their lengths are rounded down, so that few passes serve all.
        items = items.withColumn(
            "span",
            F.expr(
                f"if(needed = {width}, needed, shiftleft(1, length(bin(needed)) - 1))"
            ),
        )
        spans = sorted(
            row.span for row in items.select("span").distinct().collect()
        ) or [width]

        own_marks = " ".join(
            f"WHEN {span} THEN {_winnowing_sql([span])}" for span in spans
        )
        marked_items = items.withColumn("marks", F.expr(f"CASE span {own_marks} END"))
        seeds = materialize(
            _explode_with_context(marked_items, "words", width, "item_id", "needed")
            .drop("at")
            .distinct(),
            "seeds",
            folder,
        )

        marks = docs.selectExpr(
            "doc_id", f"inline({let('words', _WORDS, _winnowing_sql(spans))})"
        )
        hits = marks.join(
            broadcast_if_small(seeds.select("fingerprint").distinct()),
            "fingerprint",
            "semi",
        )
        hits = hits.groupBy("doc_id").agg(
            F.collect_list(F.struct("at", "k", "fingerprint")).alias("marks")
        )
        marked_docs = docs.join(materialize(hits, "hits", folder), "doc_id")
        return materialize(
            _extend_seed_hits(
                _explode_with_context(marked_docs, _WORDS, width, "doc_id"), seeds
            ),
            "benchmark_spans",
        )


def contamination(
    docs: DataFrame, items: DataFrame, width: int = 13, percent: int = 5
) -> DataFrame:
    """Per document: `doc_id`, `n_words`, `n_hit`, the sorted `item_ids` that it quotes, and `contaminated`.

    A word is hit if it lies in one of the `benchmark_spans`, and a document is contaminated if at least
    one word and `percent` of its words are hit. An item without an id hits words but isn't listed.
    Without items every document is clean, and no documents give no rows.
    """
    # In order of their start, each span adds the words beyond the furthest end so far.
    covered = """aggregate(sort_array(collect_set(struct(start, end))), struct(0L AS words, 0 AS reach),
        (seen, span) -> struct(
            seen.words + greatest(0, span.end - greatest(span.start, seen.reach)) AS words,
            greatest(seen.reach, span.end) AS reach)
    ).words AS n_hit"""
    spans = find_benchmark_spans(docs, items, width)
    quoted = spans.groupBy("doc_id").agg(
        F.expr(covered), F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return (
        deduplicate_by_doc_id(select_id_and_text(docs))
        .selectExpr("doc_id", f"bigint({_WORD_COUNT}) AS n_words")
        .join(quoted, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
        )
    )


def _winnowing_sql(spans: list[int]) -> str:
    """SQL for the marks of `words`, such that any shared run of one of the `spans` has a mark in common."""

    def marks(span: int) -> str:
        k = span // 2 + 1
        gram = f"xxhash64({', '.join(f'hashes[at + {step}]' for step in range(k))})"
        # The place fills the low half of a rank, so the smallest rank names the leftmost smallest hash.
        ranks = f"transform(sequence(0, size(hashes) - {k}), at -> shiftleft({gram}, 32) | at)"
        window = ", ".join(f"ranks[first + {step}]" for step in range(span - k + 1))
        smallest = f"least({window})" if span > k else window
        kept = f"array_distinct(transform(sequence(0, size(hashes) - {span}), first -> int({smallest} & 4294967295)))"
        named = f"transform({kept}, at -> named_struct('at', at, 'k', {k}, 'fingerprint', {gram}))"
        return f"if(size(hashes) < {span}, array(), {let('ranks', ranks, named)})"

    return let(
        "hashes",
        "transform(words, word -> xxhash64(word))",
        f"concat({', '.join(map(marks, spans))})",
    )


def _explode_with_context(
    marked: DataFrame, words: str, width: int, *kept: str
) -> DataFrame:
    """A row per mark, with the words that a window through it can reach: `behind`, nearest first, and `ahead`."""
    reach = f"least(mark.at, {width} - mark.k)"
    contexts = f"""transform(marks, mark -> struct(
        mark.fingerprint AS fingerprint,
        mark.at AS at,
        reverse(slice(all_words, mark.at - {reach} + 1, {reach})) AS behind,
        slice(all_words, mark.at + 1, {width}) AS ahead))"""
    return marked.selectExpr(*kept, f"inline({let('all_words', words, contexts)})")


def _extend_seed_hits(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Grow each hit while document and item agree, and keep those that reach a whole window."""

    def agreeing(side: str) -> str:
        same = f"zip_with({side}, item_{side}, (own, other) -> coalesce(own = other, false))"
        return f"int(array_position(array_append({same}, false), false)) - 1"

    seeds = seeds.withColumnsRenamed({"behind": "item_behind", "ahead": "item_ahead"})
    grown = lookup_join(hits, seeds, ["fingerprint"], "inner").selectExpr(
        "doc_id",
        "item_id",
        f"at - ({agreeing('behind')}) AS start",
        f"at + {agreeing('ahead')} AS end",
        "needed",
    )
    return grown.filter("end - start >= needed").drop("needed").distinct()
