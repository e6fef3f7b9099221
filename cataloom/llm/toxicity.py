"""Score texts for toxicity with a convolutional classifier and per-language calibrated thresholds.

The network is trained on a bounded sample of the labelled texts. Thresholds are calibrated on all of them,
using a histogram aggregated in Spark. Language is detected from the text, so scores depend only on the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloom.llm.convnet import (
    SLOTS_PER_WORD,
    ConvNet,
    sigmoid,
    train_convnet,
    word_slots,
)
from cataloom.llm.corpus import sanitize_text
from cataloom.llm.language import (
    LanguageModel,
    infer_languages,
    detect_language,
    train_language_model,
)
from cataloom.llm.words import (
    NOT_PUNCTUATION,
    map_text_slices,
    pack,
    split_words,
    unpack,
)

# Bin width and absolute clipping limit of the logit histogram.
LOGIT_STEP = 0.05
LOGIT_LIMIT = 20

_SAMPLE_BUCKETS = 1 << 16
_RESULT_SCHEMA = "score double, lang string, logit double"


class ToxicityModel(NamedTuple):
    """A trained classifier. `thresholds` maps each language to its minimum toxic logit, defaulting to zero."""

    net: ConvNet
    languages: LanguageModel
    thresholds: dict[str, float]


def train_toxicity_model(
    labelled: DataFrame,
    sample_texts: int = 50_000,
    sample_bytes: int = 16 << 20,
    steps: int = 800,
) -> ToxicityModel:
    """Train a model on rows of `text`, `lang` and `toxic` (0 or 1). Unlabelled rows are dropped.

    The network trains for `steps` batches on a deduplicated random sample of whole texts, capped by both
    `sample_texts` and `sample_bytes`. For threshold calibration, each sampled text is scored without the
    contribution of its own label. With a single class or no labels, every text is scored at the base rate.
    """
    examples = labelled.where("toxic IS NOT NULL").select(
        sanitize_text().alias("text"), "lang", F.expr("int(boolean(toxic)) AS toxic")
    )
    language_model = train_language_model(examples)
    in_sample = _build_sample_filter(examples, sample_texts, sample_bytes)
    packed_slots = map_text_slices("text", _packed_slots, "binary")
    detected_lang = detect_language("text", language_model)["lang"]
    sample = (
        examples.where(in_sample)
        .select(packed_slots.alias("words"), "toxic", detected_lang.alias("lang"))
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    slots, offsets = unpack(sample["words"].combine_chunks(), np.int32)
    net, logits = train_convnet(
        slots.reshape(-1, SLOTS_PER_WORD),
        offsets // SLOTS_PER_WORD,
        sample["toxic"].to_numpy(),
        steps,
    )

    model = ToxicityModel(net, language_model, {})
    if len(sample["toxic"].unique()) < 2:
        return model
    train_scores = examples.sparkSession.createDataFrame(
        sample.drop_columns("words").append_column("logit", pa.array(logits))
    )
    holdout_scores = examples.where(~in_sample).select(
        "toxic", toxicity_of("text", model).alias("found")
    )
    return model._replace(
        thresholds=_calibrate_language_thresholds(
            holdout_scores.select("toxic", "found.lang", "found.logit").unionByName(
                train_scores
            )
        )
    )


def toxicity_of(text: str | Column, model: ToxicityModel) -> Column:
    """Return a struct column with the toxicity `score` (0 to 1), detected `lang` and raw `logit`.

    The score is 0.5 at the language's threshold. Texts are never truncated. Null is treated as empty,
    and an empty text is scored like any other text with no informative words.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        logits = model.net.logits(*_embedding_slots(texts))
        languages = infer_languages(texts, model.languages).field("lang")
        scores = sigmoid(
            logits - [model.thresholds.get(lang, 0.0) for lang in languages.to_pylist()]
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), languages, pa.array(logits)], ["score", "lang", "logit"]
        )

    return map_text_slices(
        text, score_batch, _RESULT_SCHEMA, model.languages.slice_bytes()
    )


def calibrate_threshold(
    logits: np.ndarray, texts: np.ndarray, toxic_counts: np.ndarray
) -> float:
    """Return the logit shift that minimizes log loss. An L2 penalty shrinks it towards zero when labels are few."""
    shifts = np.arange(-LOGIT_LIMIT, LOGIT_LIMIT, LOGIT_STEP)
    shifted_logits = logits - shifts[:, None]
    loss = (
        np.logaddexp(0, shifted_logits) @ texts
        - shifted_logits @ toxic_counts
        + shifts**2 / 2
    )
    return float(shifts[loss.argmin()])


def _calibrate_language_thresholds(scored: DataFrame) -> dict[str, float]:
    """Calibrate a threshold for each `lang` from a histogram of `logit` values and `toxic` labels."""
    logit_bin = F.expr(
        f"round(least(greatest(logit, -{LOGIT_LIMIT}), {LOGIT_LIMIT}) / {LOGIT_STEP}) AS level"
    )
    histogram = scored.groupBy("lang", logit_bin).agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic")
    )
    return {
        lang: calibrate_threshold(
            bins.level.to_numpy() * LOGIT_STEP,
            bins.texts.to_numpy(),
            bins.toxic.to_numpy(),
        )
        for lang, bins in histogram.toArrow()
        .to_pandas()
        .sort_values("level")
        .groupby("lang")
    }


def _build_sample_filter(examples: DataFrame, max_texts: int, max_bytes: int) -> Column:
    """Build a sampling predicate by hashing texts into buckets and greedily selecting buckets within both limits."""
    bucket_col = F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_BUCKETS))
    bucket_stats = (
        examples.groupBy(bucket_col.alias("lot"))
        .agg(F.count("*"), F.sum(F.octet_length("text")))
        .toArrow()
        .sort_by("lot")
    )
    bucket_mask = bytearray(_SAMPLE_BUCKETS)
    for bucket, num_texts, num_bytes in zip(*bucket_stats.to_pydict().values()):
        if num_texts <= max_texts and num_bytes <= max_bytes:
            bucket_mask[bucket], max_texts, max_bytes = (
                1,
                max_texts - num_texts,
                max_bytes - num_bytes,
            )
    return F.substr(F.lit(bytes(bucket_mask)), bucket_col + 1, F.lit(1)) == F.lit(b"\1")


def _embedding_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding slots of all words, ignoring case and punctuation, and the per-text offsets."""
    words = split_words(texts, NOT_PUNCTUATION)
    stripped_words = (
        word if word.isalnum() else "".join(filter(str.isalnum, word)) or word
        for word in words.vocabulary
    )
    return (
        word_slots([word.casefold() for word in stripped_words]).take(
            words.codes, axis=0
        ),
        words.offsets,
    )


def _packed_slots(texts: pa.Array) -> pa.Array:
    slots, offsets = _embedding_slots(texts)
    return pack(slots.ravel(), offsets * SLOTS_PER_WORD)
