import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cataloom.llm import convnet, toxicity
from cataloom.llm.toxicity import calibrate_threshold, toxicity_of, train_toxicity_model
from tests.llm.corpora import make_documents, random_words

# Synthetic insults for each test language.
INSULTS = {
    "aa": ["zorp", "glib", "fnark"],
    "bb": ["würg", "quax"],
    "cc": ["жмых", "щуп"],
}


def make_samples(seed, count):
    """Yield random document rows with the toxicity label stored in `source`."""
    rng = random.Random(seed)
    for doc_id in range(count):
        lang = rng.choice(list(INSULTS))
        toxic = rng.random() < 0.2
        words = random_words(rng, rng.randint(3, 150), lang)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS[lang]))
        yield doc_id, " ".join(words), lang, str(int(toxic))


def make_labelled_documents(spark, rows):
    return make_documents(spark, rows).withColumn("toxic", F.col("source").cast("int"))


def predict_scores(spark, model, texts):
    scores_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", toxicity_of("text", model)["score"]
    )
    return [score for _, score in sorted(scores_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, None, "0"),
        (1, "", "aa", "0"),
        (2, "ka", None, "0"),
        (3, "zorp", "aa", None),
    ]
    return train_toxicity_model(
        make_labelled_documents(
            spark, [*make_samples(1, 900), *edge_cases, *edge_cases]
        ),
        sample_texts=700,
        steps=300,
    )


def test_classifies_held_out_texts(spark, model):
    _, texts, _, labels = zip(*make_samples(2, 500))
    is_correct = [
        (score >= 0.5) == (label == "1")
        for score, label in zip(predict_scores(spark, model, texts), labels)
    ]
    assert np.mean(is_correct) >= 0.98
    assert set(model.thresholds) >= set(INSULTS)


def test_scores_full_text_and_treats_empty_text_as_non_toxic(spark, model):
    long_text = "ka ta mi no " * 40_000
    null_score, empty_score, uppercase_score, clean_score, toxic_suffix_score = (
        predict_scores(
            spark,
            model,
            [None, "", "«ZORP», ka,GLIB!", long_text, long_text + "zorp glib"],
        )
    )
    assert 0 <= null_score == empty_score < 0.5 < uppercase_score <= 1
    assert clean_score < 0.5 and toxic_suffix_score > 20 * clean_score


@pytest.mark.parametrize(
    ("rows", "toxic"),
    [([], False), ([(1, "ka", "aa", "0")], False), ([(1, "ka", "aa", "1")] * 3, True)],
)
def test_single_class_model_predicts_base_rate(spark, rows, toxic):
    model = train_toxicity_model(make_labelled_documents(spark, rows))
    text_score, null_score = predict_scores(spark, model, ["ka", None])
    assert text_score == null_score and (text_score >= 0.5) == toxic
    assert predict_scores(spark, model, []) == []


def test_sample_respects_row_and_byte_limits_with_many_duplicates(spark):
    documents_df = make_labelled_documents(
        spark, [*make_samples(1, 400), *[(0, "ka ta", "aa", "0")] * 400]
    )
    sample_df = documents_df.filter(
        toxicity._build_sample_filter(documents_df, 100, 30_000)
    )
    row_count, total_bytes = sample_df.selectExpr(
        "count(*)", "sum(octet_length(text))"
    ).first()
    assert 20 < row_count <= 100 and total_bytes <= 30_000


def test_calibration_raises_threshold_for_language_with_inflated_scores():
    logits = np.arange(-6.0, 12)
    text_counts = np.full(18, 1000)
    assert calibrate_threshold(
        logits, text_counts, text_counts * convnet.sigmoid(logits - 3)
    ) == pytest.approx(3, abs=0.1)
    assert abs(calibrate_threshold(np.array([1.0]), np.array([1]), np.array([0]))) < 1


def test_learns_stem_from_few_examples_without_flagging_benign_words_from_long_texts():
    rng = random.Random(4)

    def make_text(length, insult_count, lang):
        return " ".join(
            random_words(rng, length, lang)
            + [f"quaxo{suffix}" for suffix in random_words(rng, insult_count, "bb")]
        )

    clean = [make_text(60, 0, lang) for lang in ["aa"] * 150 + ["cc"] * 30]
    toxic = [make_text(60, 4, "aa") for _ in range(5)] + [
        make_text(5000, 40, "cc") for _ in range(6)
    ]
    labels = np.repeat([0, 1], [len(clean), len(toxic)])
    net, _ = convnet.train_convnet(
        *toxicity._embedding_slots(pa.array(clean + toxic)), labels, steps=300
    )
    held_out = [
        make_text(60, insult_count, lang)
        for insult_count, lang in ((4, "aa"), (0, "aa"), (0, "cc"))
        for _ in range(20)
    ]
    assert (
        net.logits(*toxicity._embedding_slots(pa.array(held_out))) > 0
    ).tolist() == [True] * 20 + [False] * 40


def test_training_text_is_scored_without_label_leakage():
    _, texts, _, labels = zip(*make_samples(3, 300))
    seen_text, unseen_text = (
        " ".join(stem + suffix for suffix in "abcdefgh") for stem in ("plugh", "xyzzy")
    )
    slots, offsets = toxicity._embedding_slots(pa.array([*texts, seen_text]))
    net, logits = convnet.train_convnet(
        slots, offsets, np.array([*labels, 1], int), steps=200
    )
    seen_logit, unseen_logit = net.logits(
        *toxicity._embedding_slots(pa.array([seen_text, unseen_text]))
    )
    assert logits[-1] == pytest.approx(unseen_logit, abs=0.05) != seen_logit


def test_backpropagation_matches_finite_differences():
    slots = convnet.word_slots(random_words(random.Random(0), 40))
    offsets = np.array([0, 1, 1, 15, 40])
    labels = np.array([1, 0, 0, 1])
    net, _ = convnet.train_convnet(slots, offsets, labels, steps=0)
    net.embeddings[:] = np.random.default_rng(0).normal(size=net.embeddings.shape)
    dense_gradients, word_indices, word_gradients = convnet.backpropagate(
        net, net.embeddings[slots], offsets, labels
    )
    embedding_gradient = np.zeros_like(net.embeddings)
    np.add.at(
        embedding_gradient[:, convnet.LEARNED],
        slots[word_indices],
        word_gradients[:, :, convnet.LEARNED],
    )

    def compute_loss(name, delta):
        logits = net._replace(**{name: getattr(net, name) + delta}).logits(
            slots, offsets
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in zip(net._fields, [embedding_gradient, *dense_gradients]):
        delta = 1e-3 * gradient / np.linalg.norm(gradient)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2e-3 == pytest.approx(np.linalg.norm(gradient), rel=0.02)
