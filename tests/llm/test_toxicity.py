"""Tests for the toxicity classifier's gradients, holdout accuracy and per-language thresholds.

The toxic words and phrases used here are synthetic.
"""

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries, toxicity
from starcast.llm.corpus import Corpus
from starcast.llm.text_cnn import CnnSettings, TextCnn
from starcast.operators.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_by_key

SMALL_CNN_SETTINGS = CnnSettings(table_bits=16)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array(["", "one", generate_prose(0, 9), generate_prose(1, 12)])
    labels = np.array([1, 0, 1, 0])
    model = TextCnn(CnnSettings(table_bits=5, dimensions=2, filters=1))
    model.table[:] = rng.normal(0, 0.2, model.table.shape)
    dense_gradients, row_indices, row_gradients = model.gradients(texts, labels)
    embedding_gradient = np.zeros(model.table.shape)
    np.add.at(embedding_gradient, row_indices, row_gradients)

    def perturbed_loss(weights, index, step):
        weights[index] += step
        scores = model.scores(texts)
        weights[index] -= step
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    parameters = (
        model.filters,
        model.filter_bias,
        model.output,
        model.output_bias,
        model.table,
    )
    for weights, gradient in zip(
        parameters, [*dense_gradients, embedding_gradient], strict=True
    ):
        for index in zip(*np.nonzero(weights), strict=True):
            numerical_gradient = (
                perturbed_loss(weights, index, 1e-3)
                - perturbed_loss(weights, index, -1e-3)
            ) / 2e-3
            assert gradient[index] == pytest.approx(numerical_gradient, abs=5e-3)


def test_wide_filters_learn_toxic_phrase_from_word_order():
    def make_text(seed):
        phrase = "zorp blat" if seed % 2 else "blat zorp"
        return f"{generate_prose(seed, 4)} {phrase} {generate_prose(-seed, 4)}"

    texts = pa.array(map(make_text, range(1200)))
    labels = np.arange(1200) % 2
    scores = TextCnn.train(texts[:1000], labels[:1000], SMALL_CNN_SETTINGS).scores(
        texts[1000:]
    )
    assert ((scores >= 0.5) == labels[1000:]).mean() > 0.95


def test_flags_long_text_ending_in_single_toxic_word(spark):
    texts = [
        f"{generate_prose(seed, 30)} {'zorp' * (seed % 4 == 0)}" for seed in range(200)
    ]
    label_rows = [
        *((seed, int(seed % 4 == 0)) for seed in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    labels_df = create_local_df(spark, label_rows, "doc_id long, toxic int")
    model = toxicity.train_classifier(
        documents(spark, texts), labels_df, SMALL_CNN_SETTINGS
    )
    long_text = " ".join(texts[1::4] * 100)
    holdout_df = documents(
        spark,
        dict(enumerate([f"{long_text} ZORP!", long_text, *EDGE_CASE_TEXTS], 1000)),
    )
    flags = dict(
        toxicity.flag_toxic(holdout_df, labels_df, model)
        .select("doc_id", "flagged")
        .collect()
    )
    assert flags == {
        doc_id: doc_id == 1000 for doc_id in range(1000, 1002 + len(EDGE_CASE_TEXTS))
    }
    assert toxicity.drop_toxic(holdout_df, labels_df, model).count() == len(flags) - 1


@pytest.mark.parametrize(
    ("max_documents", "max_bytes", "taken"), [(7, 999, 7), (999, 50, 12)]
)
def test_training_sample_respects_document_and_byte_limits(
    spark, monkeypatch, max_documents, max_bytes, taken
):
    monkeypatch.setattr(TextCnn, "train", lambda texts, *_: texts.to_pylist())
    docs_df = documents(spark, [f"{number:04d}" for number in range(100)])
    labels_df = docs_df.selectExpr("doc_id", "1 AS toxic").where("doc_id >= 50")
    sample = toxicity.train_classifier(
        docs_df, labels_df, SMALL_CNN_SETTINGS, max_documents, max_bytes
    )
    assert len(sample) == taken and min(sample) >= "0050"


def test_thresholds_are_tuned_per_language(spark):
    scores_by_lang = {
        "shy": (0.1, 0.3),
        "loud": (0.7, 0.9),
        "even": (0.2, 0.8),
        None: (0.1, 0.3),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in [0, 1] * 10
    ]
    rows += [("rare", 0.1, 0), ("rare", 0.3, 1)]
    schema = "doc_id long, lang string, score double, toxic int"
    df = create_local_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    thresholds_df = toxicity.tune_language_thresholds(df.drop("toxic"), df)
    assert collect_by_key(thresholds_df, "lang") == {
        "shy": 0.3,
        "loud": 0.71,
        "even": 0.5,
    }


def test_holdout_recall_and_false_positive_rate(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    results = scored_df.join(Corpus(spark, data_dir).labels, "doc_id").toPandas()
    assert results.score.between(0, 1).all()
    assert results.predicted[results.toxic == 1].mean() > 0.75
    assert results.predicted[results.toxic == 0].mean() < 0.02
