"""Tests for text quality signals, the label model and quality filtering."""

import numpy as np
import pytest

from starcast.llm import queries
from starcast.llm.corpus import Corpus
from starcast.llm.duckdb_sql import QUALITY_SIGNALS
from starcast.llm.label_model import AGAINST, LabelModel
from starcast.llm.quality import RULES, QualityScorer, text_signals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    rows_by_id,
    run_sql,
)
from tests.support import assert_same_rows, collect_by_key, get_physical_plan

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def test_edge_case_signals_match_duckdb(spark):
    half_repeated = " ".join(
        [
            generate_prose(1, 15),
            generate_prose(2, 15),
            generate_prose(1, 15),
            generate_prose(3, 15),
        ]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a\nb\tc",
        "x\n \nx\n \nx\r\ny",
        "<#*$%&|> ^",
    ]
    texts += [
        generate_prose(0, 49),
        generate_prose(0, 50),
        half_repeated,
        generate_prose(4, 5000) * 2,
    ]
    docs = documents(spark, texts)
    verdicts = QualityScorer.hold(docs).verdicts()
    assert_same_rows(
        verdicts.select(BASE_COLUMNS).collect(), run_sql(QUALITY_SIGNALS, docs)
    )
    assert verdicts.where("base_failed AND kept").isEmpty()


def test_signals_count_lines_letters_words_and_sentences(spark):
    signals = text_signals(
        documents(spark, ['Élan, he said.\n\n"Don\'t!" x2 is OK? $5'])
    ).first()
    assert (signals.n_lines, signals.n_letters, signals.n_capitals) == (2, 19, 4)
    assert (signals.n_plain_words, signals.n_short_words, signals.n_sentence_ends) == (
        6,
        2,
        3,
    )


def test_label_model_learns_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.random(50_000) < 0.7
    predicted_good = (rng.random((len(true_labels), 5)) < accuracies) == true_labels[
        :, None
    ]
    votes = np.where(predicted_good, 1, -1) * (rng.random(predicted_good.shape) < 0.6)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_keeps_clean_documents_despite_single_negative_vote(spark):
    texts = [
        generate_prose(0, 200).replace(".", ""),
        *(generate_prose(seed, 60 + seed) for seed in range(1, 200)),
    ]
    scorer = QualityScorer.hold(documents(spark, texts))
    verdicts = rows_by_id(scorer.verdicts())
    assert AGAINST in verdicts[0].votes
    assert all(row.kept for row in verdicts.values())
    assert list(collect_by_key(scorer.rule_report(), "rule")) == [
        rule.name for rule in RULES
    ]


def test_rejects_all_documents_in_low_quality_corpus(spark):
    texts = [
        generate_prose(seed, 99).replace(" ", "$$$ " if seed % 2 else " | 1")
        for seed in range(100)
    ]
    assert (
        QualityScorer.hold(documents(spark, texts)).verdicts().where("kept").isEmpty()
    )


def test_verdicts_agree_with_held_out_labels(spark, medium_dir):
    labels = Corpus(spark, medium_dir).labels.selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    verdicts = queries.quality_verdicts(spark, medium_dir).where("NOT base_failed")
    results = verdicts.join(labels, "doc_id").toPandas()
    assert results.kept[results.good].mean() > 0.99
    assert results.kept[~results.good].mean() < 0.05


def test_signals_split_text_once_without_python_udfs_or_shuffles(spark, small_dir):
    plan = get_physical_plan(text_signals(Corpus(spark, small_dir).documents))
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1
