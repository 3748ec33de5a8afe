"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The model uses only the document text and is trained on a bounded sample of the labelled
documents. Scoring and threshold calibration run without sampling.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    xxhash64,
)

from starcast.llm.corpus import (
    drop_null_ids,
    prepare_texts,
    sanitized_text,
    exclude_documents,
)
from starcast.llm.steps import materialize_and_clean_shuffles
from starcast.llm.tasks import map_texts
from starcast.llm.text_cnn import CnnSettings, TextCnn
from starcast.operators.joins import join_dimensions
from starcast.operators.tables import create_local_df

# Training sample limits. Both apply; texts that do not fit are skipped, never truncated.
MAX_TRAINING_DOCUMENTS = 12_000
MAX_TRAINING_BYTES = 32 * 1024 * 1024

DEFAULT_SETTINGS = CnnSettings()
DEFAULT_THRESHOLD = 0.5
# Minimum examples per class (toxic and non-toxic) required to tune a language's threshold.
MIN_EXAMPLES = 10

_THRESHOLD_STEPS = 100


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: CnnSettings = DEFAULT_SETTINGS,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> TextCnn:
    """Train the classifier on a sample of the documents in ``labels_df`` (``doc_id``, ``toxic``).

    Sampling uses a hash of the id, so it is independent of partitioning. Null labels are ignored.
    Labels and identical texts are deduplicated, and count as toxic if any duplicate is toxic. If
    there are no toxic examples, all scores are near zero.
    """
    texts_df = drop_null_ids(docs_df).select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    sizes_df = texts_df.groupBy("doc_id").agg(F.sum(octet_length("text")).alias("size"))
    candidates_df = sizes_df.join(_known(labels_df), "doc_id").orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    sampled_labels, remaining_bytes = [], max_bytes
    for doc_id, size, toxic in candidates_df.take(max_documents):
        if size <= remaining_bytes:
            sampled_labels.append((doc_id, toxic))
            remaining_bytes -= size
    sampled_labels_df = broadcast(
        create_local_df(docs_df.sparkSession, sampled_labels, "doc_id long, toxic int")
    )
    deduped_df = (
        texts_df.join(sampled_labels_df, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = deduped_df.toArrow().sort_by("text")
    return TextCnn.train(
        sample["text"].combine_chunks(), np.asarray(sample["toxic"]), settings
    )


def score_documents(docs_df: DataFrame, model: TextCnn) -> DataFrame:
    """Return each document's ``doc_id``, ``lang`` and ``score`` (toxicity probability).

    Null or empty texts are scored from the model's biases alone. Duplicate rows are preserved.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    lang = col("lang") if "lang" in docs_df.columns else lit(None)
    return map_texts(
        prepare_texts(docs_df, lang.cast("string").alias("lang")),
        lambda batch: (
            batch["doc_id"],
            batch["lang"],
            broadcast_model.value.scores(batch["text"]),
        ),
        "doc_id long, lang string, score double",
    )


def tune_language_thresholds(scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the F1-optimal ``threshold`` (in steps of 0.01) for each ``lang`` with enough labels.

    Ties are broken by distance to ``DEFAULT_THRESHOLD``, then by choosing the lower threshold.
    """
    labelled_df = scores_df.where(col("lang").isNotNull()).join(
        _known(labels_df), "doc_id"
    )
    score_bucket = floor(col("score") * _THRESHOLD_STEPS).alias("reached")
    histogram_df = labelled_df.groupBy("lang", score_bucket, "toxic").count()
    steps = explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    is_flagged = (col("reached") >= col("step")).cast("int")
    counts_df = (
        histogram_df.withColumn("step", steps)
        .groupBy("lang", "step")
        .agg(
            F.sum("count").alias("all"),
            F.sum(col("count") * col("toxic")).alias("positive"),
            F.sum(col("count") * is_flagged).alias("flagged"),
            F.sum(col("count") * col("toxic") * is_flagged).alias("caught"),
        )
        .where(least("positive", col("all") - col("positive")) >= MIN_EXAMPLES)
    )
    f1 = 2 * col("caught") / (col("positive") + col("flagged"))
    distance = F.abs(col("step") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(f1.desc(), distance, "step")
    )
    best_df = counts_df.withColumn("place", rank).where(col("place") == 1)
    return best_df.select("lang", (col("step") / _THRESHOLD_STEPS).alias("threshold"))


def flag_toxic(
    docs_df: DataFrame, labels_df: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return document scores with the applicable ``threshold`` and a boolean ``flagged`` column.

    If no model is given, one is trained on ``labels_df``. Thresholds are always tuned on
    ``labels_df``. Null or rare languages fall back to ``DEFAULT_THRESHOLD``.
    """
    scores_df = materialize_and_clean_shuffles(
        score_documents(docs_df, model or train_classifier(docs_df, labels_df))
    )
    thresholds_df = materialize_and_clean_shuffles(
        tune_language_thresholds(scores_df, labels_df)
    )
    joined_df = join_dimensions(scores_df, {"lang": thresholds_df}, row_id=["doc_id"])
    joined_df = joined_df.fillna({"threshold": DEFAULT_THRESHOLD})
    return joined_df.withColumn("flagged", col("score") >= col("threshold"))


def drop_toxic(
    docs_df: DataFrame, labels_df: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Filter out documents flagged by :func:`flag_toxic`, preserving all columns."""
    return exclude_documents(
        docs_df, flag_toxic(docs_df, labels_df, model).where("flagged")
    )


def _known(labels_df: DataFrame) -> DataFrame:
    any_toxic = F.max((col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    return labels_df.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(any_toxic)
