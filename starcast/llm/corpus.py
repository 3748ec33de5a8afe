"""Corpus tables and the document helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from starcast.storage import files
from starcast.storage.sizing import spread

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"


@dataclass(frozen=True)
class Corpus:
    """A folder with one ``<table>.parquet`` per table. Only the tables in use need to exist."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Training documents, with at least the columns of ``DOCUMENTS_SCHEMA``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents, matching ``LABELS_SCHEMA``."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from training, matching ``BENCHMARK_SCHEMA``."""
        return self._read("benchmark")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(files.join_path(self.folder, f"{table}.parquet"))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(col("doc_id").isNotNull())


def prepare_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and any extra columns, partitioned for heavy work."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return spread(
        drop_null_ids(docs).select(
            doc_id, sanitized_text().alias("text"), *extra_columns
        ),
        "doc_id",
    )


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected_df``, keeping all columns."""
    rejected_id_col = unique_column_name(docs, "rejected_id")
    rejected_ids = rejected_df.select(col("doc_id").alias(rejected_id_col))
    return drop_null_ids(docs).join(
        rejected_ids, col("doc_id") == col(rejected_id_col), "left_anti"
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Check whether any ``doc_id`` is duplicated. Only that column is read."""
    id_counts = drop_null_ids(docs).groupBy("doc_id").count()
    return not id_counts.where(col("count") > 1).isEmpty()


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text for each ``doc_id``, breaking ties by row hash.

    Each task keeps only its top row per id before the shuffle, so a hot id does not cause skew.
    """
    row_number_col = unique_column_name(docs, "place")
    row_hash = xxhash64(struct("*").cast("string"))
    window = Window.partitionBy("doc_id").orderBy(
        octet_length(sanitized_text()).desc(), row_hash
    )
    ranked_df = drop_null_ids(docs).withColumn(
        row_number_col, row_number().over(window)
    )
    return ranked_df.where(col(row_number_col) == 1).drop(row_number_col)


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, apply_edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply edits to document texts, updating ``n_chars`` if that column exists.

    ``edits`` has two columns: a unique ``doc_id`` and a value that ``apply_edit`` applies to the
    document's text. Documents without an edit are unchanged.
    """
    edited_id_col = unique_column_name(docs, "edited_id")
    edit_col = unique_column_name(docs, "edit")
    join_condition = col("doc_id") == col(edited_id_col)
    is_unedited = col(edited_id_col).isNull()
    df = drop_null_ids(docs).join(
        edits.toDF(edited_id_col, edit_col), join_condition, "left"
    )
    text = when(is_unedited, col("text")).otherwise(
        apply_edit(sanitized_text(), col(edit_col))
    )
    df = df.withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
        df = df.withColumn(
            "n_chars", when(is_unedited, col("n_chars")).otherwise(length)
        )
    return df.drop(edited_id_col, edit_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
