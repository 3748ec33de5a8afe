"""Parse raw delivery lines into typed tables, a quarantine table and a validation report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from starcast.operators.tables import union_by_name
from starcast.sources import csv_lines, json_lines, status
from starcast.sources.json_lines import JsonFormat
from starcast.storage import files
from starcast.storage.workspace import cached, overwrite_table

QUARANTINE_TABLE = "quarantine"

_FILE_KEY_COLUMNS = ("delivery_id", "file_name")
_PROFILE_FILES = (json_lines.USERS.file_name, json_lines.BUSINESSES.file_name)
_KEYLESS_FILES = (json_lines.TIPS.file_name, json_lines.PHOTOS.file_name)


@dataclass(frozen=True)
class IngestResult:
    """Ingestion output tables: accepted records by source file name, and quarantined lines."""

    accepted: dict[str, DataFrame]
    quarantine: DataFrame

    def outcomes(self) -> DataFrame:
        """Return every non-skipped line with its ``status`` and, if accepted, its parsed values."""
        accepted = (
            records.withColumns({"file_name": lit(file_name), "status": lit(status.OK)})
            for file_name, records in self.accepted.items()
        )
        return union_by_name(
            [self.quarantine.select("line_no", "file_name", "status"), *accepted]
        )


def ingest_json(
    lines: DataFrame, formats: Sequence[JsonFormat], output_dir: str
) -> IngestResult:
    """Write one typed table per format to ``output_dir`` and quarantine invalid lines."""
    columns_by_file = {fmt.file_name: fmt.columns for fmt in formats}
    return _write_tables(
        json_lines.check_json_lines(lines, formats), columns_by_file, output_dir
    )


def ingest_ratings(lines: DataFrame, output_dir: str) -> IngestResult:
    """Write training ratings and holdout pairs to ``output_dir`` and quarantine invalid lines."""
    columns_by_file = dict.fromkeys(
        [csv_lines.TRAINING_FILE, csv_lines.HOLDOUT_FILE], csv_lines.COLUMNS
    )
    return _write_tables(
        csv_lines.check_delivered_ratings(lines), columns_by_file, output_dir
    )


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """Report line counts by status, duplicate keys and a pass flag for each delivered file.

    A file passes if it has no rejected lines and, for profile files, no duplicate keys.
    """
    file_name = col("file_name")
    formats = [fmt.essentials() for fmt in json_lines.ALL_FORMATS]
    validated = union_by_name(
        df.select(*_FILE_KEY_COLUMNS, "status", "user_id", "business_id")
        for df in (
            json_lines.check_json_lines(lines, formats),
            csv_lines.check_delivered_ratings(lines),
        )
    )
    rating_files = (csv_lines.TRAINING_FILE, csv_lines.HOLDOUT_FILE)
    business_keyed_files = (
        json_lines.BUSINESSES.file_name,
        json_lines.CHECKINS.file_name,
    )
    record_key = [
        when(file_name.isin(json_lines.USERS.file_name, *rating_files), col("user_id")),
        when(file_name.isin(*business_keyed_files, *rating_files), col("business_id")),
    ]
    status_codes = (status.SKIPPED, status.OK, *status.REJECTED)
    status_counts = {
        f"{code}_lines": zeroifnull(F.sum(when(col("status") == code, col("count"))))
        for code in status_codes
    }
    duplicate_count = status_counts["ok_lines"] - count_if(col("status") == status.OK)
    none_rejected = col("skipped_lines") + col("ok_lines") == col("total_lines")
    has_duplicate_profiles = file_name.isin(*_PROFILE_FILES) & (
        col("repeated_keys") > 0
    )
    return (
        validated.groupBy(*_FILE_KEY_COLUMNS, "status", *record_key)
        .count()
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            F.sum("count").alias("total_lines"),
            *(count.alias(column) for column, count in status_counts.items()),
            when(~file_name.isin(*_KEYLESS_FILES), duplicate_count).alias(
                "repeated_keys"
            ),
        )
        .withColumn("passed", none_rejected & ~has_duplicate_profiles)
    )


def _write_tables(
    validated: DataFrame, columns_by_file: Mapping[str, Sequence[str]], output_dir: str
) -> IngestResult:
    """Write the accepted and quarantine tables, caching the input so it is parsed only once.

    Accepted tables are named after their source file: ``tip.json`` is written to ``tip``.
    """
    is_rejected = col("status").isin(*status.REJECTED)
    pruned = validated.withColumn("line_text", when(is_rejected, col("line_text")))
    with cached(pruned) as lines:
        rejected = lines.where(is_rejected).select(
            "line_no", *_FILE_KEY_COLUMNS, "status", "line_text"
        )
        quarantine = overwrite_table(
            rejected, files.join_path(output_dir, QUARANTINE_TABLE)
        )
        valid_records = lines.where(col("status") == status.OK)
        accepted = {
            file_name: overwrite_table(
                valid_records.where(col("file_name") == file_name).select(
                    "line_no", *columns
                ),
                files.join_path(output_dir, file_name.partition(".")[0]),
            )
            for file_name, columns in columns_by_file.items()
        }
    return IngestResult(accepted, quarantine)
