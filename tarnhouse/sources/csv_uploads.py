"""Loaders for CSV files with a header, the ten Raw columns and JSON escaped by doubling quotes.

Both loaders take numbered lines (`file_id`, `line_no`, `line_text`); see `text_files.read_lines`.
A seed file is accepted or rejected as a whole, whereas uploads are rejected record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.contract import PARTITION_COLUMNS, RAW_COLUMNS, RAW_TYPES
from tarnhouse.functions.columns import any_null, any_of, evaluate_once
from tarnhouse.functions.numeric import parse_number
from tarnhouse.functions.temporal import parse_date, parse_utc_time
from tarnhouse.jobs import job
from tarnhouse.lakehouse import QUARANTINE, RAW_SOURCES, Lakehouse
from tarnhouse.sources.adapter import WHOLE_INPUT, write_batch
from tarnhouse.sources.inputs import load
from tarnhouse.storage.shared import materialize, work_scope

ADAPTER = "csv_uploads"
VERDICTS = ("accepted", "malformed", "bad_type", "missing_required")
# Partition and provenance columns are required in an upload, even if a record has no measurement.
TECHNICAL_COLUMNS = (*PARTITION_COLUMNS, "loaded_at", "record_hash", "raw_payload")

_DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_PARSERS = {"date": parse_date, "timestamp_ntz": parse_utc_time, "double": parse_number}
# Spark's CSV parser tolerates unclosed quotes, so the line structure is validated separately.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD}){{{len(RAW_COLUMNS) - 1}}}\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed Raw columns and a `verdict` (null for headers and empty lines)."""
    text = F.col("line_text")
    string_schema = ", ".join(f"{name} string" for name in RAW_COLUMNS)
    with_fields = lines.withColumn(
        "fields", evaluate_once(F.from_csv(text, string_schema, _DOUBLED_QUOTES))
    )

    string_cols = {
        name: F.nullif(F.col("fields")[name], F.lit("")) for name in RAW_COLUMNS
    }
    parsed_cols = {
        name: _PARSERS[dtype](string_cols[name])
        for name, dtype in RAW_TYPES.items()
        if dtype in _PARSERS
    }
    verdict = (
        F.when((F.col("line_no") == 1) | (text == ""), None)
        .when(~text.rlike(_WELL_FORMED), "malformed")
        .when(
            any_of(
                string_cols[name].isNotNull() & F.col(name).isNull()
                for name in parsed_cols
            ),
            "bad_type",
        )
        .when(any_null(TECHNICAL_COLUMNS), "missing_required")
        .otherwise("accepted")
    )
    return with_fields.withColumns(string_cols | parsed_cols).select(
        "file_id", "line_no", "line_text", *RAW_COLUMNS, verdict.alias("verdict")
    )


def load_seed(lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the seed table with the files that fully match the contract, and return it.

    Rejected files are listed in `quarantine.refused_seed_files` with their first invalid line.
    """
    verdict = F.col("verdict")
    with work_scope(lake.spark):
        validated = materialize(validate_lines(lines))
        file_errors = (
            validated.filter(verdict.isin("malformed", "bad_type"))
            .groupBy("file_id")
            .agg(
                F.count("*").alias("offending_lines"),
                F.min(F.struct("line_no", "verdict", "line_text")).alias("first"),
            )
            .select("file_id", "offending_lines", "first.*")
        )
        rejected_files = lake.publish(QUARANTINE, "refused_seed_files", file_errors)
        records = validated.filter(verdict.isNotNull()).join(
            rejected_files, "file_id", "anti"
        )
        return lake.publish(
            RAW_SOURCES, "raw_source_events", records.select(*RAW_COLUMNS)
        )


def ingest_csv(lake: Lakehouse, lines: DataFrame, batch: str) -> DataFrame:
    """Write valid records to Raw, quarantine the rest, and return the stored counts per file."""
    verdict = F.col("verdict")
    with work_scope(lake.spark):
        validated = materialize(validate_lines(lines))
        return write_batch(
            lake,
            ADAPTER,
            batch,
            records=validated.filter(verdict == "accepted"),
            rejected=validated.filter(verdict != "accepted").drop(*RAW_COLUMNS),
            counts=validated.groupBy("file_id").agg(
                F.count(verdict).alias("records_count"),
                *(
                    F.count_if(verdict == name).alias(f"{name}_count")
                    for name in VERDICTS
                ),
            ),
        )


@job
def csv_seed_load(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load CSV seed files into a typed table, rejecting any file with an unparseable record."""
    return load_seed(
        lake or Lakehouse.scratch(spark), load(spark, data_dir, "csv_lines")
    )


@job
def csv_adapter_ingest(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest uploaded CSV records into Raw, quarantine invalid ones and count both per file."""
    lines = load(spark, data_dir, "csv_lines")
    return ingest_csv(lake or Lakehouse.scratch(spark), lines, WHOLE_INPUT)
