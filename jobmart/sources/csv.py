"""Readers for raw CSV deliveries.

Columns are bound by position to fixed layouts (the header line is skipped,
its names ignored), every field is read as text and then typed with the
same expressions staging uses, so a CSV delivery and a landed Parquet one
parse identically.  Quoted fields may hold commas, doubled quotes and line
breaks; ``multiLine`` keeps such records whole, at the price of reading
each file in one task, so large deliveries should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmart.functions.parsing import parse_bool_word, parse_date10
from jobmart.functions.text import empty_to_null
from jobmart.schemas import (
    FLAG_COLUMNS,
    RAW_POSTINGS_TEXT,
    RAW_SKILLS_TEXT,
    RAW_SUMMARIES_TEXT,
)

# Options for reading headed, quoted CSV text: quotes escaped by doubling,
# records allowed to span lines, edge blanks kept.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
}


def read_text_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True, **options: str
) -> DataFrame:
    """Read headed CSV under ``schema`` (all strings), columns by position;
    empty fields become null, every other value is kept as written."""
    opts = {**CSV_READ_OPTIONS, "multiLine": str(multi_line).lower(), **options}
    df = spark.read.options(**opts).schema(schema).csv(path)
    return df.select(*[empty_to_null(c).alias(c) for c in schema.fieldNames()])


def scan_postings_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Postings CSV with dates (first ten characters, real dates only) and
    flags (the words true/false, any case) parsed; other columns as text."""
    raw = read_text_csv(spark, path, RAW_POSTINGS_TEXT, multi_line)
    typed = []
    for name in RAW_POSTINGS_TEXT.fieldNames():
        if name in ("last_processed_time", "first_seen"):
            typed.append(parse_date10(name).alias(name))
        elif name in FLAG_COLUMNS:
            typed.append(parse_bool_word(name).alias(name))
        else:
            typed.append(F.col(name))
    return raw.select(*typed)


def scan_skills_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Skills CSV: (job_link, job_skills), the skills text kept as one field."""
    return read_text_csv(spark, path, RAW_SKILLS_TEXT, multi_line)


def scan_summaries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Summaries CSV whose quoted texts span lines and hold doubled quotes."""
    return read_text_csv(spark, path, RAW_SUMMARIES_TEXT, multi_line=True)


def scan_selected_files(
    spark: SparkSession, folder: str, schema: StructType, exclude: str, extension: str = ".csv"
) -> DataFrame:
    """Every file directly in ``folder`` whose name ends in ``extension``
    (case-sensitive), except the one named ``exclude``.

    The glob matches one folder level only, so subfolders are never read;
    the exclusion is a filter on the scan's file-name metadata.
    """
    opts = {**CSV_READ_OPTIONS}
    df = (
        spark.read.options(**opts)
        .schema(schema)
        .csv(f"{folder.rstrip('/')}/*{extension}")
        .filter(F.col("_metadata.file_name") != exclude)
    )
    return df.select(*[empty_to_null(c).alias(c) for c in schema.fieldNames()])
