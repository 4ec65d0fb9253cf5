"""Reading CSV members of ZIP archives on the executors.

Archives are listed by Spark's ``binaryFile`` source, so each archive is
one row and archives are spread over tasks; a task opens its archives in
memory, parses the named member with Python's ``csv`` module (which keeps
quoted commas, doubled quotes and line breaks) and yields bounded Arrow
batches.  Nothing is unpacked to disk and nothing passes through the
driver.  An archive must fit in an executor's memory (binaryFile reads a
whole file, up to 2 GiB).
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmart.functions.text import empty_to_null

BATCH_ROWS = 10_000


def _member_rows(content: bytes, member: str, width: int) -> Iterator[list[str | None]]:
    csv.field_size_limit(sys.maxsize)  # texts may be longer than the module's default
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if member not in archive.namelist():
            return
        with archive.open(member) as raw:
            text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
            reader = csv.reader(text)
            next(reader, None)
            for record in reader:
                if not record:
                    continue
                padded = (record + [None] * width)[:width]
                yield padded


def read_zipped_csv(
    spark: SparkSession, paths: str, member: str, schema: StructType
) -> DataFrame:
    """Rows of the headed CSV member ``member`` of every archive matching
    ``paths``, bound by position to ``schema`` (all strings); empty fields
    become null.  Archives lacking the member contribute nothing."""
    names = schema.fieldNames()
    width = len(names)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                buffer: list[list[str | None]] = []
                for row in _member_rows(bytes(content), member, width):
                    buffer.append(row)
                    if len(buffer) >= BATCH_ROWS:
                        yield pd.DataFrame(buffer, columns=names)
                        buffer = []
                if buffer:
                    yield pd.DataFrame(buffer, columns=names)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(paths)
        .select("content")
    )
    parsed = archives.mapInPandas(parse, schema)
    return parsed.select(*[empty_to_null(F.col(c)).alias(c) for c in names])
