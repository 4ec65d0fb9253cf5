"""Token counts of the documents in flat token files.

A token file is a bare run of fixed-width ids in which an end-of-document id
closes each document; there is no index.  Files are read in blocks, each by
a task of its own, and a vectorised search finds the end ids of a block.
Documents that cross block borders are stitched with a prefix scan over the
blocks' summaries: how many documents end in a block, and where the tokens
behind the last of them begin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.llm.storage import stored

BLOCK_BYTES = 16 << 20


def _file_blocks(spark: SparkSession, folder: str, pattern: str, block_bytes: int) -> DataFrame:
    """(file, start, size) of every block, from the files' lengths alone."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select(F.col("path").alias("file"), "length")
        .filter("length > 0")
    )
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
    blocks = files.select("file", "length", starts.alias("start"))
    size = F.least(F.lit(block_bytes), F.col("length") - F.col("start"))
    return blocks.select("file", "start", size.cast("long").alias("size"))


def document_token_counts(
    spark: SparkSession,
    folder: str,
    end_id: int,
    dtype: str = "<u2",
    pattern: str = "*.tokens",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(file, document, start, n_tokens) of every document in the token files.

    ``document`` counts from 0 in each file, ``start`` is the position of its
    first token, and the end id is not counted.  Two end ids in a row enclose
    an empty document.  Tokens after a file's last end id are a document that
    was not closed; it is counted too.  Empty files hold no documents.  A
    file whose length is no multiple of the id's width is an error.
    """
    width = np.dtype(dtype).itemsize
    if block_bytes % width:
        raise ValueError("block_bytes must be a multiple of the id's width")

    def find_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start, size in zip(batch["file"], batch["start"], batch["size"]):
                if size % width:
                    raise ValueError(f"{file} is cut off within a token")
                store, path = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", file))
                with store.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(int(size), int(start)), dtype)
                first = start // width
                ends = np.flatnonzero(ids == end_id) + first
                # the last row stands for the tokens behind the block's last end
                begins = np.concatenate([[first], ends + 1])
                stops = np.concatenate([ends, [first + len(ids)]])
                yield pd.DataFrame(
                    {
                        "file": file,
                        "block": start,
                        "part": np.arange(len(begins)),
                        "start": begins,
                        "n_tokens": stops - begins,
                        "closed": np.arange(len(begins)) < len(ends),
                    }
                )

    blocks = _file_blocks(spark, folder, pattern, block_bytes)
    dealt = blocks.repartition(F.col("file"), F.col("start"))
    parts = stored(
        dealt.mapInPandas(
            find_ends, "file string, block long, part long, start long, n_tokens long, closed boolean"
        ),
        "token-parts",
    )

    # one row for each block: its documents' ends and its open tail
    summaries = parts.groupBy("file", "block").agg(
        F.count_if("closed").alias("ends"),
        F.max(F.when(~F.col("closed"), F.col("start"))).alias("tail_start"),
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # an open document began behind the last end before this block
    carried = summaries.select(
        "file",
        "block",
        F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("ends_before"),
        F.coalesce(F.max(F.when(F.col("ends") > 0, F.col("tail_start"))).over(before), F.lit(0)).alias("open_since"),
        (F.max("block").over(Window.partitionBy("file")) == F.col("block")).alias("is_last"),
    )
    joined = parts.join(carried, ["file", "block"])
    start = F.when(F.col("part") == 0, F.col("open_since")).otherwise(F.col("start"))
    stop = F.col("start") + F.col("n_tokens")
    whole = joined.filter(F.col("closed") | (F.col("is_last") & (stop > start)))
    return whole.select(
        "file",
        (F.col("ends_before") + F.col("part")).alias("document"),
        start.alias("start"),
        (stop - start).alias("n_tokens"),
    )
