"""Open and closed postings per country, kept current while page checks arrive.

A posting is in the state of its latest check day.  Each posting's last state
is kept in the stream's state store; when a batch changes it, the posting's
countries gain and lose one.  Every batch writes these changes to its own
folder, and the counts are their sum.  Batches that Spark runs again after a
stop replace their folder, so that nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from jobmart.operators.joins import materialize
from jobmart.plans.common import posting_countries
from jobmart.plans.openings import valid_checks
from jobmart.schemas import RAW_CHECKS
from jobmart.streaming.jobs import FILES_PER_BATCH, start
from jobmart.streaming.keyed_log import batch_writer


def _change_of_state(
    key: tuple[str], checks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Take a posting's new checks into its state; yield what they change.

    The state is one number: twice the latest check day, plus one if the page
    was open on it, so that the greatest number is the posting's state.
    """
    before = state.get[0] if state.exists else None
    after = max(int(part["moment"].max()) for part in checks)
    if before is not None and before >= after:
        return
    state.update((after,))
    is_open, was_open = after % 2, None if before is None else before % 2
    if is_open != was_open:
        left_open, left_closed = int(was_open == 1), int(was_open == 0)
        yield pd.DataFrame({"job_link": [key[0]], "opened": [is_open - left_open], "closed": [1 - is_open - left_closed]})


def start_open_postings(
    spark: SparkSession,
    source: str,
    postings: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Count open and closed postings per country from the page checks arriving
    in ``source``.  Checks of links that ``postings`` lacks count nowhere."""
    countries, _ = materialize(posting_countries(postings), "posting-countries")
    checks = spark.readStream.schema(RAW_CHECKS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    is_open = (F.col("state") == "open").cast("int")
    changes = (
        valid_checks(checks)
        .select("job_link", (2 * F.unix_date("day").cast("long") + is_open).alias("moment"))
        .groupBy("job_link")
        .applyInPandasWithState(
            _change_of_state,
            "job_link string, opened long, closed long",
            "moment long",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    write = batch_writer(out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        per_country = batch.join(countries, "job_link").groupBy("country")
        write(per_country.agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")), batch_id)

    return start(changes, sink, checkpoint, "update", available_now)


def open_postings_table(spark: SparkSession, out: str) -> DataFrame:
    """Open and closed postings of every country with a checked posting."""
    return (
        spark.read.parquet(out)
        .groupBy("country")
        .agg(F.sum("opened").alias("open_postings"), F.sum("closed").alias("closed_postings"))
    )
