"""Days on which a search's daily number of new postings moved to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.parsing import parse_date10
from jobmart.functions.text import non_blank
from jobmart.plans.common import has_link

SEARCH = ("country", "search_position")

# Cost of one more stretch, as a multiple of the logarithm of the series' days.
STRETCH_COST = 3.0


def level_stretches(days: np.ndarray, counts: np.ndarray, stretch_cost: float = STRETCH_COST) -> list[tuple[int, int, int]]:
    """Divide a series of daily counts into (first day, last day, total) stretches
    of steady level.

    ``days`` are the ascending days with a count above 0; other days count 0.
    The division has the least sum of each stretch's Poisson deviance and
    ``stretch_cost * ln(days in the series)``.  Within a run of days without
    postings the deviance is concave in the place of a cut, so the best cuts lie
    beside days with postings and long gaps cost nothing.  Starts that can't lead
    to a best division any more are given up on the way, which keeps the search
    near linear in a series that shifts now and then.
    """
    cuts = np.unique(np.concatenate([days, days + 1]))
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(days, cuts)]
    penalty = stretch_cost * np.log(cuts[-1] - cuts[0])
    best, start = np.zeros(len(cuts)), np.zeros(len(cuts), dtype=int)
    starts = np.array([0])
    for end in range(1, len(cuts)):
        total, length = before[end] - before[starts], cuts[end] - cuts[starts]
        cost = best[starts] + 2 * total * np.log(length / np.maximum(total, 1))
        chosen = cost.argmin()
        best[end], start[end] = cost[chosen] + penalty, starts[chosen]
        starts = np.append(starts[cost <= best[end]], end)
    stretches, end = [], len(cuts) - 1
    while end > 0:
        first = start[end]
        stretches.append((int(cuts[first]), int(cuts[end]) - 1, int(before[end] - before[first])))
        end = first
    return stretches[::-1]


def _search_stretches(search: tuple[str, str], daily: pd.DataFrame) -> pd.DataFrame:
    daily = daily.sort_values("day")
    found = level_stretches(daily["day"].to_numpy("int64"), daily["postings"].to_numpy("int64"))
    rows = [(*search, number, *stretch) for number, stretch in enumerate(found, start=1)]
    return pd.DataFrame(rows, columns=[*SEARCH, "stretch", "first_day", "last_day", "postings"])


def posting_volume_shifts(postings: DataFrame) -> DataFrame:
    """Stretches of steady daily numbers of new postings, per country and position searched.

    Postings are counted per search and day first, so a search reaches its task
    as one row for each day, however many postings it found.
    """
    daily = (
        postings.filter(has_link())
        .select(
            "job_link",
            non_blank("search_country").alias("country"),
            non_blank("search_position").alias("search_position"),
            F.unix_date(parse_date10("first_seen")).alias("day"),
        )
        .dropna()
        .distinct()
        .groupBy(*SEARCH, "day")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    stretches = daily.groupBy(*SEARCH).applyInPandas(
        _search_stretches,
        "country string, search_position string, stretch int, first_day int, last_day int, postings bigint",
    )
    return stretches.select(
        *SEARCH,
        "stretch",
        F.date_from_unix_date("first_day").alias("first_day"),
        F.date_from_unix_date("last_day").alias("last_day"),
        "postings",
        (F.col("postings") / (F.col("last_day") - F.col("first_day") + 1)).alias("daily_mean"),
    )
