"""Shifts in daily counts against a plain search over all divisions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from jobmart.plans.volume_shifts import level_stretches, posting_volume_shifts


def price(total, length):
    return 2 * total * math.log(length / total) if total else 0.0


def least_price(series):
    """The least sum over all divisions of a series, every day tried as a cut."""
    best = [0.0]
    for end in range(1, len(series) + 1):
        best.append(min(best[s] + price(sum(series[s:end]), end - s) for s in range(end)) + 3 * math.log(len(series)))
    return best[-1]


@pytest.mark.parametrize("seed", range(30))
def test_division_is_the_cheapest(seed):
    random = np.random.default_rng(seed)
    levels = random.choice([0, 0.1, 1, 6, 30], size=random.integers(1, 5))
    series = np.concatenate([[1], *[random.poisson(level, random.integers(1, 40)) for level in levels], [1]])
    days = np.flatnonzero(series)
    found = level_stretches(days + 100, series[days])
    assert [s[0] for s in found] == [100, *[s[1] + 1 for s in found[:-1]]] and found[-1][1] == 99 + len(series)
    assert all(total == series[first - 100 : last - 99].sum() for first, last, total in found)
    paid = sum(price(total, last - first + 1) + 3 * math.log(len(series)) for first, last, total in found)
    assert paid == pytest.approx(least_price(series.tolist()), abs=1e-6)


def test_planted_shift_is_found_and_steady_searches_stay_quiet(spark):
    start = dt.date(2024, 1, 1)
    per_day = {"steady": [3] * 60, "dropped": [8] * 30 + [1] * 30, "once": [5], "gap": [1] + [0] * 700_000 + [1]}
    rows = [
        (f"{name}-{day}-{n}", " Chile ", name, f"{start + dt.timedelta(day)} later")
        for name, counts in per_day.items()
        for day, count in enumerate(counts)
        for n in range(count)
    ]
    rows += rows[:100] + [("x", "Chile", "steady", "2024-02-31"), ("", "Chile", "steady", "2020-01-01"), ("y", " ", "steady", "2020-01-01")]
    postings = spark.createDataFrame(rows, "job_link string, search_country string, search_position string, first_seen string")
    found = {(r.search_position, r.stretch): tuple(r)[3:] for r in posting_volume_shifts(postings).collect()}
    day = lambda n: start + dt.timedelta(n)
    assert found.pop(("steady", 1)) == (day(0), day(59), 180, 3.0)
    assert found.pop(("once", 1)) == (day(0), day(0), 5, 5.0)
    assert found.pop(("dropped", 1)) == (day(0), day(29), 240, 8.0)
    assert found.pop(("dropped", 2)) == (day(30), day(59), 30, 1.0)
    assert {name for name, _ in found} == {"gap"}
    assert posting_volume_shifts(postings.limit(0)).collect() == []
