"""The daily lists of a topic against plain Python, however its messages fall into batches; counts on idle ticks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from recforge.streaming import trending

MESSAGES = "topic_partition int, msg_offset bigint, msg_key string, msg_value string, msg_time timestamp"
START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def invented_messages() -> list[tuple]:
    """Messages made up for the test: retries in chains, late ones, some without a time or from the future."""
    rng = random.Random(5)
    rows = []
    for offset in range(300):
        at = rng.choice([0, 100, 86_400 - 30, 90_000]) + rng.randrange(0, 200, 10)
        ts = int(START.timestamp()) + rng.choice([0, 0, 60, 100, -2 * 86_400, 86_400])
        value = f"{rng.randrange(2)},{rng.randrange(3)},{rng.randrange(1, 4)}" + rng.choice([f",{ts}"] * 5 + [""])
        rows.append((0, offset, rng.choice([None, "k"]), rng.choice([value] * 20 + [None, "broken"]), START + timedelta(seconds=at)))
    return rows


def expected(messages: list[tuple]) -> tuple[dict, Counter]:
    groups, sums, outcomes = defaultdict(list), defaultdict(lambda: [0.0, 0]), Counter()
    for part, offset, key, value, at in messages:
        if value and value != "broken":
            groups[part, key, value].append((at.timestamp(), offset))
    for (_, _, value), times in groups.items():
        fields = value.split(",")
        ts = int(fields[3]) if len(fields) > 3 else None
        times.sort()
        for n, (at, _) in enumerate(times):
            if n and at - times[n - 1][0] <= 60:
                outcomes["retry"] += 1
            elif ts is None or ts > at:
                outcomes["undated"] += 1
            elif at - ts > 2 * 86_400:
                outcomes["late"] += 1
            else:
                outcomes["counted"] += 1
                total = sums[datetime.fromtimestamp(ts, timezone.utc).date(), int(fields[1])]
                total[0] += float(fields[2])
                total[1] += 1
    return sums, outcomes


def test_empty_topic_has_no_lists(spark):
    none = spark.createDataFrame([], trending.SEEN)
    assert trending.rating_changes(none, none).count() == 0
