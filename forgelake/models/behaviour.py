"""Behavioural account features based on event types, repositories and timing. No feature uses a login or a name."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    floor,
    hypot,
    least,
    lit,
    log,
    log1p,
    pmod,
    sin,
    unix_seconds,
    weekday,
)

from forgelake.functions.times import DAY, HOUR, MINUTE
from forgelake.sources.schemas import (
    FORK,
    ISSUE,
    ISSUE_COMMENT,
    PULL_REQUEST,
    PUSH,
    STAR,
)

_TYPE_SHARES = {
    "push_share": PUSH,
    "star_share": STAR,
    "fork_share": FORK,
    "pull_request_share": PULL_REQUEST,
    "issue_share": ISSUE,
    "comment_share": ISSUE_COMMENT,
    "create_share": "CreateEvent",
    "delete_share": "DeleteEvent",
}

# An approximate count of active days is accurate enough for the pace feature and needs only a few bytes of state.
_ACTIVE_DAYS_ERROR = 0.15

FEATURES = (
    "volume",
    "pace",
    *_TYPE_SHARES,
    "push_size",
    "repo_variety",
    "weekend_share",
    "daily_rhythm",
    "hour_variety",
    "minute_variety",
    "second_variety",
)


def behaviour_profiles(timed_events: DataFrame, account_col: str) -> DataFrame:
    """Compute ``event_count`` and the :data:`FEATURES` for each non-null value of ``account_col``.

    Human activity drops at night and on weekends, and is spread across the minutes of the hour. Scripts run around
    the clock on a fixed schedule, which results in low ``daily_rhythm`` and low ``minute_variety``.
    """
    event_count = count("*")
    epoch_seconds = unix_seconds("event_at")

    def compute_bucket_coverage(unit_seconds: int, num_buckets: int) -> Column:
        """Return the number of distinct time buckets used, divided by the maximum possible for the event count."""
        bucket = pmod(floor(epoch_seconds / unit_seconds), lit(num_buckets)).cast("int")
        bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bucket))
        return bit_count(bitmask) / least(event_count, lit(num_buckets))

    # Sum scaled integers so that the result does not depend on aggregation order.
    time_of_day = pmod(epoch_seconds, lit(DAY)) * (2 * pi / DAY)
    resultant_vector = [
        F.sum(floor(1e6 * trig_fn(time_of_day))) / 1e6 for trig_fn in (sin, cos)
    ]
    features = {
        "volume": log(event_count),
        "pace": log(
            event_count / approx_count_distinct("event_date", _ACTIVE_DAYS_ERROR)
        ),
        **{
            name: count_if(col("event_type") == event_type) / event_count
            for name, event_type in _TYPE_SHARES.items()
        },
        "push_size": log1p(coalesce(avg("num_commits"), lit(0))),
        "repo_variety": count_distinct("repo_id") / event_count,
        "weekend_share": count_if(weekday("event_date") >= 5) / event_count,
        "daily_rhythm": hypot(*resultant_vector) / event_count,
        "hour_variety": compute_bucket_coverage(HOUR, 24),
        "minute_variety": compute_bucket_coverage(MINUTE, 60),
        "second_variety": compute_bucket_coverage(1, 60),
    }
    return (
        timed_events.filter(col(account_col).isNotNull())
        .groupBy(account_col)
        .agg(
            event_count.alias("event_count"),
            *(features[name].alias(name) for name in FEATURES),
        )
    )
