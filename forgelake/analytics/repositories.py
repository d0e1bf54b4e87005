"""Repository health and popularity metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from forgelake.functions.times import DAY, seconds_between
from forgelake.operators.joins import lookup
from forgelake.operators.ranking import min_per_key, top_per_key
from forgelake.operators.sequences import CHUNK, with_running_total
from forgelake.sources.schemas import (
    FORK,
    ISSUE,
    ISSUE_COMMENT,
    PULL_REQUEST,
    PULL_REQUEST_REVIEW,
    PUSH,
    STAR,
)
from forgelake.sources.scratch import materialize

_PROFILED_TYPES = {
    "pushes": PUSH,
    "stars": STAR,
    "forks": FORK,
    "pull_request_events": PULL_REQUEST,
    "issue_events": ISSUE,
}


def first_stars(timed_events: DataFrame) -> DataFrame:
    """Return the earliest star for each actor and repository, ignoring repeat stars."""
    return (
        timed_events.filter(col("event_type") == STAR)
        .dropna(subset=["actor_id", "repo_id"])
        .groupBy("actor_id", "repo_id")
        .agg(
            F.min("event_at").alias("starred_at"),
            F.min("event_date").alias("event_date"),
        )
    )


def build_activity_profile(timed_events: DataFrame) -> DataFrame:
    """Build one wide row per repository with event counts by type, distinct actor count and active period."""
    type_col = col("event_type")
    return (
        timed_events.filter(col("repo_id").isNotNull())
        .groupBy("repo_id")
        .agg(
            count("*").alias("event_count"),
            *(
                count_if(type_col == event_type).alias(name)
                for name, event_type in _PROFILED_TYPES.items()
            ),
            count_if(
                type_col.isNull() | ~type_col.isin(*_PROFILED_TYPES.values())
            ).alias("other_events"),
            count_distinct("actor_id").alias("actor_count"),
            count_distinct("event_date").alias("active_days"),
            F.min("event_at").alias("first_seen"),
            F.max("event_at").alias("last_seen"),
        )
    )


def rank_trending_repos(timed_events: DataFrame, size: int = 10) -> DataFrame:
    """Return each day's top repositories by ``lift``: seven times the day's new stars minus the prior 7-day total."""
    date_window = Window.partitionBy("repo_id").orderBy(unix_date("event_date"))
    daily_stars = (
        first_stars(timed_events)
        .groupBy("repo_id", "event_date")
        .agg(count("*").alias("stars"))
        .withColumn(
            "previous_week",
            coalesce(F.sum("stars").over(date_window.rangeBetween(-7, -1)), lit(0)),
        )
        .withColumn("total_stars", F.sum("stars").over(date_window))
        .withColumn("lift", 7 * col("stars") - col("previous_week"))
    )
    top_repos = top_per_key(
        daily_stars, ["event_date"], [desc("lift"), "repo_id"], size
    )
    return top_repos.select(
        "event_date", "rank", "repo_id", "stars", "previous_week", "total_stars", "lift"
    )


def bus_factor(events: DataFrame) -> DataFrame:
    """Compute each repository's top pusher and the minimum number of actors that made more than half of its pushes.

    Actors with the same push count are grouped into a tier. A repository with n pushes has at most sqrt(2n) tiers,
    so the window partition stays small even with millions of pushers.
    """
    tiers = (
        events.filter(col("event_type") == PUSH)
        .dropna(subset=["repo_id", "actor_id"])
        .groupBy("repo_id", "actor_id")
        .agg(count("*").alias("each"))
        .groupBy("repo_id", "each")
        .agg(
            count("*").alias("actors"),
            F.min("actor_id").alias("first_actor"),
            F.sum("each").alias("pushes"),
        )
    )
    repo_window = Window.partitionBy("repo_id")
    higher_tier_pushes = F.sum("pushes").over(repo_window.orderBy(desc("each"))) - col(
        "pushes"
    )
    pushes_to_majority = (
        floor(F.sum("pushes").over(repo_window) / 2) + 1 - higher_tier_pushes
    )
    actors_needed = least(
        "actors", greatest(lit(0), ceil(pushes_to_majority / col("each")))
    )
    return (
        tiers.withColumn("needed", actors_needed)
        .groupBy("repo_id")
        .agg(
            F.sum("pushes").alias("push_count"),
            F.sum("actors").alias("pusher_count"),
            max_by("first_actor", "each").alias("top_actor_id"),
            (F.max("each") / F.sum("pushes")).alias("top_share"),
            F.sum("needed").alias("bus_factor"),
        )
    )


def compute_contribution_funnel(timed_events: DataFrame) -> DataFrame:
    """Count each repository's actors at each funnel step: starred, then forked, then opened a pull request."""
    type_col = col("event_type")
    keys = ["repo_id", "actor_id"]
    funnel_events = materialize(
        timed_events.filter(
            type_col.isin(STAR, FORK)
            | ((type_col == PULL_REQUEST) & (col("action") == "opened"))
        )
        .dropna(subset=keys)
        .select(*keys, "event_type", "event_at")
    )
    stargazers = (
        funnel_events.groupBy(*keys)
        .agg(
            F.min(when(type_col == STAR, col("event_at"))).alias("starred_at"),
            F.max(when(type_col == PULL_REQUEST, col("event_at"))).alias(
                "last_request_at"
            ),
        )
        .filter(col("starred_at").isNotNull())
    )
    # A pull request follows the first fork after the star if and only if one follows any fork after the star.
    conversion_counts = (
        lookup(funnel_events.filter(type_col == FORK), stargazers, keys)
        .filter(col("event_at") >= col("starred_at"))
        .groupBy(*keys)
        .agg(bool_or(col("event_at") <= col("last_request_at")).alias("contributes"))
        .groupBy("repo_id")
        .agg(count("*").alias("forked"), count_if("contributes").alias("contributed"))
    )
    return (
        stargazers.groupBy("repo_id")
        .agg(count("*").alias("starred"))
        .join(conversion_counts, "repo_id", "left")
        .fillna(0)
    )


def compute_time_to_close(timed_events: DataFrame) -> DataFrame:
    """Compute opened and closed counts and the exact median and max time to close per repository and ticket type."""
    group_keys = ["repo_id", "event_type"]
    seconds = col("seconds")
    ticket_count = col("tickets")
    duration_counts = materialize(
        _compute_close_durations(timed_events)
        .groupBy(*group_keys, "seconds")
        .agg(count("*").alias("tickets"))
        .withColumn("closed", when(seconds.isNull(), 0).otherwise(ticket_count))
        .withColumn(CHUNK, coalesce(floor(seconds / DAY), lit(-1)))
    )
    doubled_running_total = 2 * col("running_total")
    total = col("total")
    lower_median = F.min(when(doubled_running_total >= total, seconds))
    upper_median = F.min(when(doubled_running_total > total, seconds))
    return (
        with_running_total(duration_counts, group_keys, ["seconds"], "closed")
        .groupBy(*group_keys)
        .agg(
            F.sum(ticket_count).alias("opened"),
            F.sum("closed").alias("closed"),
            ((lower_median + upper_median) / 2).alias("median_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )


def summarize_ticket_responses(timed_events: DataFrame) -> DataFrame:
    """Count non-author comments and reviews since each issue or pull request opened, and report the first response."""
    ticket_keys = ["repo_id", "ticket_number"]
    type_col = col("event_type")
    is_open_event = type_col.isin(ISSUE, PULL_REQUEST) & (col("action") == "opened")
    is_response = (
        type_col.isin(ISSUE_COMMENT, PULL_REQUEST_REVIEW) & col("actor_id").isNotNull()
    )
    events = materialize(
        timed_events.filter(is_open_event | is_response)
        .dropna(subset=ticket_keys)
        .select(*ticket_keys, "event_at", "event_id", "event_type", "actor_id")
    )
    ticket_cols = [*ticket_keys, "event_type", "author_id", "opened_at"]
    first_open_events = min_per_key(
        events.filter(~is_response),
        ticket_keys,
        ["event_at", "event_id", "event_type", "actor_id"],
    )
    opened_tickets = materialize(
        first_open_events.select(
            *ticket_keys, "event_type", "actor_id", "event_at"
        ).toDF(*ticket_cols)
    )

    response_seconds = seconds_between("opened_at", "event_at")
    responses = (
        lookup(
            events.filter(is_response).drop("event_type"), opened_tickets, ticket_keys
        )
        .filter((response_seconds >= 0) & ~col("actor_id").eqNullSafe(col("author_id")))
        .select(
            *ticket_cols,
            struct(response_seconds.alias("wait"), "actor_id").alias("response"),
        )
    )
    # Union before grouping so the join can still split the skewed partition of a heavily commented ticket.
    return (
        responses.unionByName(opened_tickets, allowMissingColumns=True)
        .groupBy(*ticket_cols)
        .agg(
            count("response").alias("response_count"),
            count_distinct("response.actor_id").alias("responder_count"),
            F.min("response")["actor_id"].alias("first_responder_id"),
            F.min("response")["wait"].alias("wait_seconds"),
        )
    )


def _compute_close_durations(timed_events: DataFrame) -> DataFrame:
    """Return the ``seconds`` from each ticket's first open event to its next close event, or null if there is none."""
    ticket_keys = ["repo_id", "event_type", "ticket_number"]
    state_changes = materialize(
        timed_events.filter(
            col("event_type").isin(ISSUE, PULL_REQUEST)
            & col("action").isin("opened", "closed")
        )
        .dropna(subset=ticket_keys)
        .select(*ticket_keys, "action", "event_at")
    )
    opened_tickets = (
        state_changes.filter(col("action") == "opened")
        .groupBy(*ticket_keys)
        .agg(F.min("event_at").alias("opened_at"))
    )
    duration = seconds_between("opened_at", "event_at")
    close_events = lookup(
        state_changes.filter(col("action") == "closed"), opened_tickets, ticket_keys
    ).filter(duration >= 0)
    # Union before grouping so the join can still split the skewed partition of a repeatedly closed ticket.
    return (
        close_events.select(*ticket_keys, duration.alias("seconds"))
        .unionByName(opened_tickets.select(*ticket_keys), allowMissingColumns=True)
        .groupBy(*ticket_keys)
        .agg(F.min("seconds").alias("seconds"))
    )
