"""DuckDB reference queries over the input tables. Tests compare the gold jobs' output against them."""

from forgelake.silver.sql import DIM_ACTOR, DIM_REPO, EVENTS, MERGED_EVENTS


def leaderboard_sql(key: str, source: str) -> str:
    """Build a query for the top ten values of ``key`` by distinct event id count."""
    return f"""
    SELECT *, (row_number() OVER (ORDER BY total_eventos DESC, {key} NULLS LAST))::INT AS rank
    FROM (SELECT {key}, count(DISTINCT event_id) AS total_eventos FROM {source} GROUP BY {key})
    ORDER BY rank LIMIT 10"""


EVENTS_PER_DAY = f"""
WITH {EVENTS} SELECT fecha, count(*) AS total_eventos FROM clean GROUP BY fecha ORDER BY fecha NULLS FIRST
"""

EVENTS_PER_TYPE = f"""
WITH {EVENTS}
SELECT event_type, count(DISTINCT event_id) AS total_eventos FROM clean
GROUP BY event_type ORDER BY total_eventos DESC, event_type NULLS LAST
"""

EVENTS_BY_VISIBILITY = f"WITH {EVENTS} SELECT is_public, count(*) AS total_eventos FROM clean GROUP BY is_public"

TOP_ACTORS = f"WITH {EVENTS} {leaderboard_sql('actor_login', 'clean')}"

TOP_REPOS = f"WITH {EVENTS} {leaderboard_sql('repo_name', 'clean')}"

AVG_COMMITS_PER_PUSH = f"""
WITH {EVENTS} SELECT avg(num_commits) AS promedio_commits FROM clean WHERE event_type = 'PushEvent'
"""

ACTIVITY_CUBE = f"""
WITH {EVENTS}
SELECT grouping(fecha, event_type, is_public)::INT AS rolled_up, fecha, event_type, is_public,
       count(*) AS event_count, count(DISTINCT actor_id) AS actor_count, count(DISTINCT repo_id) AS repo_count,
       coalesce(sum(num_commits), 0)::BIGINT AS commit_count
FROM clean GROUP BY CUBE (fecha, event_type, is_public) HAVING count(*) > 0
"""

OWNER_DAILY_REPORT = f"""
WITH {EVENTS}
SELECT nullif(regexp_extract(r.repo_name, '^([^/]*)/', 1), '') AS owner, fecha, count(*) AS event_count,
       count(DISTINCT e.repo_id) AS repo_count, count(DISTINCT e.actor_id) AS actor_count,
       count(*) FILTER (ends_with(a.actor_login, '[bot]')) AS bot_events
FROM clean e
LEFT JOIN ({DIM_REPO}) r ON r.repo_id = e.repo_id
LEFT JOIN ({DIM_ACTOR}) a ON a.actor_id = e.actor_id
GROUP BY ALL
"""

TOP_REPOS_PER_DAY = f"""
WITH {EVENTS},
ranked AS (
    SELECT event_date, (row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, repo_name))::INT AS rank,
           repo_name, count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
    FROM timed WHERE repo_name IS NOT NULL GROUP BY event_date, repo_name
)
SELECT today.*, yesterday.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.repo_name = today.repo_name AND yesterday.event_date = today.event_date - 1
WHERE today.rank <= 10
"""

GOLD_DAILY_REFRESH = f"""
WITH {MERGED_EVENTS}
SELECT fecha, event_type, count(*) FILTER (NOT later) AS total_before, count(*) FILTER (later) AS total_eventos
FROM (SELECT fecha, event_type, false AS later FROM clean UNION ALL SELECT fecha, event_type, true FROM merged)
GROUP BY fecha, event_type
"""
