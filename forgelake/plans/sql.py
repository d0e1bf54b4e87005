"""DuckDB reference queries over the input tables. Tests compare their results with the multi-layer jobs' output."""

from forgelake.gold.sql import leaderboard_sql
from forgelake.silver.sql import EVENTS, MERGED_EVENTS


def _dimension_sql(source: str, key: str, attributes: str) -> str:
    return f"""(
        SELECT {key} AS id, [{attributes}] AS names FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY event_time DESC, event_id DESC NULLS LAST) = 1
    )"""


def _overview_sql(stage: str, source: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, * FROM (
        SELECT 'clean_events' AS report, NULL::VARCHAR AS label, count(*)::DOUBLE AS value FROM {source}
        UNION ALL SELECT 'fact_events', NULL, count(*) FROM {source}
        UNION ALL SELECT 'dim_actor', NULL, count(DISTINCT [actor_id]) FROM {source}
        UNION ALL SELECT 'dim_repo', NULL, count(DISTINCT [repo_id]) FROM {source}
        UNION ALL SELECT 'events_per_day', fecha::VARCHAR, count(*) FROM {source} GROUP BY 2
        UNION ALL SELECT 'events_by_visibility', is_public::VARCHAR, count(*) FROM {source} GROUP BY 2
        UNION ALL SELECT 'events_per_type', event_type, count(DISTINCT event_id) FROM {source} GROUP BY 2
        UNION ALL SELECT 'top_actors', actor_login, total_eventos FROM ({leaderboard_sql("actor_login", source)})
        UNION ALL SELECT 'top_repos', repo_name, total_eventos FROM ({leaderboard_sql("repo_name", source)})
        UNION ALL SELECT 'avg_commits_per_push', NULL, avg(num_commits) FROM {source} WHERE event_type = 'PushEvent'
    )"""


def _changes_sql(dimension: str, key: str, attributes: str) -> str:
    return f"""
    SELECT 'after', '{dimension}_changes', unnest(['added', 'removed', 'changed']), unnest([
        count(*) FILTER (a.names IS NULL), count(*) FILTER (b.names IS NULL),
        count(*) FILTER (a.names IS NOT NULL AND b.names IS NOT NULL AND a.names IS DISTINCT FROM b.names)
    ])
    FROM {_dimension_sql("clean", key, attributes)} a
    FULL JOIN {_dimension_sql("merged", key, attributes)} b ON a.id IS NOT DISTINCT FROM b.id"""


MEDALLION_INCREMENT = f"""
WITH {MERGED_EVENTS}
{_overview_sql("before", "clean")}
UNION ALL {_overview_sql("after", "merged")}
UNION ALL {_changes_sql("dim_actor", "actor_id", "actor_login, actor_display_login")}
UNION ALL {_changes_sql("dim_repo", "repo_id", "repo_name")}
"""

ACCOUNT_PURGE = f"""
WITH {EVENTS},
marked AS (
    SELECT *, coalesce(actor_login IN (SELECT login FROM login_labels WHERE is_automated), false) AS flagged FROM clean
),
remaining AS (
    SELECT * FROM marked
    QUALIFY NOT flagged AND (actor_id IS NULL OR NOT bool_or(flagged) OVER (PARTITION BY actor_id))
)
SELECT event_id, event_time, event_type, actor_id, repo_id, a.names[1] AS actor_login, r.names[1] AS repo_name
FROM remaining
JOIN {_dimension_sql("remaining", "actor_id", "actor_login")} a ON a.id IS NOT DISTINCT FROM actor_id
JOIN {_dimension_sql("remaining", "repo_id", "repo_name")} r ON r.id IS NOT DISTINCT FROM repo_id
"""
