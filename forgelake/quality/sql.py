"""DuckDB reference queries over the input tables. Tests compare the audit results against them."""

from forgelake.functions.sql import file_hour_sql
from forgelake.silver.cleaning import SILVER_FIELDS
from forgelake.silver.sql import DELIVERIES, EVENTS, FLATTEN_EVENTS

CLEANING_AUDIT = f"""
WITH {EVENTS}, kept AS (SELECT source_file, count(*) AS n FROM clean GROUP BY source_file)
SELECT source_file, count(*) AS rows_read, count(*) - count(created_at) AS null_time_rows,
       count(created_at) - coalesce(n, 0) AS duplicate_rows, coalesce(n, 0) AS kept_rows
FROM raw_events LEFT JOIN kept USING (source_file) GROUP BY source_file, n
"""

DUPLICATE_AUDIT = """
SELECT id AS event_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       concat_ws(',',
           CASE WHEN count(DISTINCT [type]) > 1 THEN 'type' END,
           CASE WHEN count(DISTINCT [actor.id]) > 1 THEN 'actor.id' END,
           CASE WHEN count(DISTINCT [actor.login]) > 1 THEN 'actor.login' END,
           CASE WHEN count(DISTINCT [repo.id]) > 1 THEN 'repo.id' END,
           CASE WHEN count(DISTINCT [repo.name]) > 1 THEN 'repo.name' END,
           CASE WHEN count(DISTINCT [created_at]) > 1 THEN 'created_at' END,
           CASE WHEN count(DISTINCT [public]) > 1 THEN 'public' END,
           CASE WHEN count(DISTINCT [payload.push_id]) > 1 THEN 'payload.push_id' END,
           CASE WHEN count(DISTINCT [payload.commits]) > 1 THEN 'payload.commits' END
       ) AS differing
FROM raw_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def _profile_sql(column: str) -> str:
    most_frequent = f"""
        SELECT {column}::VARCHAR AS value, count(*) AS n FROM flat WHERE {column} IS NOT NULL
        GROUP BY value ORDER BY n DESC, value LIMIT 1"""
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count, (SELECT value FROM ({most_frequent})) AS top_value,
           coalesce((SELECT n FROM ({most_frequent})), 0) AS top_count
    FROM flat"""


COLUMN_PROFILE = f"WITH flat AS ({FLATTEN_EVENTS})" + " UNION ALL ".join(
    _profile_sql(column) for column in SILVER_FIELDS if column != "commits"
)

LATE_ARRIVAL_REPORT = f"""
WITH {DELIVERIES},
lags AS (
    SELECT min(date_sub('hour', date_trunc('hour', event_at), {file_hour_sql("source_file")})) AS lag_hours
    FROM deliveries WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT lag_hours, count(*) AS event_count,
       sum(count(*)) OVER (ORDER BY lag_hours) / sum(count(*)) OVER () AS cumulative_share
FROM lags WHERE lag_hours IS NOT NULL GROUP BY lag_hours
"""

FEED_GAPS = f"""
WITH hours AS (SELECT DISTINCT {file_hour_sql("source_file")} AS delivered FROM raw_events)
SELECT lag(delivered) OVER (ORDER BY delivered) + INTERVAL 1 HOUR AS gap_start, delivered AS resumed_at,
       date_sub('hour', gap_start, resumed_at) AS missing_hours
FROM hours WHERE delivered IS NOT NULL QUALIFY missing_hours > 0
"""

NAME_COLLISIONS = f"""
WITH {EVENTS},
uses AS (
    SELECT 'actor' AS name_kind, actor_login AS name, actor_id AS id, count(*) AS n FROM clean GROUP BY ALL
    UNION ALL
    SELECT 'repo', repo_name, repo_id, count(*) FROM clean GROUP BY ALL
)
SELECT name_kind, name, count(*) AS id_count, first(id ORDER BY n DESC, id) AS main_id, max(n) AS main_events,
       (sum(n) - max(n))::BIGINT AS other_events
FROM uses WHERE name IS NOT NULL AND id IS NOT NULL GROUP BY name_kind, name HAVING count(*) > 1
"""

LOAD_DRIFT = """
WITH names AS (SELECT ['event_type', 'actor_id', 'repo_id', 'is_public', 'action', 'num_commits'] AS names),
cells AS (
    SELECT is_load, unnest(names) AS column_name, unnest([
        type, actor.id::VARCHAR, repo.id::VARCHAR, public::VARCHAR, payload.action, len(payload.commits)::VARCHAR
    ]) AS value
    FROM (SELECT *, false AS is_load FROM raw_events UNION ALL SELECT *, true FROM incoming_events), names
    UNION ALL SELECT NULL, unnest(names), NULL FROM names
),
shares AS (
    SELECT column_name, value, count(*) FILTER (is_load) AS loaded,
           value IS NOT NULL AND bool_and(is_load) AS is_new,
           count(*) FILTER (NOT is_load) / (SELECT nullif(count(*), 0) FROM raw_events) AS earlier,
           count(*) FILTER (is_load) / (SELECT nullif(count(*), 0) FROM incoming_events) AS later
    FROM cells GROUP BY column_name, value
)
SELECT column_name, sum(earlier) FILTER (value IS NULL) AS null_share_before,
       sum(later) FILTER (value IS NULL) AS null_share_load, count(*) FILTER (is_new) AS new_values,
       coalesce(sum(loaded) FILTER (is_new), 0)::BIGINT AS new_value_rows, sum(abs(earlier - later)) / 2 AS distance
FROM shares GROUP BY column_name
"""
