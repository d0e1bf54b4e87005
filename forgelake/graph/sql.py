"""DuckDB reference queries for the graph jobs expressible in SQL. Tests compare the jobs' output against them."""

from forgelake.silver.sql import EVENTS

FORK_LINEAGE = f"""
WITH RECURSIVE {EVENTS},
parents AS (
    SELECT forkee_id AS fork, repo_id AS parent FROM clean
    WHERE event_type = 'ForkEvent' AND repo_id IS NOT NULL AND forkee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY forkee_id ORDER BY event_time, repo_id) = 1
),
descent AS (
    SELECT fork, parent AS root_id, 1 AS depth FROM parents WHERE parent NOT IN (SELECT fork FROM parents)
    UNION ALL
    SELECT parents.fork, root_id, depth + 1 FROM descent JOIN parents ON parents.parent = descent.fork
)
SELECT fork AS repo_id, parent AS parent_id, root_id, depth FROM parents LEFT JOIN descent USING (fork)
"""
