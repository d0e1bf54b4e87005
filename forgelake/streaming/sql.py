"""DuckDB reference queries over the input tables, used by the tests to verify each streaming table's final state."""

from forgelake.functions.sql import file_hour_sql
from forgelake.gold.sql import leaderboard_sql
from forgelake.silver.sql import DELIVERIES

_ARRIVALS = (
    f"{DELIVERIES}, arrivals AS (SELECT * FROM deliveries WHERE event_at IS NOT NULL)"
)

STREAM_HOURLY_COUNTS = f"""
WITH {_ARRIVALS}
SELECT date_trunc('hour', event_at) AS hour_start, event_type, count(DISTINCT event_id) AS total_eventos
FROM arrivals WHERE event_id IS NOT NULL GROUP BY ALL
"""

STREAM_TOP_ACTORS = f"""
WITH {DELIVERIES}, counted AS (SELECT * FROM deliveries WHERE event_id IS NOT NULL AND event_time IS NOT NULL)
{leaderboard_sql("actor_login", "counted")}
"""

STREAM_DIM_REPO = f"""
WITH {_ARRIVALS}
SELECT repo_id, first(repo_name ORDER BY event_at DESC, repo_name DESC) AS repo_name,
       min(event_at) AS first_seen, max(event_at) AS last_seen
FROM arrivals WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL GROUP BY repo_id
"""

STREAM_STAR_SPIKES = f"""
WITH {_ARRIVALS},
periods AS (
    SELECT repo_id, actor_id,
           time_bucket(INTERVAL 15 MINUTE, event_at) - to_minutes(unnest([0, 15, 30, 45])) AS period_start
    FROM arrivals WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL
)
SELECT repo_id, period_start, count(DISTINCT actor_id) AS actor_count FROM periods GROUP BY ALL HAVING actor_count >= 5
"""

STREAM_TICKET_STATE = f"""
WITH {_ARRIVALS}
SELECT repo_id, event_type, ticket_number,
       first(CASE WHEN action = 'closed' THEN 'closed' ELSE 'open' END ORDER BY event_at DESC, action) AS state,
       max(event_at) AS changed_at, count(DISTINCT event_at) FILTER (action = 'reopened') AS reopen_count
FROM arrivals
WHERE event_type IN ('IssuesEvent', 'PullRequestEvent') AND action IN ('opened', 'reopened', 'closed')
  AND repo_id IS NOT NULL AND ticket_number IS NOT NULL
GROUP BY ALL
"""

STREAM_PUSH_BURSTS = f"""
WITH {_ARRIVALS},
pushes AS (
    SELECT repo_id, event_at,
           date_sub('second', lag(event_at) OVER (PARTITION BY repo_id ORDER BY event_at), event_at) AS pause
    FROM arrivals WHERE event_type = 'PushEvent' AND event_id IS NOT NULL AND repo_id IS NOT NULL
    GROUP BY event_id, repo_id, event_at
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY repo_id ORDER BY event_at) AS burst FROM pushes
)
SELECT repo_id, min(event_at) AS started_at, max(event_at) AS ended_at, count(*) AS push_count
FROM numbered GROUP BY repo_id, burst
"""

STREAM_FORK_TO_PULL_REQUEST = f"""
WITH {_ARRIVALS}
SELECT DISTINCT actor_id, repo_id, f.event_at AS forked_at, p.event_at AS opened_at,
       date_sub('second', f.event_at, p.event_at) AS delay_seconds
FROM arrivals f JOIN arrivals p USING (actor_id, repo_id)
WHERE f.event_type = 'ForkEvent' AND p.event_type = 'PullRequestEvent' AND p.action = 'opened'
  AND delay_seconds BETWEEN 0 AND 86400
"""

STREAM_LATE_ROUTING = f"""
WITH {_ARRIVALS},
filed AS (SELECT *, {file_hour_sql("source_file")} AS file_hour FROM arrivals WHERE file_hour IS NOT NULL),
judged AS (
    SELECT *, max(event_at) OVER earlier_hours - INTERVAL 2 HOUR AS cutoff FROM filed
    WINDOW earlier_hours AS (ORDER BY file_hour RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT DISTINCT source_file, line_no, event_id, event_at AS event_time, cutoff FROM judged WHERE event_at < cutoff
"""
