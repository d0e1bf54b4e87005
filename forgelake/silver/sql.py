"""DuckDB reference queries over the input tables. Tests compare the silver job results against them."""

from forgelake.bronze.sql import RECORDS
from forgelake.functions.sql import timestamp_sql, leading_date_sql

_FLAT_COLUMNS = """
    id AS event_id, type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
    actor.display_login AS actor_display_login, repo.id AS repo_id, repo.name AS repo_name,
    created_at AS event_time, public AS is_public, payload.push_id AS push_id"""

_OVERVIEW = """
    event_id, event_type, actor_id, actor_login, actor_display_login, repo_id, repo_name,
    event_time, is_public, push_id, num_commits"""

_FIRST_COPY = """
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_time NULLS LAST, actor_id NULLS FIRST, repo_id NULLS FIRST, event_type NULLS FIRST,
                 push_id NULLS FIRST, source_file, line_no
    ) = 1"""


def _rows_sql(source: str) -> str:
    return f"""
    SELECT * REPLACE (lower(actor_login) AS actor_login, lower(repo_name) AS repo_name), event_at::DATE AS event_date
    FROM (
        SELECT {_FLAT_COLUMNS}, payload.commits AS commits, len(payload.commits)::INT AS num_commits,
               payload.action AS action, payload.number AS ticket_number, payload.forkee.id AS forkee_id,
               {timestamp_sql("created_at")} AS event_at, {leading_date_sql("created_at")} AS fecha,
               source_file, line_no
        FROM {source}
    )"""


def _events_sql(source: str) -> str:
    return f"{_rows_sql(source)} WHERE event_time IS NOT NULL {_FIRST_COPY}"


# CTEs for all flattened rows (deliveries), clean events (clean), and clean events with a valid timestamp (timed).
DELIVERIES = f"deliveries AS ({_rows_sql('raw_events')})"
EVENTS = f"clean AS ({_events_sql('raw_events')}), timed AS (SELECT * FROM clean WHERE event_at IS NOT NULL)"

# Extends EVENTS with CTEs for the incoming load's clean events and the table after the merge.
MERGED_EVENTS = f"""{EVENTS},
incoming AS ({_events_sql("incoming_events")}),
merged AS (
    SELECT i.*, CASE WHEN c.event_time IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
    FROM incoming i LEFT JOIN clean c ON i.event_id IS NOT DISTINCT FROM c.event_id
    UNION ALL
    SELECT c.*, 'kept' FROM clean c ANTI JOIN incoming i ON i.event_id IS NOT DISTINCT FROM c.event_id
)"""

FLATTEN_EVENTS = f"SELECT {_FLAT_COLUMNS}, payload.commits AS commits FROM raw_events"

TYPED_EVENT_TIME = f"""
SELECT id AS event_id, type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
       actor.display_login AS actor_display_login, repo.id AS repo_id, repo.name AS repo_name,
       payload.push_id AS push_id, len(payload.commits)::INT AS num_commits,
       {timestamp_sql("created_at")} AS event_time, public
FROM raw_events
"""

_FLAT_ROWS = f"(SELECT {_FLAT_COLUMNS}, len(payload.commits)::INT AS num_commits, source_file, line_no FROM raw_events)"

DEDUP_EVENTS = f"SELECT {_OVERVIEW} FROM {_FLAT_ROWS} {_FIRST_COPY}"

NORMALIZE_CASE = f"WITH {DELIVERIES} SELECT {_OVERVIEW} FROM deliveries"

FILTER_NULL_TIME = f"SELECT {_OVERVIEW} FROM {_FLAT_ROWS} WHERE event_time IS NOT NULL"

CLEAN_EVENTS = f"WITH {EVENTS} SELECT {_OVERVIEW} FROM clean"

PREVIEW_EVENTS = f"{CLEAN_EVENTS} ORDER BY event_id NULLS FIRST LIMIT 5"

SCAN_LISTED_FILES = rf"""
WITH {RECORDS}
SELECT file_name, {_OVERVIEW} FROM records WHERE regexp_full_match(file_name, '2025-01-0[12]-[012](_[0-9]+)?\.json')
"""

SILVER_JSON_EXPORT = f"""
WITH {RECORDS},
lowered AS (SELECT * REPLACE (lower(actor_login) AS actor_login, lower(repo_name) AS repo_name) FROM records)
SELECT {_OVERVIEW} FROM lowered WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_time, actor_id NULLS FIRST, repo_id NULLS FIRST, event_type NULLS FIRST, push_id NULLS FIRST,
             actor_login NULLS FIRST, actor_display_login NULLS FIRST, repo_name NULLS FIRST,
             is_public NULLS FIRST, num_commits NULLS FIRST
) = 1
"""

FACT_EVENTS = f"WITH {EVENTS} SELECT event_id, event_time, event_type, repo_id, actor_id, push_id FROM clean"

DIM_ACTOR = f"""
WITH {EVENTS}
SELECT actor_id, actor_login, actor_display_login FROM clean
QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY event_time DESC, event_id DESC NULLS LAST) = 1
"""

DIM_REPO = f"""
WITH {EVENTS}
SELECT repo_id, repo_name FROM clean
QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY event_time DESC, event_id DESC NULLS LAST) = 1
"""


def _name_history_sql(key: str, name: str) -> str:
    return f"""
    WITH {EVENTS},
    flagged AS (
        SELECT *, {name} IS DISTINCT FROM lag({name}) OVER in_order AS renamed
        FROM timed WHERE {key} IS NOT NULL AND {name} IS NOT NULL
        WINDOW in_order AS (PARTITION BY {key} ORDER BY event_at, event_id NULLS FIRST)
    ),
    numbered AS (
        SELECT *, (sum(renamed::INT) OVER (PARTITION BY {key} ORDER BY event_at, event_id NULLS FIRST))::INT AS version
        FROM flagged
    ),
    runs AS (SELECT {key}, version, {name}, min(event_at) AS valid_from, count(*) AS n FROM numbered GROUP BY ALL)
    SELECT {key}, version, {name}, valid_from, lead(valid_from) OVER (PARTITION BY {key} ORDER BY version) AS valid_to,
           version = max(version) OVER (PARTITION BY {key}) AS is_current, n AS event_count
    FROM runs
    """


DIM_ACTOR_HISTORY = _name_history_sql("actor_id", "actor_login")

DIM_REPO_HISTORY = _name_history_sql("repo_id", "repo_name")

FACT_COMMITS = rf"""
WITH {EVENTS},
listed AS (
    SELECT repo_id, event_id, actor_id, event_at, unnest(commits) AS c, generate_subscripts(commits, 1) AS place
    FROM timed WHERE event_type = 'PushEvent' AND repo_id IS NOT NULL
)
SELECT repo_id, c.sha AS sha, event_id, actor_id, event_at AS pushed_at, lower(c.author.email) AS author_email,
       regexp_extract(c.message, '^[^\r\n]*') AS subject,
       count(DISTINCT [event_id]) OVER (PARTITION BY repo_id, c.sha) AS push_count
FROM listed WHERE c.sha IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo_id, c.sha ORDER BY event_at, event_id NULLS FIRST, place) = 1
"""

SILVER_MERGE = f"WITH {MERGED_EVENTS} SELECT {_OVERVIEW}, outcome FROM merged"

SILVER_BACKFILL = f"""
WITH {EVENTS},
together AS ({_events_sql("(SELECT * FROM raw_events UNION ALL SELECT * FROM incoming_events)")}),
days AS (
    SELECT event_date, count(*) FILTER (NOT rebuilt) AS earlier, count(*) FILTER (rebuilt) AS later,
           event_date BETWEEN DATE '2025-01-15' AND DATE '2025-01-31' AS in_range
    FROM (SELECT event_date, false AS rebuilt FROM timed UNION ALL SELECT event_date, true FROM together)
    GROUP BY event_date
)
SELECT event_date, earlier AS events_before, CASE WHEN in_range THEN later ELSE earlier END AS events_after, in_range
FROM days WHERE earlier > 0 OR in_range
"""

DIM_ACTOR_UPSERT = f"""
WITH {MERGED_EVENTS},
described AS (
    SELECT * FROM (SELECT *, 1 AS batch FROM clean UNION ALL SELECT *, 2 FROM incoming)
    WHERE actor_id IS NOT NULL AND event_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch, actor_id ORDER BY event_at DESC, event_id DESC NULLS LAST) = 1
)
SELECT actor_id, actor_login, actor_display_login, event_at AS last_seen,
       CASE WHEN batch = 1 THEN 'kept'
            WHEN lag(batch) OVER loads IS NULL THEN 'inserted'
            WHEN lag(actor_login) OVER loads IS DISTINCT FROM actor_login THEN 'renamed'
            ELSE 'refreshed' END AS outcome
FROM described
WINDOW loads AS (PARTITION BY actor_id ORDER BY batch)
QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY event_at DESC, batch) = 1
"""
