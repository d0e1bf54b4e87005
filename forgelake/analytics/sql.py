"""What the analyses return, stated plainly as DuckDB SQL over the input tables. The tests compare the two."""

from forgelake.silver.sql import EVENTS

_ACTS = f"{EVENTS}, acts AS (SELECT * FROM timed WHERE actor_id IS NOT NULL)"

_STARS = f"""{_ACTS},
first_stars AS (
    SELECT actor_id, repo_id, min(event_at) AS starred_at FROM acts
    WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL GROUP BY ALL
)"""

ACTOR_SESSIONS = f"""
WITH {_ACTS},
paused AS (
    SELECT *, date_sub('second', lag(event_at) OVER (PARTITION BY actor_id ORDER BY event_at), event_at) AS pause
    FROM acts
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY actor_id ORDER BY event_at) AS n FROM paused
)
SELECT actor_id, n::INT AS session_no, min(event_at) AS started_at, max(event_at) AS ended_at,
       count(*) AS event_count, count(DISTINCT repo_id) AS repo_count,
       coalesce(sum(num_commits), 0)::BIGINT AS commit_count
FROM numbered GROUP BY actor_id, n
"""

ACTOR_STREAKS = f"""
WITH {_ACTS},
days AS (
    SELECT DISTINCT actor_id, event_date,
           event_date - (dense_rank() OVER (PARTITION BY actor_id ORDER BY event_date))::INT AS run
    FROM acts
),
runs AS (
    SELECT actor_id, count(*) AS n, min(event_date) AS streak_start, max(event_date) AS streak_end
    FROM days GROUP BY actor_id, run
)
SELECT actor_id, (sum(n) OVER (PARTITION BY actor_id))::BIGINT AS active_days,
       count(*) OVER (PARTITION BY actor_id) AS streak_count, n AS longest_days, streak_start, streak_end
FROM runs QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY n DESC, streak_start) = 1
"""

ACTOR_PEAK_RATE = f"""
WITH {_ACTS},
counted AS (
    SELECT actor_id, count(*) OVER (PARTITION BY actor_id) AS event_count,
           count(*) OVER (PARTITION BY actor_id ORDER BY event_at RANGE INTERVAL 3599 SECOND PRECEDING) AS peak_events,
           event_at AS peak_at
    FROM acts
)
SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY peak_events DESC, peak_at) = 1
"""

EVENT_TRANSITIONS = f"""
WITH {_ACTS},
steps AS (
    SELECT lag(event_type) OVER in_order AS from_type, event_type AS to_type,
           date_sub('second', lag(event_at) OVER in_order, event_at) AS gap
    FROM acts WHERE event_type IS NOT NULL
    WINDOW in_order AS (PARTITION BY actor_id ORDER BY event_at, event_id NULLS FIRST)
)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability, avg(gap) AS mean_gap_seconds
FROM steps WHERE from_type IS NOT NULL GROUP BY from_type, to_type
"""

ROLLING_ACTIVE_ACTORS = f"""
WITH {_ACTS},
visits AS (
    SELECT DISTINCT actor_id, event_date AS day, min(event_date) OVER (PARTITION BY actor_id) AS first_day FROM acts
)
SELECT event_date, count(DISTINCT actor_id) FILTER (day = event_date) AS active_1d,
       count(DISTINCT actor_id) FILTER (day > event_date - 7) AS active_7d, count(DISTINCT actor_id) AS active_28d,
       count(DISTINCT actor_id) FILTER (first_day = event_date) AS new_actors
FROM (SELECT DISTINCT event_date FROM acts) JOIN visits ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
"""

COHORT_RETENTION = f"""
WITH {_ACTS},
members AS (
    SELECT actor_id, date_trunc('week', min(event_date))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY date_trunc('week', min(event_date))) AS cohort_size
    FROM acts GROUP BY actor_id
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_offset, count(DISTINCT actor_id) AS active_actors,
       cohort_size, count(DISTINCT actor_id) / cohort_size AS retention
FROM acts JOIN members USING (actor_id) GROUP BY cohort_week, week_offset, cohort_size
"""

REPO_ACTIVITY_PROFILE = f"""
WITH {EVENTS}
SELECT repo_id, count(*) AS event_count, count(*) FILTER (event_type = 'PushEvent') AS pushes,
       count(*) FILTER (event_type = 'WatchEvent') AS stars, count(*) FILTER (event_type = 'ForkEvent') AS forks,
       count(*) FILTER (event_type = 'PullRequestEvent') AS pull_request_events,
       count(*) FILTER (event_type = 'IssuesEvent') AS issue_events,
       event_count - pushes - stars - forks - pull_request_events - issue_events AS other_events,
       count(DISTINCT actor_id) AS actor_count, count(DISTINCT event_date) AS active_days,
       min(event_at) AS first_seen, max(event_at) AS last_seen
FROM timed WHERE repo_id IS NOT NULL GROUP BY repo_id
"""

TRENDING_REPOS = f"""
WITH {_STARS},
daily AS (SELECT repo_id, starred_at::DATE AS event_date, count(*) AS stars FROM first_stars GROUP BY ALL),
compared AS (
    SELECT *, coalesce(sum(stars) OVER week_before, 0)::BIGINT AS previous_week,
           (sum(stars) OVER (PARTITION BY repo_id ORDER BY event_date))::BIGINT AS total_stars
    FROM daily
    WINDOW week_before AS (
        PARTITION BY repo_id ORDER BY event_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY 7 * stars - previous_week DESC, repo_id))::INT AS rank,
       repo_id, stars, previous_week, total_stars, 7 * stars - previous_week AS lift
FROM compared QUALIFY rank <= 10
"""

REPO_BUS_FACTOR = f"""
WITH {EVENTS},
pushers AS (
    SELECT repo_id, actor_id, count(*) AS n FROM clean
    WHERE event_type = 'PushEvent' AND repo_id IS NOT NULL AND actor_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(n) OVER busiest AS so_far,
           sum(n) OVER (PARTITION BY repo_id) AS total
    FROM pushers WINDOW busiest AS (PARTITION BY repo_id ORDER BY n DESC, actor_id)
)
SELECT repo_id, sum(n)::BIGINT AS push_count, count(*) AS pusher_count, arg_min(actor_id, place) AS top_actor_id,
       max(n) / sum(n) AS top_share, min(place) FILTER (2 * so_far > total) AS bus_factor
FROM ranked GROUP BY repo_id
"""

CONTRIBUTION_FUNNEL = f"""
WITH {_STARS},
forked AS (
    SELECT s.actor_id, s.repo_id, min(e.event_at) AS forked_at
    FROM first_stars s LEFT JOIN acts e
      ON e.actor_id = s.actor_id AND e.repo_id = s.repo_id AND e.event_type = 'ForkEvent' AND e.event_at >= starred_at
    GROUP BY ALL
)
SELECT f.repo_id, count(DISTINCT f.actor_id) AS starred,
       count(DISTINCT f.actor_id) FILTER (forked_at IS NOT NULL) AS forked, count(DISTINCT e.actor_id) AS contributed
FROM forked f LEFT JOIN acts e
  ON e.actor_id = f.actor_id AND e.repo_id = f.repo_id
 AND e.event_type = 'PullRequestEvent' AND e.action = 'opened' AND e.event_at >= forked_at
GROUP BY f.repo_id
"""

TIME_TO_CLOSE = f"""
WITH {EVENTS},
changes AS (
    SELECT *, min(event_at) FILTER (action = 'opened') OVER ticket AS opened_at
    FROM timed
    WHERE event_type IN ('IssuesEvent', 'PullRequestEvent') AND repo_id IS NOT NULL AND ticket_number IS NOT NULL
    WINDOW ticket AS (PARTITION BY repo_id, event_type, ticket_number)
),
tickets AS (
    SELECT repo_id, event_type,
           min(date_sub('second', opened_at, event_at)) FILTER (action = 'closed' AND event_at >= opened_at) AS wait
    FROM changes WHERE opened_at IS NOT NULL GROUP BY repo_id, event_type, ticket_number
)
SELECT repo_id, event_type, count(*) AS opened, count(wait) AS closed, median(wait) AS median_seconds,
       max(wait) AS max_seconds
FROM tickets GROUP BY ALL
"""

TICKET_RESPONSES = f"""
WITH {EVENTS},
tickets AS (
    SELECT repo_id, ticket_number, event_type, actor_id AS author_id, event_at AS opened_at FROM timed
    WHERE event_type IN ('IssuesEvent', 'PullRequestEvent') AND action = 'opened'
      AND repo_id IS NOT NULL AND ticket_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, ticket_number ORDER BY event_at, event_id NULLS FIRST) = 1
)
SELECT t.*, count(r.actor_id) AS response_count, count(DISTINCT r.actor_id) AS responder_count,
       first(r.actor_id ORDER BY r.event_at, r.actor_id) AS first_responder_id,
       min(date_sub('second', opened_at, r.event_at)) AS wait_seconds
FROM tickets t
LEFT JOIN timed r ON r.repo_id = t.repo_id AND r.ticket_number = t.ticket_number AND r.event_at >= opened_at
 AND r.event_type IN ('IssueCommentEvent', 'PullRequestReviewEvent')
 AND r.actor_id IS NOT NULL AND r.actor_id IS DISTINCT FROM author_id
GROUP BY ALL
"""

RELATED_REPOS = f"""
WITH {EVENTS},
fans AS (
    SELECT repo_id, actor_id, count(*) OVER (PARTITION BY repo_id) AS n FROM clean
    WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND actor_id IS NOT NULL GROUP BY repo_id, actor_id
),
related AS (
    SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared_fans,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM fans a JOIN fans b ON a.actor_id = b.actor_id AND a.repo_id <> b.repo_id
    GROUP BY a.repo_id, b.repo_id, a.n, b.n HAVING count(*) >= 2
)
SELECT repo_id, (row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, related_repo_id))::INT AS rank,
       related_repo_id, shared_fans, similarity
FROM related QUALIFY rank <= 5
"""

SHARED_COMMIT_REPOS = f"""
WITH {EVENTS},
holdings AS (
    SELECT repo_id, sha, count(*) OVER (PARTITION BY repo_id) AS n
    FROM (SELECT repo_id, unnest(commits).sha AS sha FROM clean WHERE event_type = 'PushEvent')
    WHERE repo_id IS NOT NULL AND sha IS NOT NULL GROUP BY repo_id, sha
)
SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared_commits, a.n AS commits_a, b.n AS commits_b,
       count(*) / least(a.n, b.n) AS containment
FROM holdings a JOIN holdings b ON a.sha = b.sha AND a.repo_id < b.repo_id GROUP BY a.repo_id, b.repo_id, a.n, b.n
"""

LOCKSTEP_STARS = f"""
WITH {_STARS}
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS repo_count,
       min(least(a.starred_at, b.starred_at)) AS first_at, max(greatest(a.starred_at, b.starred_at)) AS last_at
FROM first_stars a JOIN first_stars b ON a.repo_id = b.repo_id AND a.actor_id < b.actor_id
WHERE abs(date_sub('second', a.starred_at, b.starred_at)) <= 600
GROUP BY ALL HAVING count(*) >= 3
"""

HOUR_OF_WEEK_ACTIVITY = f"""
WITH {EVENTS}
SELECT *, event_count / sum(event_count) OVER (PARTITION BY is_bot) AS share
FROM (
    SELECT coalesce(ends_with(actor_login, '[bot]'), false) AS is_bot, isodow(event_at)::INT AS weekday,
           hour(event_at)::INT AS hour_of_day, count(*) AS event_count, count(DISTINCT actor_id) AS actor_count
    FROM timed GROUP BY ALL
)
"""

HOURLY_VOLUME_ANOMALIES = f"""
WITH {EVENTS},
hours AS (
    SELECT event_date + to_hours(unnest(range(24))) AS hour_start FROM (SELECT DISTINCT event_date FROM timed)
),
volumes AS (
    SELECT hour_start, count(event_at) AS event_count
    FROM hours LEFT JOIN timed ON date_trunc('hour', event_at) = hour_start GROUP BY hour_start
),
compared AS (
    SELECT *, CASE WHEN count(*) OVER baseline = 7 THEN avg(event_count) OVER baseline END AS expected,
           nullif(stddev_samp(event_count) OVER baseline, 0) AS spread
    FROM volumes
    WINDOW baseline AS (
        PARTITION BY hour(hour_start) ORDER BY hour_start
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT hour_start, event_count, expected, (event_count - expected) / spread AS z_score,
       coalesce(round(abs(z_score), 6) > 3, false) AS is_anomaly
FROM compared
"""

COMMITS_PER_PUSH_SPREAD = f"""
WITH {EVENTS},
pushes AS (
    SELECT event_date, num_commits, count(*) OVER (PARTITION BY event_date ORDER BY num_commits) AS no_larger,
           count(*) OVER (PARTITION BY event_date) AS n
    FROM timed WHERE event_type = 'PushEvent' AND num_commits IS NOT NULL
)
SELECT event_date, count(*) AS push_count, count(*) FILTER (num_commits = 0) AS empty_pushes,
       avg(num_commits) AS mean_commits, min(num_commits) FILTER (100 * no_larger >= 50 * n) AS p50,
       min(num_commits) FILTER (100 * no_larger >= 90 * n) AS p90,
       min(num_commits) FILTER (100 * no_larger >= 99 * n) AS p99, max(num_commits) AS max_commits
FROM pushes GROUP BY event_date
"""
