"""DuckDB reference queries over the input tables. The tests compare their results with those of the bronze jobs."""

from forgelake.functions.sql import timestamp_sql, leading_date_sql

_IS_BLANK = r"regexp_full_match(line_text, '[ \t]*')"

_LINES = """
lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
    FROM bronze_lines WHERE NOT ends_with(file_name, '.placeholder')
)"""


def _integer_sql(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '{path}' AS BIGINT) END"


def _text_sql(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN doc ->> '{path}' END"


def _type_mismatch_sql(allowed_types: str, *paths: str) -> str:
    return " OR ".join(
        f"json_type(doc, '$.{path}') NOT IN ('NULL', {allowed_types})" for path in paths
    )


# CTEs that select and flatten the lines that are JSON objects.
RECORDS = f"""{_LINES},
records AS (
    SELECT file_name, {_text_sql("$.id")} AS event_id, {_text_sql("$.type")} AS event_type,
           {_integer_sql("$.actor.id")} AS actor_id, {_text_sql("$.actor.login")} AS actor_login,
           {_text_sql("$.actor.display_login")} AS actor_display_login,
           {_integer_sql("$.repo.id")} AS repo_id, {_text_sql("$.repo.name")} AS repo_name,
           {_text_sql("$.created_at")} AS event_time,
           CASE WHEN json_type(doc, '$.public') = 'BOOLEAN' THEN (doc ->> '$.public') = 'true' END AS is_public,
           {_integer_sql("$.payload.push_id")} AS push_id,
           CASE WHEN json_type(doc, '$.payload.commits') = 'ARRAY'
                THEN json_array_length(doc, '$.payload.commits')::INT END AS num_commits
    FROM lines WHERE json_type(doc) = 'OBJECT'
)"""

BRONZE_INVENTORY = """
SELECT blob_name AS path, string_split(blob_name, '/')[-1] AS file_name, size_bytes AS length,
       size_bytes / 1048576 AS size_mb
FROM blob_listing WHERE starts_with(blob_name, 'bronze/') AND NOT ends_with(blob_name, '.placeholder')
"""

BRONZE_SUMMARY = f"""
SELECT count(*) AS file_count, coalesce(sum(length), 0) / 1048576 AS total_size_mb FROM ({BRONZE_INVENTORY})
"""

LAYER_SUMMARY = """
SELECT layer, count(blob_name) > 0 AS present,
       count(*) FILTER (NOT ends_with(blob_name, '.placeholder')) AS file_count,
       coalesce(sum(size_bytes) FILTER (NOT ends_with(blob_name, '.placeholder')), 0) / 1048576 AS total_size_mb
FROM (VALUES ('bronze'), ('silver'), ('gold')) layers(layer)
LEFT JOIN blob_listing ON starts_with(blob_name, layer || '/')
GROUP BY layer
"""

LANDING_MANIFEST_COVERAGE = r"""
WITH hours AS (
    SELECT start, strftime(start, '%Y-%m-%d-') || hour(start) AS stem
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-02-12', INTERVAL 1 HOUR) hours(start)
)
SELECT stem || '.json.gz' AS file_name, start::DATE AS file_date, hour(start)::INT AS file_hour,
       count(blob_name) AS file_count, coalesce(sum(b.size_bytes), 0)::BIGINT AS size_bytes,
       coalesce(sum(b.size_bytes), 0) = 0 AS needs_download
FROM hours LEFT JOIN blob_listing b ON regexp_extract(blob_name, '^bronze/([0-9-]+)(_[0-9]+)?\.json$', 1) = stem
GROUP BY start, stem
"""

BRONZE_PREVIEW = f"""
WITH {_LINES}
SELECT file_name, line_no, left(line_text, 100) AS preview
FROM (SELECT * FROM lines WHERE file_name = (SELECT min(file_name) FROM lines) ORDER BY line_no LIMIT 3)
WHERE NOT {_IS_BLANK}
"""

BRONZE_VERIFY = f"""
WITH {_LINES}
SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes, size_bytes / 1048576 AS size_mb,
       count(*) AS line_count, count(*) FILTER ({_IS_BLANK}) AS blank_lines,
       count(*) FILTER (json_type(doc) = 'OBJECT') AS object_lines,
       line_count - blank_lines - object_lines AS bad_lines, bad_lines = 0 AND object_lines > 0 AS is_valid
FROM lines GROUP BY file_name
"""

BRONZE_QUARANTINE = f"""
WITH {_LINES}
SELECT file_name, line_no,
       CASE WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN {_type_mismatch_sql("'OBJECT'", "actor", "repo", "payload")}
              OR {_type_mismatch_sql("'VARCHAR'", "id", "type", "created_at")}
              OR {_type_mismatch_sql("'BIGINT', 'UBIGINT'", "actor.id", "repo.id", "payload.push_id")}
              OR {_type_mismatch_sql("'BOOLEAN'", "public")}
              OR {_type_mismatch_sql("'ARRAY'", "payload.commits")} THEN 'wrong_type'
            WHEN (doc ->> '$.id') IS NULL THEN 'no_id'
            WHEN (doc ->> '$.created_at') IS NULL THEN 'no_time'
            WHEN {timestamp_sql("(doc ->> '$.created_at')")} IS NULL THEN 'bad_time' END AS reason,
       line_text
FROM lines WHERE NOT {_IS_BLANK} AND reason IS NOT NULL
"""

INFER_EVENT_SCHEMA = rf"""
WITH {_LINES},
nodes AS (
    SELECT file_name, line_no,
           replace(regexp_replace(substr(node.fullkey, 3), '\[\d+\]', '[]', 'g'), '"', '') AS path,
           CASE WHEN node.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(node.type)
                WHEN node.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS kind
    FROM (SELECT * FROM lines WHERE json_type(doc) = 'OBJECT'), json_tree(doc) node
    WHERE node.fullkey <> '$'
)
SELECT path, kind AS json_type, count(DISTINCT (file_name, line_no)) AS record_count,
       min({leading_date_sql("file_name")}) AS first_date,
       count(*) FILTER (kind <> 'null') OVER (PARTITION BY path) > 1 AS mixed
FROM nodes GROUP BY path, kind
"""

BRONZE_COMPACTION = f"""
WITH {_LINES}
SELECT {leading_date_sql("file_name")} AS file_date, count(DISTINCT file_name) AS source_files,
       count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
       least(source_files, ceil(size_bytes / (512 * 1048576)))::BIGINT AS compacted_files
FROM lines GROUP BY file_date
"""
