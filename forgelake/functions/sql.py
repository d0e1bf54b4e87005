"""DuckDB expressions shared by the jobs' reference queries."""


def timestamp_sql(expr: str) -> str:
    """Build SQL that strictly parses a string as a UTC timestamp, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' "
        f"THEN TRY_CAST(left({expr}, 19) AS TIMESTAMP) END"
    )


def leading_date_sql(expr: str) -> str:
    """Build SQL that parses a string's date prefix, yielding null if it is invalid."""
    pattern = r"^\d{4}-\d\d-\d\d"
    return (
        f"CASE WHEN regexp_matches({expr}, '{pattern}') AND {expr} >= '0001' "
        f"THEN TRY_CAST(left({expr}, 10) AS DATE) END"
    )


def file_hour_sql(file_name: str) -> str:
    """Build SQL that parses a file name's date and hour prefix as a timestamp, yielding null if it is invalid."""
    hour = f"TRY_CAST(regexp_extract({file_name}, '^.{{10}}-([0-9]|1[0-9]|2[0-3])[_.]', 1) AS BIGINT)"
    return f"({leading_date_sql(file_name)} + to_hours({hour}))"
