import duckdb
import pytest

from forgelake.cli import get_public_functions, run_command
from forgelake.llm import jobs, sql
from forgelake.sources.inputs import input_path
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("job", "statement", "name"),
    [
        (jobs.url_filter, sql.URL_VERDICTS_SQL, "pages"),
        (jobs.exact_dedup, sql.EXACT_DUPLICATES_SQL, "documents"),
    ],
    ids=["url_filter", "exact_dedup"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{input_path(sample_dir, name)}'"
        )
        expected = connection.sql(statement)
        result_df = job(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "verdicts")
    run_command(
        get_public_functions(jobs),
        [
            "exact_dedup",
            "--data",
            sample_dir,
            "--keep",
            "smallest",
            "--output",
            output_path,
        ],
    )
    output_rows = spark.read.parquet(output_path).collect()
    assert all(row.keep_id <= row.doc_id for row in output_rows) and not all(
        row.kept for row in output_rows
    )
