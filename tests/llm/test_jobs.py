import duckdb
import pytest

from forecourt.llm import jobs, jobs_sql
from forecourt.llm.__main__ import main
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.substring_dedup, jobs_sql.SUBSTRING_DEDUP),
        (jobs.minhash_dedup, jobs_sql.MINHASH_DEDUP),
    ],
    ids=["substring_dedup", "minhash_dedup"],
)
def test_job_matches_reference_sql(spark, medium, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium}/documents.parquet").create_view("documents")
        assert_same_rows(job(spark, medium), connection.sql(sql).to_arrow_table())


def test_cli_runs_corpus_job(spark, small, out):
    main(["html_extraction", "--data", small, "--save", out])
    assert (
        spark.read.parquet(out).count()
        == jobs.read_corpus(spark, small, "pages").count()
    )
