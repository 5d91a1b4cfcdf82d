"""Test corpus queries against their reference SQL and check their physical plans."""

import re

import duckdb
import pytest

from tests.comparison import assert_same_table
from windrow.llm import queries, statements


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_components", "common_line_removal", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, sample_folder, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'"
        )
    expected = connection.sql(getattr(statements, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, sample_folder).toArrow(), expected)


def test_licence_scan_uses_no_shuffle_or_python_udf(spark, sample_folder, capsys):
    matches = queries.licence_matches(spark, sample_folder)
    matches.explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
    assert matches.where("licence = 'MIT' AND dice = 1").count() > 0


def test_quality_filter_keeps_high_quality_sample_documents(spark, sample_folder):
    labels = spark.read.parquet(f"{sample_folder}/labels.parquet")
    evaluated = queries.quality_verdicts(spark, sample_folder).where("NOT base_failed")
    labelled = (
        evaluated.join(labels, "doc_id")
        .where("stratum = 'en'")
        .selectExpr("quality", "int(kept)")
    )
    pass_rates = dict(labelled.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.1
