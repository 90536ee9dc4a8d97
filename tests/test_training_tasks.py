"""Tests that the classifier trains on all rows in bounded-size partitions, regardless of input file layout."""

from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import spark_partition_id

from tests import made_up
from tests.support import column
from tillwatch.plans import report, satisfaction
from tillwatch.runtime import get_shared_dir

ROWS_PER_TASK = 200
LABELLED_CUSTOMERS = made_up.generate_customers(1000) + [made_up.make_customer()] * 500
QUERIES = [
    satisfaction.fill_missing_satisfaction,
    satisfaction.satisfaction_fit,
    report.score_customer_export,
    satisfaction.stream_satisfaction_predict,
]


@pytest.fixture(scope="module")
def one_file_dir(tmp_path_factory) -> str:
    """Write test tables with all customers in a single file, a third of them duplicates of one row."""
    unlabelled_customers = [
        row | {"satisfaction_level": None}
        for row in made_up.generate_customers(20, seed=1)
    ]
    tables = made_up.edge_case_tables() | {
        "customer_records": LABELLED_CUSTOMERS + unlabelled_customers
    }
    return made_up.write_tables(tmp_path_factory.mktemp("one-file"), **tables)


@pytest.fixture
def task_sizes(monkeypatch) -> list[int]:
    """Record the row count of each partition passed to ``LogisticRegression.fit``."""
    partition_sizes = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, train_df):
        partition_sizes.extend(
            column(train_df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    return partition_sizes


def use_small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(
        "tillwatch.models.satisfaction.ROWS_PER_TASK", ROWS_PER_TASK, raising=False
    )


@pytest.mark.parametrize("query", QUERIES)
def test_training_on_single_file_uses_all_rows_in_bounded_partitions(
    spark, one_file_dir, task_sizes, monkeypatch, query
):
    use_small_tasks(monkeypatch)
    assert query(spark, one_file_dir).count()
    assert sum(task_sizes) == len(LABELLED_CUSTOMERS)
    assert max(task_sizes) <= ROWS_PER_TASK


def test_partition_size_does_not_affect_predictions(spark, one_file_dir, monkeypatch):
    def collect_predictions() -> list:
        rows = (
            satisfaction.fill_missing_satisfaction(spark, one_file_dir)
            .orderBy("customer_id")
            .collect()
        )
        return [value for row in rows for value in row]

    single_partition_predictions = collect_predictions()
    use_small_tasks(monkeypatch)
    assert collect_predictions() == pytest.approx(
        single_partition_predictions, abs=1e-8
    )


def test_training_removes_temp_files_and_preserves_session_config(
    spark, one_file_dir, monkeypatch
):
    use_small_tasks(monkeypatch)
    original_conf = spark.conf.getAll
    satisfaction.fill_missing_satisfaction(spark, one_file_dir)
    assert spark.conf.getAll == original_conf
    assert not list(Path(get_shared_dir(spark)).glob("examples-*"))
