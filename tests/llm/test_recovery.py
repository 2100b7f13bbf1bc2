"""Tests that results are independent of task retries, row order and join strategy."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gatesight.llm import queries
from tests.support import force_skew_handling, assert_same_rows


@pytest.mark.parametrize(
    "query",
    [queries.packed_documents, queries.nearest_neighbours, queries.benchmark_leaks],
)
def test_task_retries_and_salted_joins_preserve_results(
    spark, sample_data, monkeypatch, query
):
    data_dir = str(sample_data / "sf0.001")
    original_read = queries.read
    expected = query(spark, data_dir).toArrow()

    @F.arrow_udf("bigint")
    def fail_first_attempt(ids: pa.Array) -> pa.Array:
        task_context = TaskContext.get()
        if task_context.partitionId() == 0 and task_context.attemptNumber() == 0:
            raise OSError("lost by the test")
        return ids

    def read_with_injected_failure(*args):
        df = original_read(*args).repartition(3)
        return df.withColumn(df.columns[0], fail_first_attempt(df.columns[0]))

    monkeypatch.setattr(queries, "read", read_with_injected_failure)
    with force_skew_handling(spark):
        assert_same_rows(query(spark, data_dir), expected)
