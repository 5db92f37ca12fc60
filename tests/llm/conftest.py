"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since these tests run hundreds of shuffles of a few rows each."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the optimized logical plan of each ``DataFrameWriter.parquet`` call in the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
