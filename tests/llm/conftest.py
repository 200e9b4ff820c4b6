import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Small tables from rows, spread over a few partitions."""
    def build(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
