import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Keep small tables in multiple shuffle partitions, like large ones, to expose partition boundary bugs."""
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, shuffle_conf):
        yield
