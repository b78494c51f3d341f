import pytest


@pytest.fixture(autouse=True)
def uneven_partitions(configure):
    """Disable AQE partition coalescing, since a single shuffle partition would hide misrouted rows."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
