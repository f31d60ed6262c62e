import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Mimic a cluster with multiple shuffle partitions and no auto-broadcast, keeping the count low for speed."""
    configure({"shuffle.partitions": "3", "autoBroadcastJoinThreshold": "-1"})
