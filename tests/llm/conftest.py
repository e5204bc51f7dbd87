import pytest

from tallymill.operators.joins import BROADCAST_BYTES_CONF, TASK_ROWS_CONF
from tests.conftest import settings


@pytest.fixture
def as_if_huge(spark):
    """Disable broadcast joins and treat keys with over 20 rows as skewed."""
    with settings(
        spark,
        {
            BROADCAST_BYTES_CONF: "0",
            TASK_ROWS_CONF: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield
