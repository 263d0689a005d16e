import os
from collections import Counter

import pytest

from clickweave.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = build_session("local[4]", app_name="clickweave-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(checkpoints),
        "spark.sql.warehouse.dir": str(warehouse),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """The smallest sample of the input tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def bag(rows):
    """Rows as a multiset of tuples, for order-insensitive comparison."""
    return Counter(tuple(r) for r in rows)


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")
