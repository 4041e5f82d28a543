import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from eventflow.session import get_session

    scratch = tempfile.mkdtemp(prefix="eventflow-test-")
    session = get_session("local[4]", "eventflow-tests", shuffle_partitions=8,
                          extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                 "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                 "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
