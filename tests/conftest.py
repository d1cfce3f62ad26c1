import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from quotelake.session import build_session

    session = build_session("local[4]", app_name="quotelake-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def responses_read(spark, monkeypatch):
    """Counts the responses that bar jobs read, again for each time they read them."""
    from quotelake import jobs

    read = spark.sparkContext.accumulator(0)
    plain = jobs._responses

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def counted(tables):
        responses = plain(tables)
        return responses.mapInArrow(count, responses.schema)

    monkeypatch.setattr(jobs, "_responses", counted)
    return read
