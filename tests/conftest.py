import os

import pytest

from courtform.operators.ordering import MIN_SLICE_ROWS_SETTING
from courtform.runtime import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so run the tests in one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that small tables exercise the code path that splits long histories."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame with the schema of one of the input tables."""
    return lambda table_name, rows: spark.createDataFrame(
        samples.make_arrow_table(table_name, rows)
    )


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory):
    return samples.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return samples.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def crawled_dataset():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
