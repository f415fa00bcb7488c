import os
import uuid
from contextlib import contextmanager

import pytest

from tests.builders import make_edge_case_tables, write_tables
from tillcast.operators.skew import MIN_HOT_ROWS_SETTING
from tillcast.session import build_session
from tillcast.sources.files import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Above this limit Spark immediately evicts skipped stages, which ``traffic`` queries.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("tillcast-tests", **spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture
def eager_splitting(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(MIN_HOT_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_HOT_ROWS_SETTING)


@pytest.fixture
def settings(spark):
    """Set ``spark.sql.*`` options for the duration of one test."""
    conf_keys = []

    def set_sql_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            conf_keys.append(f"spark.sql.{name}")
            spark.conf.set(conf_keys[-1], value)

    yield set_sql_conf
    for name in conf_keys:
        spark.conf.unset(name)


@pytest.fixture
def traffic(spark):
    """Provide a function that runs an action and returns its input and shuffle write row counts."""
    sc = spark.sparkContext

    def measure_io(action) -> tuple[int, int]:
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        sc.setJobGroup(job_group, "measured by a test")
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        stages = list(map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids))
        return sum(s.inputRecords() for s in stages), sum(
            s.shuffleWriteRecords() for s in stages
        )

    return measure_io


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(params=["given", "awkward"])
def data_dir(request) -> str:
    """Return the path to the standard dataset, or to the edge-case one with skew splitting forced."""
    if request.param == "given":
        return request.getfixturevalue("small_data")
    request.getfixturevalue("eager_splitting")
    return request.getfixturevalue("awkward_data")


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Provide a context manager that simulates a crash after a write to a matching path."""

    @contextmanager
    def inject_failure(path_substring: str):
        def write_then_fail(rows, folder, file_format, **options):
            write_table(rows, folder, file_format, **options)
            if path_substring in folder:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr("tillcast.sources.versions.write_table", write_then_fail)
            yield

    return inject_failure


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
