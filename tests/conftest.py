import itertools
import sys

import pytest

from tests.messy import generate_messy_tables
from tests.support import write_tables
from visitledger.session import build_session
from visitledger.sources.run_log import RunLog

# The tests run thousands of tiny jobs, so tune the JVM for startup time over peak throughput.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=vfork"] if sys.platform == "linux" else []),
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return a source directory of tables with nulls, blanks, duplicate rows and duplicate keys."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def source(tmp_path):
    """Return a factory that writes the given rows per table to a new source directory."""
    counter = itertools.count()
    return lambda **tables: write_tables(tmp_path / f"source-{next(counter)}", **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_before_recording(monkeypatch):
    """Return a function that injects a one-time failure into ``RunLog.record``.

    The first step whose log path contains the given substring runs, then fails before it is logged.
    """

    def inject_failure(path_substring):
        original_record = RunLog.record

        def fail_once(run_log, step, facts):
            if path_substring not in run_log._path(step):
                return original_record(run_log, step, facts)
            monkeypatch.setattr(RunLog, "record", original_record)
            raise InterruptedError("stopped for the test")

        monkeypatch.setattr(RunLog, "record", fail_once)

    return inject_failure
