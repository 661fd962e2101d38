import os
from collections import Counter
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, settings

from gridledger.session import start_session
from gridledger.sources.warehouse import Warehouse

settings.register_profile(
    "spark",
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = start_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse", buckets=2)


@pytest.fixture
def count_rows(spark):
    """Return a helper that counts a callable's Spark jobs and rows read, shuffled and written."""
    sc = spark.sparkContext

    def collect_metrics(job) -> Counter:
        group_id, metrics = uuid4().hex, Counter()
        sc.setJobGroup(group_id, "counted")
        try:
            job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = list(map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id)))
        metrics["jobs"] = len(jobs)
        stage_ids = {stage_id for info in jobs for stage_id in info.stageIds}
        # Spark evicts skipped stages from its status store first; they processed no rows.
        for stage_id in filter(tracker.getStageInfo, stage_ids):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
                written=stage.outputRecords(),
            )
        return metrics

    return collect_metrics


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
