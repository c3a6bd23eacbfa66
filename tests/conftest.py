import os
from pathlib import Path

import pytest

from termsight.session import build_session
from tests.messy import write_messy_copy
from tests.tiny_campus import write_tiny_campus

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("termsight tests", settings)


def sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the 75-student sample dataset."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to the 750-student sample dataset, which is large enough to evaluate a model."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(small_dir, tmp_path_factory) -> str:
    return write_messy_copy(small_dir, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def tiny_dir(spark, tmp_path_factory) -> str:
    return write_tiny_campus(tmp_path_factory.mktemp("tiny"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def staged_partitions(spark, configure, monkeypatch) -> list[int]:
    """Record each staged DataFrame's partition count, with 211 shuffle partitions and AQE coalescing disabled."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 211,
        }
    )
    partition_counts = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        staged = original_checkpoint(df)
        partition_counts.append(staged.rdd.getNumPartitions())
        return staged

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return partition_counts


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins, so even tiny inputs are partitioned and shuffled."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
