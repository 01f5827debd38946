import pytest

from epiloom.llm.tasks import BATCH_BYTES_SETTING


@pytest.fixture(autouse=True)
def small_batches(settings):
    """Lower the batch size so that even small test inputs span multiple Arrow batches."""
    settings({BATCH_BYTES_SETTING: "100000", "spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def corpus_dir(tables) -> str:
    return str(tables / "sf0.001")
