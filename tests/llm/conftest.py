import pytest

from feedlake.llm.queries import multilingual_tokenizer
from feedlake.operators import joins
from feedlake.session import setting


@pytest.fixture(scope="session")
def tokenizer():
    return multilingual_tokenizer()


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate a corpus whose tables are too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
