import os
from pathlib import Path

import pytest

from shelfgauge.llm import staging
from shelfgauge.llm.tokenization import DEFAULT_MODEL, Tokenizer
from tests.support.settings import configured


@pytest.fixture(scope="session")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="session")
def tokenizer(spark, model_file):
    return Tokenizer(spark, str(model_file))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to simulate large tables."""
    conf = {
        staging.BROADCAST_BYTES.setting: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, conf):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")
