import os

import pytest


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the sample corpus (about 1,000 documents)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
