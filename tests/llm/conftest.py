"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import NO_BROADCAST_CONF
from tests.support import configured


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test twice, with broadcast joins enabled and disabled."""
    with configured(spark, NO_BROADCAST_CONF if request.param == "shuffled" else {}):
        yield
