from collections.abc import Iterator

import pytest

from hireledger.scaling.lookups import BROADCAST_LIMIT_SETTING
from tests.settings import NO_BROADCAST, with_settings


@pytest.fixture
def nothing_is_small(spark) -> Iterator[None]:
    """Disable size-based broadcasts so every join is planned as it would be on a large corpus."""
    with with_settings(spark, NO_BROADCAST | {BROADCAST_LIMIT_SETTING: "-1"}):
        yield
