from __future__ import annotations

import pytest

from caseloom.llm.corpus import BROADCAST_VALUES_SETTING
from tests.conftest import LARGE_INPUT_SETTINGS


@pytest.fixture(params=["small", "large"])
def any_corpus_size(request: pytest.FixtureRequest, configure) -> None:
    """Run a test twice: with default settings, and with large-corpus shuffles and salting."""
    configure(
        {**LARGE_INPUT_SETTINGS, BROADCAST_VALUES_SETTING: "-1"}
        if request.param == "large"
        else {}
    )
