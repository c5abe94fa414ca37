"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request):
    """Run a test on both the broadcast (small-table) and shuffle (large-table) code paths."""
    if request.param == "shuffled":
        request.getfixturevalue("as_on_a_cluster")
    return request.param
