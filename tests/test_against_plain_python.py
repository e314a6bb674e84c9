"""Check queries over landed pages against the plain Python reference implementation."""

from functools import cache

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.plain_feeds import ReferenceFeeds

get_reference_feeds = cache(ReferenceFeeds)


@pytest.mark.parametrize(
    "name", [name for name in dir(ReferenceFeeds) if not name.startswith("_")]
)
def test_query_matches_python_reference(answers, name):
    assert_rows_equal(answers[name], getattr(get_reference_feeds(answers.path), name)())
