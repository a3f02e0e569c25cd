"""Test helpers: DataFrame builders, assertions and single-node reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.frames")
