"""Fault injection that fails a job after a table's files are written but before they are committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from comove.sources import folders


@contextmanager
def stop_before_commit(table_name: str) -> Iterator[pytest.ExceptionInfo]:
    """Inject a failure into the next commit to ``table_name`` and assert that the ``with`` block raises."""
    original_write_marker = folders.write_marker

    def failing_write_marker(spark, path, content):
        if f"/{table_name}/version=" in path:
            raise OSError("stopped by the test")
        original_write_marker(spark, path, content)

    with mock.patch.object(
        folders, "write_marker", failing_write_marker
    ), pytest.raises(Exception, match="stopped by the test") as exc_info:
        yield exc_info
