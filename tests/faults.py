"""Fault injection for simulating a job crash just before a commit."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from poolgauge.sources.filesystem import Location


@contextmanager
def stopping_before(path: str) -> Iterator[None]:
    """Inject and expect a failure after the files for `path` are written but before they are committed."""
    original_create = Location.create
    original_move_to = Location.move_to

    def create_or_fail(location: Location, text: str = "") -> None:
        if re.match(
            rf"{re.escape(path)}/([^/]+/)?_done/", location.hadoop_path.toString()
        ):
            raise OSError("stopped for the test")
        original_create(location, text)

    def move_or_fail(location: Location, target: Location) -> None:
        if (
            target.hadoop_path.toString() == path
            and "/draft-" in location.hadoop_path.toString()
        ):
            raise OSError("stopped for the test")
        original_move_to(location, target)

    with (
        patch.object(Location, "create", create_or_fail),
        patch.object(Location, "move_to", move_or_fail),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield
