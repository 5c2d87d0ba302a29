"""Fault injection that stops a job after a batch is written but before it is published."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from lodgelens.runtime.folders import Folder


class Stopped(Exception):
    pass


@contextmanager
def stopped_at_publication(number: int) -> Iterator[None]:
    """Raise ``Stopped`` instead of publishing on publish attempt ``number`` (1-based)."""
    original_publish = Folder.publish_as
    attempts = count(1)

    def publish_or_raise(folder: Folder, target: Folder) -> None:
        if next(attempts) == number:
            raise Stopped
        original_publish(folder, target)

    with patch.object(Folder, "publish_as", publish_or_raise):
        yield
