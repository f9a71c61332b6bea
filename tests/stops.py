"""Fault injection helpers that interrupt a job just before it publishes a table version."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from viewledger.sources.files import Location


class Stopped(Exception):
    """Raised to simulate a failure partway through a job."""


@contextmanager
def stop_before_publishing(table: str, version: int | None = None) -> Iterator[None]:
    """Fail a job after it writes a table's data but before it publishes the version manifest."""
    original_publish = Location.publish_text

    def publish_or_fail(directory: Location, name: str, text: str) -> None:
        if Path(directory.path).parent.name == table and version in (
            None,
            int(Path(name).stem),
        ):
            raise Stopped
        original_publish(directory, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_text", publish_or_fail)
        yield


def list_published_versions(warehouse_dir: str) -> set[Path]:
    """Return the manifest paths of all published table versions in a warehouse."""
    return set(Path(warehouse_dir).glob("*/versions/*.json"))
