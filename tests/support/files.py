"""Helpers for inspecting table files without Spark and injecting job failures."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from cellmart.sources.folders import Folder
from cellmart.sources.table import Snapshot, TableSpec


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


def local(path: str) -> Path:
    """Convert a local Hadoop path to a filesystem path."""
    return Path(path.removeprefix("file:"))


def list_data_files(snapshot: Snapshot) -> set[Path]:
    """Return the Parquet data files of a snapshot."""
    root = local(snapshot.table.data_path)
    return {
        file
        for folder in snapshot.folders
        for file in (root / folder).iterdir()
        if file.suffix == ".parquet"
    }


@contextmanager
def stopping_before_commit(spec: TableSpec, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing a table's files and committing them, and assert that the job fails.

    The first ``after`` commits to that table succeed.
    """
    original_create_json = Folder.create_json
    allowed_commits = iter(range(after))

    def create_json_or_fail(folder: Folder, name: str, content: object) -> None:
        if (
            folder.path.endswith(f"/{spec.name}")
            and next(allowed_commits, None) is None
        ):
            raise SimulatedFailure("stopped before the commit")
        original_create_json(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped before the commit"
    ):
        patch.setattr(Folder, "create_json", create_json_or_fail)
        yield
