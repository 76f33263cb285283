"""Atomic commits across the tables in a folder.

New files are staged next to the tables. Only once all are complete is a manifest of renames written
and applied. A job that fails before that point changes nothing. If it is interrupted during the
renames, the next writer to one of its tables completes the commit.

Data written by earlier runs is never deleted. Replaced files are archived under
``_martkit/replaced``, where they can be restored, or purged to free up space.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from martkit.sources.catalog import refresh_tables_and_views
from martkit.sources.folders import (
    METADATA_DIR,
    Location,
    register_output,
    staging_folder,
)

# Jobs write several tables concurrently, so serialize their renames.
_COMMIT_LOCK = threading.RLock()


class AtomicCommit:
    """The renames that make up one commit. Target paths are relative to the output folder."""

    def __init__(self, staged_dir: Location):
        self._drafts = staged_dir
        self.moves: list[tuple[str, str | None]] = []

    def draft(self) -> Location:
        """Return a new staging path. It stays readable until the commit block exits."""
        return self._drafts / uuid.uuid4().hex

    def put(self, staged_path: Location, target: str) -> None:
        """Replace the target on commit with a staged path, or a path nested inside one."""
        self.moves.append(
            (target, staged_path.path.removeprefix(f"{self._drafts.path}/"))
        )

    def take_out(self, target: str) -> None:
        """Remove an existing file or folder on commit, without replacing it."""
        self.moves.append((target, None))

    def put_note(self, target: str, text: str = "") -> None:
        """Stage a small metadata file as part of the commit."""
        staged_path = self.draft()
        staged_path.write_text(text)
        self.put(staged_path, target)


@contextmanager
def changing(
    spark: SparkSession, folder: str, within: AtomicCommit | None = None
) -> Iterator[AtomicCommit]:
    """Yield a new commit that is applied on exit, or the enclosing commit ``within`` if given."""
    if within:
        yield within
        return
    root = Location(spark, folder)
    commit_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    commit_dir = root / f"{METADATA_DIR}/unfinished/{commit_id}"
    with staging_folder(spark, inside=f"{folder}/{METADATA_DIR}") as staging_root:
        staged_dir = Location(spark, f"{staging_root}/drafts")
        commit = AtomicCommit(staged_dir)
        yield commit
        if not commit.moves:
            return
        (staged_dir / "moves").write_text(json.dumps(commit.moves))
        staged_dir.move_to(commit_dir)
    _complete_commit(root, commit_dir, commit.moves)


def open_output(spark: SparkSession, folder: str, name: str) -> Location:
    """Register and return an output path, completing any interrupted commits that affect it."""
    root = Location(spark, folder)
    register_output(spark, (root / name).path)
    with _COMMIT_LOCK:
        for commit_dir in (root / f"{METADATA_DIR}/unfinished").children():
            moves = json.loads((commit_dir / "moves").read_text() or "[]")
            if any(f"{target}/".startswith(f"{name}/") for target, _ in moves):
                _complete_commit(root, commit_dir, moves)
    return root / name


def _complete_commit(
    root: Location, commit_dir: Location, moves: Sequence[Sequence[str | None]]
) -> None:
    """Apply a commit's pending renames. Safe to retry."""
    with _COMMIT_LOCK:
        for target, staged_path in moves:
            if staged_path and not (commit_dir / staged_path).exists():
                continue
            if (root / target).exists():
                (root / target).move_to(commit_dir / target)
            if staged_path:
                (commit_dir / staged_path).move_to(root / target)
        refresh_tables_and_views(
            root, {target.partition("/")[0] for target, _ in moves}
        )
        commit_dir.move_to(root / f"{METADATA_DIR}/replaced/{commit_dir.name}")
