"""Fault injection helpers for simulating crashes and corrupt files."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def delete_last_checkpoint_commit(root: str | Path) -> None:
    """Delete the latest commit of each checkpoint under root, simulating a crash between a batch's write and commit."""
    for commits_dir in Path(root).rglob("commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def stopping(
    target: object, method_name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash before or after the nth call to a method, and assert that the block fails with it."""
    original = getattr(target, method_name)
    lock = threading.Lock()
    calls = []

    def crashing_wrapper(*args, **kwargs):
        with lock:
            calls.append(args)
            should_crash = len(calls) == call
        result = original(*args, **kwargs) if after or not should_crash else None
        if should_crash:
            raise SimulatedCrash("stopped for the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(target, method_name, crashing_wrapper)
        yield


@contextmanager
def unreadable(path: Path) -> Iterator[None]:
    """Temporarily corrupt a file so that any scan of it inside the block fails."""
    original_bytes = path.read_bytes()
    path.write_bytes(b"junk")
    yield
    path.write_bytes(original_bytes)
