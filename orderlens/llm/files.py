"""Binary files in the shared folder, written and read inside tasks."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import NativeFile

from orderlens.sources.files import file_store


def create(folder: str, number: int, suffix: str) -> tuple[str, NativeFile]:
    """A new file for one task attempt: its name and an open stream.

    Names differ between attempts, so a repeated task never touches the file
    of another; only names that a finished task reports are read later.
    """
    store, root = file_store(folder)
    store.create_dir(root, recursive=True)
    name = f"part-{number:06d}-{uuid.uuid4().hex[:12]}.{suffix}"
    return name, store.open_output_stream(posixpath.join(root, name), compression=None)


def open_file(folder: str, name: str) -> NativeFile:
    """A file open for reads at any position."""
    store, root = file_store(folder)
    return store.open_input_file(posixpath.join(root, name))
