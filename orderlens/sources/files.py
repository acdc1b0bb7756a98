"""Single files read and written inside tasks, in any folder that Spark accepts."""

from __future__ import annotations

import functools
import re

from pyarrow import fs

# Hadoop's names of a storage, and what Arrow calls it. Databricks mounts its file system on every machine.
SCHEMES = {r"^s3[an]://": "s3://", r"^dbfs:/+": "/dbfs/", r"^file:/+": "/"}


def arrow_address(folder: str) -> str:
    """The address under which Arrow finds a folder that Spark was given."""
    for pattern, scheme in SCHEMES.items():
        folder = re.sub(pattern, scheme, folder)
    return folder


@functools.lru_cache(maxsize=8)
def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path there."""
    return fs.FileSystem.from_uri(arrow_address(folder))
