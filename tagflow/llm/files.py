"""Binary files written by tasks into a shared folder.

A task writes under a name no other attempt uses and returns that name; readers follow the
returned names only. A task that runs again after a lost executor therefore leaves at most a
file that nothing refers to.
"""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs


def _resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri) if ":" in uri.split("/")[0] else (pafs.LocalFileSystem(), uri)


def create(folder: str, stem: str, suffix: str):
    """Open a new file in ``folder`` for writing; returns it with its full name."""
    system, path = _resolve(folder)
    system.create_dir(path, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    return system.open_output_stream(f"{path}/{name}"), f"{folder}/{name}"


def open_stream(uri: str):
    system, path = _resolve(uri)
    return system.open_input_stream(path)


def open_random(uri: str):
    system, path = _resolve(uri)
    return system.open_input_file(path)
