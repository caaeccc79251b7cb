"""Binary files that tasks write to and read from a shared folder.

Tasks name each file after a fresh random id and report it in the rows they return. Only
the files named in those rows belong to a result, so a task that Spark runs again, or
twice, never leaves half a file in it.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def new_file(folder: str, suffix: str) -> str:
    """A path in ``folder``, which is made if need be, that no other attempt uses."""
    system, inner = _located(folder)
    system.create_dir(inner, recursive=True)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def open_output(path: str):
    system, inner = _located(path)
    return system.open_output_stream(inner, compression=None)


def open_input(path: str):
    system, inner = _located(path)
    return system.open_input_file(inner)
