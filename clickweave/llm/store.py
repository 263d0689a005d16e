"""Files that workers write and read in the shared folder, on any file system
that Arrow can open by its address."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address (``file:///a``, ``s3://b/a``, ``/a``) and the path in it."""
    if address.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


def new_file(folder: str, suffix: str) -> str:
    """An address that no other attempt of any task uses. Only files that a
    finished attempt reports are ever read, so lost or repeated attempts do no harm."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def make_folder(address: str) -> str:
    store, path = open_store(address)
    store.create_dir(path, recursive=True)
    return address


def read_bytes(address: str) -> bytes:
    store, path = open_store(address)
    with store.open_input_file(path) as file:
        return file.read()


def write_bytes(address: str, data: bytes) -> None:
    store, path = open_store(address)
    with store.open_output_stream(path) as file:
        file.write(data)
