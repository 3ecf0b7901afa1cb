"""Binary files in the shared folder, written and read by tasks wherever they run.

Paths may name any store that pyarrow knows (file, hdfs, s3, gs). A task writes under a name of its
own, and only the names that finished tasks return are read, so a task may be run again at any time.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/", 1)[0] else (fs.LocalFileSystem(), path)


def new_file(folder: str, suffix: str) -> str:
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def write_file(path: str, content: bytes) -> None:
    store, name = _store(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name) as out:
        out.write(content)


def read_part(path: str, start: int = 0, length: int | None = None) -> bytes:
    store, name = _store(path)
    with store.open_input_file(name) as file:
        return file.read_at(file.size() - start if length is None else length, start)


def file_size(path: str) -> int:
    store, name = _store(path)
    return store.get_file_info(name).size
