"""WARC records in streams, and the files that tasks keep them in."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import NativeFile, fs

RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 16 * 2**20


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as it stands, and its fields by lower-case name; None at the end."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"Expected a WARC record, not {line[:40]!r}.")
    head, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        head += line
        if not line or len(head) > _MAX_HEADER_BYTES:
            raise ValueError("A WARC header has no end.")
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A WARC record has no Content-Length.")
    return bytes(head + line), fields


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """The content of the record whose header was just read, a piece at a time."""
    left = int(fields["content-length"])
    while left:
        if not (piece := stream.read(min(left, _CHUNK_BYTES))):
            raise ValueError("A WARC record is cut off.")
        left -= len(piece)
        yield piece


def open_file(path: str) -> NativeFile:
    """A file for reading at any offset."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """A file that gets its name only once it is whole, so a task can die or run twice."""
    file_system, location = _resolve_filesystem(path)
    folder = location.rpartition("/")[0]
    file_system.create_dir(folder)
    attempt = f"{folder}/_attempt-{uuid.uuid4().hex}"
    with file_system.open_output_stream(attempt, None, _CHUNK_BYTES) as stream:
        yield stream
    file_system.move(attempt, location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a full path as Hadoop writes it, which is not escaped."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
