"""Files that tasks write and read in a shared folder, named by a path or URI."""

from __future__ import annotations

from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop's form ``file:/folder`` is understood."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def checksum_mask(value: int) -> int:
    """Masked checksum, so that a checksum of data that holds checksums stays meaningful."""
    return (((value >> 15) | (value << 17)) + 0xA282EAD8) & 0xFFFFFFFF
