"""Files that tasks read and write themselves in the folder a cluster shares."""

from __future__ import annotations

import pyarrow as pa

from quorum.sources.storage import file_system


def create(path: str) -> pa.NativeFile:
    """A stream to a new file; its folder is made if needed."""
    fs, name = file_system(path)
    fs.create_dir(name.rpartition("/")[0])
    return fs.open_output_stream(name)


def open_to_read(path: str) -> pa.NativeFile:
    """A file that can be read from any position."""
    fs, name = file_system(path)
    return fs.open_input_file(name)
