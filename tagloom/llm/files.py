"""Files that tasks write and read themselves in a folder shared by the cluster."""

from __future__ import annotations

import io
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


@contextmanager
def writing(path: str) -> Iterator[io.IOBase]:
    """A new file that gets its name when it is complete, so a repeated task replaces it whole."""
    system, name = _open(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    part = f"{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(part, compression=None) as out:
        yield out
    system.move(part, name)


def reading(path: str) -> io.IOBase:
    system, name = _open(path)
    return system.open_input_stream(name, compression=None)


def save_arrays(path: str, **arrays: np.ndarray) -> None:
    """One file per array, below the folder ``path``."""
    for name, array in arrays.items():
        with writing(f"{path}/{name}.npy") as out:
            held = io.BytesIO()
            np.save(held, array)
            out.write(held.getbuffer())


def map_array(path: str, name: str) -> np.ndarray:
    """An array of :func:`save_arrays`, mapped into memory; from a remote store it is fetched first."""
    system, file = _open(f"{path}/{name}.npy")
    if isinstance(system, fs.LocalFileSystem):
        return np.load(file, mmap_mode="r")
    with tempfile.NamedTemporaryFile() as copy:
        with system.open_input_stream(file, compression=None) as source:
            while block := source.read(1 << 24):
                copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")  # the mapping outlives the name
