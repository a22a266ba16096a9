"""Tables and plain files in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
from collections import OrderedDict

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from barwise.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The URI of a folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root if ':' in root else 'file://' + root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as a table, so later steps neither recompute nor lose them.

    Unlike a checkpoint, the table keeps only the columns that a reader needs and
    tells the planner its size.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_arrays(uri: str, arrays: list[np.ndarray]) -> None:
    """Write the arrays one after another; the file appears under its name only when whole."""
    files, path = fs.FileSystem.from_uri(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex[:8]}"
    with files.open_output_stream(part) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).data.cast("B") if len(array) else b"")
    files.move(part, path)


def read_array(uri: str, kind: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the folder is mounted, else read."""
    files, path = fs.FileSystem.from_uri(uri)
    if not files.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)


class HeldFiles:
    """Flat files that a worker reads again and again.

    Mapped files cost no memory of their own.  Of those that had to be read, the ones used
    last are held, up to ``limit`` bytes.
    """

    def __init__(self, limit: int = 64 << 20):
        self.limit, self.size = limit, 0
        self.arrays: OrderedDict[tuple[str, str], np.ndarray] = OrderedDict()

    def get(self, uri: str, kind: str) -> np.ndarray:
        key = uri, kind
        if key in self.arrays:
            self.arrays.move_to_end(key)
            return self.arrays[key]
        array = read_array(uri, kind)
        # A mapped file counts as a page, so that their number is bounded too.
        self.arrays[key] = array
        self.size += self._cost(array)
        while self.size > self.limit and len(self.arrays) > 1:
            self.size -= self._cost(self.arrays.popitem(last=False)[1])
        return array

    @staticmethod
    def _cost(array: np.ndarray) -> int:
        return 4096 if isinstance(array, np.memmap) else max(array.nbytes, 4096)
