"""Small-file operations that Spark's readers and writers do not provide.

They use the session's Hadoop file systems, so any location that Spark can read is supported.
"""

import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory that may not exist yet. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._root)

    def exists(self, name: str = ".") -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._path(name))

    def is_file(self) -> bool:
        """Return whether the location is a single file."""
        return self._files.isFile(self._root)

    def names(self, subfolder: str = ".") -> Iterator[str]:
        """Yield the entry names in ``subfolder``, or nothing if it does not exist."""
        if self.exists(subfolder):
            for entry in self._files.listStatus(self._path(subfolder)):
                yield entry.getPath().getName()

    def _read_from(self, name: str, offset: int) -> bytes:
        stream = self._files.open(self._path(name))
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        return self._read_from(name, 0).decode()

    def parquet_schema(self, name: str = ".") -> pa.Schema:
        """Read the schema from a Parquet file's footer without triggering a Spark job."""
        footer_end = self._files.getFileStatus(self._path(name)).getLen() - 8
        footer_length = int.from_bytes(self._read_from(name, footer_end)[:4], "little")
        return pq.read_schema(
            io.BytesIO(self._read_from(name, max(footer_end - footer_length, 0)))
        )

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._finish(temp_name, name)

    def add_parquet(self, name: str, df: DataFrame) -> None:
        """Atomically write ``df`` as a plain Parquet folder, unless it already exists."""
        if not self.exists(name):
            temp_name = f"_draft-{uuid.uuid4().hex}"
            df.write.parquet(self._path(temp_name).toString())
            self._finish(temp_name, name)

    def deliver(self, name: str, df: DataFrame) -> None:
        """Publish ``df`` as Parquet files to a streaming source folder, once per ``name``.

        Files are staged in a hidden subfolder, which is kept as an idempotency marker.
        Retrying completes an interrupted delivery.
        """
        self.add_parquet(f"_{name}", df)
        for file in list(self.names(f"_{name}")):
            if file.endswith(".parquet") and not self.exists(file):
                self._finish(f"_{name}/{file}", file)

    def _finish(self, temp_name: str, name: str) -> None:
        target = self._path(name)
        if self._files.exists(target) or not self._files.rename(
            self._path(temp_name), target
        ):
            raise FileExistsError(target.toString())
