"""File operations not provided by DataFrame readers and writers, on any file system Spark is configured for."""

import uuid
from typing import ClassVar, Self

from pyspark.sql import SparkSession


class Location:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path, self._spark = path, spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def children(self) -> list[str]:
        """Return the child paths of this folder, or an empty list if it does not exist."""
        return [f"{self.path}/{name}" for name in self.names()]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def sql(self) -> str:
        """Return the URI as an escaped SQL string literal."""
        return "'" + self.uri().replace("\\", "\\\\").replace("'", "\\'") + "'"

    def text(self) -> str:
        """Read the entire file as a string. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with(self, text: str) -> None:
        """Atomically create a small file containing ``text``. The path must not already exist."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self.path)

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        self._files.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Rename this file or folder to ``path``, which must not already exist."""
        target = self._new_path(path)
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"Could not move {self.path} to {path}.")

    def touch(self) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._path)


class NewFolder(Location):
    """A newly created, uniquely named folder. These are the only paths this module can delete.

    When used as a context manager, the folder is removed if the block raises an exception.
    """

    _made_here: ClassVar[dict[str, "NewFolder"]] = {}

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = f"tierlens-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.make_folder()
        self._made_here[self.name] = self

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type:
            self.remove()

    @classmethod
    def remove_if_made_here(cls, name: str) -> bool:
        """Remove the named folder if this application created it, and return whether it was removed."""
        folder = cls._made_here.get(name)
        if folder:
            folder.remove()
        return folder is not None

    def remove(self) -> None:
        """Remove the folder and its contents."""
        self._files.delete(self._path, True)
        self._made_here.pop(self.name, None)

    def remove_at_exit(self) -> None:
        """Remove the folder and its contents when the application exits."""
        self._files.deleteOnExit(self._path)
