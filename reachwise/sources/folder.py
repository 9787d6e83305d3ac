"""Path abstraction for Hadoop-compatible file systems."""

from pyspark.sql import SparkSession


class Folder:
    """A path with file system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> "Folder":
        """Return this folder with a fully qualified URI, for readers with no default file system."""
        return Folder(self.spark, self._files.makeQualified(self._location).toString())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._location).getLength()

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._location).getModificationTime()

    def touch(self) -> None:
        """Create an empty file at this path, failing if it already exists."""
        self._files.create(self._location, False).close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file at this path."""
        stream = self._files.create(self._location, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make(self, name: str) -> "OwnedFolder":
        """Create a subfolder, raising ``FileExistsError`` if it already exists."""
        child = OwnedFolder(self.spark, f"{self.path}/{name}")
        if child.exists():
            raise FileExistsError(child.path)
        self._files.mkdirs(child._location)
        return child


class OwnedFolder(Folder):
    """A folder created by this process via ``Folder.make``. Only owned folders are ever deleted."""

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def hand_over(self, name: str, target_path: str) -> None:
        """Move an entry to a new path on the same file system."""
        if not self._files.rename(
            (self / name)._location, Folder(self.spark, target_path)._location
        ):
            raise OSError(f"{self.path}/{name} cannot be moved to {target_path}")

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
