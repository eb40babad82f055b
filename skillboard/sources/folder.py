"""File operations that PySpark does not expose, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._published: set[str] = set()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._new_path(self._root, name))

    def create(self, name: str) -> None:
        """Create a subdirectory, including any missing parents."""
        self._files.mkdirs(self._new_path(self._root, name))

    def write(self, name: str, contents: bytes) -> None:
        """Write a small file."""
        stream = self._files.create(self._new_path(self._root, name))
        try:
            stream.write(contents)
        finally:
            stream.close()

    def read(self, name: str) -> bytes:
        """Return the contents of a small file."""
        stream = self._files.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def remove_own(self, name: str) -> None:
        """Delete a subdirectory only if this instance published it via `rename`."""
        if name in self._published:
            self._files.delete(self._new_path(self._root, name), True)
            self._published.remove(name)

    def partition_values(self, key: str) -> list[str]:
        """Return the sorted partition values from subdirectories named `<key>=<value>`."""
        statuses = self._files.globStatus(self._new_path(self._root, f"{key}=*")) or ()
        return sorted(
            status.getPath().getName().partition("=")[2] for status in statuses
        )

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or subdirectory. The destination must not already exist."""
        # If the destination directory exists, Hadoop would move the source inside it.
        if self.has(dst):
            raise FileExistsError(f"Another writer has published {self._root}/{dst}")
        if not self._files.rename(
            self._new_path(self._root, src), self._new_path(self._root, dst)
        ):
            raise OSError(f"Could not rename {src} to {dst} in {self._root}")
        self._published.add(dst)

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Replace `old_suffix` in file names, for extensions that Spark's writers cannot set."""
        for status in (
            self._files.globStatus(self._new_path(self._root, f"*{old_suffix}")) or ()
        ):
            name = status.getPath().getName()
            self.rename(name, name.removesuffix(old_suffix) + new_suffix)
