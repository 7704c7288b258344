"""File metadata operations on any storage the session can access. No file data is transferred."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


def plain_path(uri: str) -> str:
    """Convert a percent-encoded URI to a Hadoop path: ``file:///a%20b`` becomes ``file:/a b``."""
    return unquote(uri.replace(":///", ":/"))


class Storage:
    """Lists and moves files and creates marker files using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, in the form Spark accepts."""
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def folder_uri(self, path: str) -> str:
        """Return the percent-encoded URI of a folder, or of a file's parent folder."""
        filesystem, hadoop_path = self._resolve(path)
        qualified = filesystem.makeQualified(hadoop_path)
        uri = (
            qualified.getParent() if filesystem.isFile(qualified) else qualified
        ).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

    def exists(self, path: str) -> bool:
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.isDirectory(hadoop_path)

    def make_folder(self, path: str) -> None:
        filesystem, hadoop_path = self._resolve(path)
        filesystem.mkdirs(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
        filesystem, hadoop_path = self._resolve(folder)
        if not filesystem.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
        )

    def mark(self, path: str) -> None:
        """Create an empty marker file and its parent folders, unless it already exists."""
        filesystem, hadoop_path = self._resolve(path)
        filesystem.createNewFile(hadoop_path)

    def discard_at_exit(self, path: str) -> None:
        """Schedule a folder written by this application for deletion on exit."""
        filesystem, hadoop_path = self._resolve(path)
        filesystem.deleteOnExit(hadoop_path)

    def move(self, source: str, destination: str) -> None:
        filesystem, hadoop_path = self._resolve(source)
        if not filesystem.rename(hadoop_path, self._path_type(destination)):
            raise OSError(f"could not move {source} to {destination}")
