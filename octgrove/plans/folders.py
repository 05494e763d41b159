"""Hadoop FileSystem operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.system = self._hadoop_path(self.location).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def resolve(self, name: str = ""):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str = "") -> bool:
        return self.system.exists(self.resolve(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.system.listStatus(self.resolve())
        )

    def make(self, name: str = "") -> None:
        self.system.mkdirs(self.resolve(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises ``OSError`` instead of overwriting an existing target."""
        source = self.resolve(name)
        target = self.resolve(new_name)
        if self.system.exists(target) or not self.system.rename(source, target):
            raise OSError(f"cannot rename {self.path(name)} to {self.path(new_name)}")
