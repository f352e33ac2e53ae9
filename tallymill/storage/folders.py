"""Folder utilities built on the Hadoop FileSystem API, so they work on any file system Spark can write to."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _get_file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the folders matching ``pattern`` that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = _get_file_system(spark, f"{pattern}/_SUCCESS")
    markers = file_system.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def list_existing_folders(
    spark: SparkSession, parent: str, names: set[str]
) -> list[str]:
    """Return the paths of the entries in ``names`` that exist under ``parent``."""
    file_system, hadoop_path = _get_file_system(spark, parent)
    existing_names = {
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    }
    return [f"{parent}/{name}" for name in sorted(existing_names & names)]


def get_folder_size_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_temporary_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a file that is deleted on application exit and return its full URI. ``path`` must not exist yet."""
    file_system, hadoop_path = _get_file_system(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        file_system.deleteOnExit(hadoop_path)
        stream.write(content)
    return file_system.makeQualified(hadoop_path).toString()


class ManagedFolders:
    """Writes Parquet folders and tracks their paths, so that cleanup deletes only folders it wrote."""

    def __init__(self, spark: SparkSession, temporary: bool = False):
        self._spark = spark
        self._temporary = temporary
        self._paths: set[str] = set()

    def write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Overwrite ``path`` with ``df`` as Parquet. Temporary folders are deleted on application exit."""
        df.write.option(_MARK_SUCCESS_KEY, "true").parquet(
            path, mode="overwrite", partitionBy=partition_by
        )
        self._paths.add(path)
        if self._temporary:
            file_system, hadoop_path = _get_file_system(self._spark, path)
            file_system.deleteOnExit(hadoop_path)

    def remove_all_but(self, retained_paths: set[str]) -> None:
        for path in self._paths - retained_paths:
            file_system, hadoop_path = _get_file_system(self._spark, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)
        self._paths &= retained_paths
