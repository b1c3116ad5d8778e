"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_subfolders_with_file(
    spark: SparkSession, folder: str, file_name: str
) -> list[str]:
    """Return the names of the subfolders that contain ``file_name``."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/*/{file_name}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def list_visible_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Recursively list non-hidden files as ``(prefix, file_name)`` pairs.

    The prefix is the relative subfolder path with a trailing slash, or empty for top-level files.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    files = []
    for status in fs.listStatus(hadoop_path):
        if (name := status.getPath().getName()).startswith(("_", ".")):
            continue
        if status.isDirectory():
            nested_files = list_visible_files(spark, f"{folder}/{name}")
            files += [
                (f"{name}/{prefix}", file_name) for prefix, file_name in nested_files
            ]
        else:
            files.append(("", name))
    return files


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file within the same file system. The destination must not exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def input_paths(df: DataFrame) -> DataFrame:
    """Return a ``path`` row for each input file in Spark's listing, including empty files."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    # Keep the paths in the JVM to avoid one Py4J round trip per file.
    array_seq = getattr(jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on process exit. Does nothing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named folder that the caller created earlier in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
