"""File listing utilities for any file system Spark is configured to use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the full paths of a small folder's entries, including hidden ones, or ``[]`` if it does not exist."""
    # Join the paths in the JVM to fetch them in one Py4J call; a list would take one call per entry.
    joined_paths = spark._jvm.java.lang.String.join("\0", _list_entries(spark, folder))
    return sorted(joined_paths.split("\0")) if joined_paths else []


def folder_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return a folder's entries as a DataFrame with a ``path`` column.

    The paths stay in the JVM, so this is suitable for folders of any size.
    """
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(
            _list_entries(spark, folder), encoder
        ).toDF(),
        spark,
    ).toDF("path")


def resolve_local_path(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's absolute path if it is on a local or mounted disk, otherwise None."""
    path, file_system = _resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created and named."""
    path, file_system = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    path, file_system = _resolve_hadoop_path(spark, src)
    if not file_system.rename(path, _resolve_hadoop_path(spark, dst)[0]):
        raise OSError(f"Could not rename {src}.")


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _list_entries(spark: SparkSession, folder: str):
    """Return the paths of a folder's entries as a Java list of strings."""
    path, file_system = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return spark._jvm.java.util.ArrayList()
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    as_java = getattr(
        spark._jvm, "scala.jdk.javaapi.CollectionConverters"
    ).asJavaCollection
    path_list = getattr(spark._jvm, "java.util.ArrayList")(
        as_java(spark._jvm.scala.Predef.genericWrapArray(paths))
    )
    to_string = getattr(
        spark._jvm, "com.google.common.base.Functions"
    ).toStringFunction()
    return getattr(spark._jvm, "com.google.common.collect.Lists").transform(
        path_list, to_string
    )
