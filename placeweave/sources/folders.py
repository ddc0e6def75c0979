"""File and folder utilities for any file system that Spark can read."""

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from placeweave.functions.columns import rows_digest

# Matches Spark output: part files, markers, checksums and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|_.*|\..*\.crc|\w+=.*")
_GLOB_SYNTAX_PATTERN = re.compile(r"[\\*?\[\]{}]")
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._path = f"{parent}/{label}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        """Recursively delete the folder if it exists."""
        file_system, folder = _get_fs_and_path(self._spark, self._path)
        file_system.delete(folder, True)


def recursive_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that accepts a file, a glob, or a folder with nested subfolders."""
    return spark.read.option("recursiveFileLookup", True)


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a streaming reader that picks up every new file, regardless of modification time.

    By default, Spark silently skips a file that is a week older than the newest one it has seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="365000d"
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input partition size in bytes."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size).groups()
    return int(number) << 10 * _SIZE_UNITS.index(unit)


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``folder`` contains anything but Spark output."""
    names = list_child_names(df.sparkSession, folder)
    if unexpected := [
        name for name in names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"Refusing to replace {folder}, which holds {unexpected[0]!r}"
        )
    return df.write.mode("overwrite")


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    file_system, marker = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def rename_part_files(spark: SparkSession, folder: str, name: str) -> None:
    """Rename the single newly written part file in each subfolder of ``folder`` to ``name``."""
    file_system, pattern = _get_fs_and_path(spark, f"{folder}/*/part-*")
    for status in file_system.globStatus(pattern) or ():
        part = status.getPath()
        if not file_system.rename(part, part.getParent().suffix(f"/{name}")):
            raise OSError(f"Could not rename {part.toString()}")


def list_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Return ``(file_path, file_size, modified_at)`` for each file :func:`recursive_reader` finds.

    No file is opened. Spark lists empty files but never scans them, so they are identified by
    joining the listing to the scan on path, and have a null ``modified_at``.
    """
    scan = recursive_reader(spark).format("binaryFile").load(path)
    # Concatenate the paths in the JVM to fetch them in one call. They are escaped, so have no spaces.
    uris = (
        spark._jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles())
        .mkString(" ")
        .split(" ")
    )
    # The listing includes an empty host, as in "file:///", whereas a scan omits it.
    paths = pa.array([uri.replace(":///", ":/", 1) for uri in uris if uri], pa.string())
    non_empty_files = scan.selectExpr(
        "_metadata.file_path", "length AS file_size", "modificationTime AS modified_at"
    ).coalesce(spark.sparkContext.defaultParallelism)
    all_files = spark.createDataFrame(pa.table({"file_path": paths}))
    return all_files.join(non_empty_files, "file_path", "left").fillna(0, "file_size")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest that changes if a file under ``path`` is added, removed, renamed or rewritten."""
    files = list_files(spark, path)
    return files.agg(rows_digest(*files.columns)).first()[0]


def find_empty_files(files: DataFrame, column: str) -> DataFrame:
    """Return the ``file_path`` of each zero-byte file, with ``column`` set to "empty"."""
    return files.filter("file_size = 0").select(
        "file_path", F.lit("empty").alias(column)
    )


def to_reader_path(file_path: str) -> str:
    """URL-decode a listed ``file_path`` and escape glob characters so it matches only that file."""
    return _GLOB_SYNTAX_PATTERN.sub(r"\\\g<0>", unquote(file_path))


def find_base_folder(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return the deepest existing folder containing all matches of a path or glob, and its depth."""
    literal_prefix = re.sub(f"[^/]*{_GLOB_SYNTAX_PATTERN.pattern}.*", "", path)
    file_system, folder = _get_fs_and_path(spark, literal_prefix or ".")
    folder = file_system.makeQualified(folder)
    while not (folder.isRoot() or file_system.isDirectory(folder)):
        folder = folder.getParent()
    return folder.toString(), folder.depth()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, escaped URI of ``path``, resolved through any mount table."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.resolvePath(hadoop_path).toUri().toString()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text_atomically`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, text: str, temp_path: str, path: str
) -> None:
    """Atomically create a small new file at ``path`` by writing ``temp_path`` and renaming it."""
    (file_system, temp_file), (_, target_file) = _get_fs_and_path(
        spark, temp_path
    ), _get_fs_and_path(spark, path)
    stream = file_system.create(temp_file, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    file_system.mkdirs(target_file.getParent())
    if file_system.exists(target_file) or not file_system.rename(
        temp_file, target_file
    ):
        raise FileExistsError(f"Another writer has made {path}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
