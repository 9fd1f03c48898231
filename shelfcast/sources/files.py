"""File utilities for any filesystem that Spark supports (local, HDFS, object stores)."""

import re
import uuid
from dataclasses import dataclass

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Writer option that forces Spark to write the marker even if the cluster config disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_SPLITTABLE_CODEC_CLASS = "org.apache.hadoop.io.compress.SplittableCompressionCodec"


@dataclass(frozen=True)
class FileInfo:
    """A file's full path and its modification time in milliseconds."""

    path: str
    modified: int


def join(directory: str, *names: str) -> str:
    """Join path components, preserving any URI scheme."""
    return "/".join([str(directory).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way on every node."""
    _, hadoop_path = _get_filesystem_and_path(spark, path)
    return hadoop_path.toUri().toASCIIString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, without URI encoding."""
    _, hadoop_path = _get_filesystem_and_path(spark, path)
    return hadoop_path.toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def is_fully_written(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a directory with a ``_SUCCESS`` marker."""
    if is_directory(spark, path):
        return exists(spark, join(path, SUCCESS_MARKER))
    return exists(spark, path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` mentioning ``description`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} is missing: {path}")


def glob(spark: SparkSession, directory: str, pattern: str) -> list[FileInfo]:
    """List the files under ``directory`` that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(escape_glob(directory), pattern)
    )
    return [
        FileInfo(status.getPath().toString(), status.getModificationTime())
        for status in fs.globStatus(hadoop_path) or []
    ]


def has_splittable_file_larger_than(
    spark: SparkSession, path: str, n_bytes: int
) -> bool:
    """Return whether any uncompressed or bzip2 file at or under ``path`` exceeds ``n_bytes``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    codec_factory = _get_codec_factory(spark)
    while file_iterator.hasNext():
        status = file_iterator.next()
        if status.getLen() > n_bytes:
            codec = codec_factory.getCodec(status.getPath())
            if codec is None or is_instance_of(
                spark.sparkContext._gateway, codec, _SPLITTABLE_CODEC_CLASS
            ):
                return True
    return False


def read_head(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec = _get_codec_factory(spark).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(n_bytes)
        )
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write or overwrite a small file via a temp file, so readers never see partial content."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, join(hadoop_path.getParent().toString(), f"_{uuid.uuid4().hex}.draft")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path):
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context_class.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )
    elif not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or directory to a new path, which may be on a different filesystem."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    copy_args = (
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
    )
    if not file_util.copy(*copy_args, False, False, spark._jsc.hadoopConfiguration()):
        raise OSError(f"could not copy {source} to {target}")


class TemporaryDirectory:
    """A uniquely named directory in ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = join(parent, f"shelfcast-{label}-{uuid.uuid4().hex}")
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _get_codec_factory(spark: SparkSession):
    factory_class = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    return factory_class(spark._jsc.hadoopConfiguration())


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
