"""List, read and write small metadata files (manifests, logs) on Hadoop-compatible file systems."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = _get_filesystem_and_path(spark, path)
    return fs.exists(fs_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Qualify a path with Spark's default scheme and host, for use by other libraries."""
    fs, fs_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(fs_path).toUri().toASCIIString()


def resolve_scan_uri(spark: SparkSession, path: str) -> str:
    """Return the URI of a path in the format of ``_metadata.file_path``. The path must exist."""
    fs, fs_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(fs_path):
        raise FileNotFoundError(path)
    return _hadoop_path(spark, fs.makeQualified(fs_path).toString()).toUri().toString()


def escape_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from ``DataFrame.inputFiles``."""
    fs, fs_path = _get_filesystem_and_path(
        spark, _java_class(spark, "java.net.URI")(uri)
    )
    return fs.getFileStatus(fs_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's non-hidden entries in natural sort order, or ``[]`` if it does not exist."""
    fs, fs_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    return _sort_visible_names(
        status.getPath().getName() for status in fs.listStatus(fs_path)
    )


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's non-hidden subfolders in natural sort order."""
    fs, fs_path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(fs_path)
    return _sort_visible_names(
        entry.getPath().getName() for entry in entries if entry.isDirectory()
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, fs_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(fs_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def read_header(spark: SparkSession, path: str) -> str | None:
    """Read the first line of any one part file of a UTF-8 dataset, or None if all are empty.

    The part file may be compressed. A leading byte order mark is stripped.
    """
    fs, fs_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(fs_path):
        raise FileNotFoundError(path)

    def iter_non_empty_parts(status: JavaObject) -> Iterator[JavaObject]:
        if status.isDirectory():
            for child in fs.listStatus(status.getPath()):
                if _is_visible(child.getPath().getName()):
                    yield from iter_non_empty_parts(child)
        elif status.getLen():
            yield status.getPath()

    part_path = next(iter_non_empty_parts(fs.getFileStatus(fs_path)), None)
    if part_path is None:
        return None
    codec_factory_cls = _java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_cls(fs.getConf()).getCodec(part_path)
    with closing(fs.open(part_path)) as raw_stream:
        stream = codec.createInputStream(raw_stream) if codec else raw_stream
        reader = _java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
        line = _java_class(spark, "java.io.BufferedReader")(reader).readLine() or ""
    return line.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, fs_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(fs_path, True)) as stream:
        stream.write(text.encode("utf-8"))


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a file atomically by renaming a temporary file. The target must not exist yet."""
    temp_path = join(folder, f"_{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    move(spark, temp_path, join(folder, name))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist yet."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_hadoop_path(spark, source), target_path):
        raise OSError(f"Could not rename {source} to {target}")


def delete_scratch(spark: SparkSession, scratch_path: str) -> None:
    """Recursively delete a scratch folder created by this run."""
    fs, fs_path = _get_filesystem_and_path(spark, scratch_path)
    fs.delete(fs_path, True)


def delete_on_exit(spark: SparkSession, scratch_path: str) -> None:
    """Mark a scratch folder created by this run for deletion when the application exits."""
    fs, fs_path = _get_filesystem_and_path(spark, scratch_path)
    fs.deleteOnExit(fs_path)


def _sort_visible_names(names: Iterable[str]) -> list[str]:
    return sorted(filter(_is_visible, names), key=_natural_sort_key)


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


def _natural_sort_key(name: str) -> list[int | str]:
    tokens = re.split(r"([0-9]+)", name)
    return [int(token) if index % 2 else token for index, token in enumerate(tokens)]


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _hadoop_path(spark: SparkSession, path: str | JavaObject) -> JavaObject:
    return _java_class(spark, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    fs_path = _hadoop_path(spark, path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path
