"""Discover and order the part files of single-file and multi-part datasets with Spark.

The application supplies only the dataset paths. Part files are listed by Spark's file index and
numbered from ``_metadata``, so the application makes no additional calls per part file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    dense_rank,
    expr,
    length,
    lit,
    posexplode,
    rank,
    row_number,
    substr,
    substring_index,
)

from carbonframe.sources import files
from carbonframe.workspace import broadcast_if_small

FILE_PATH = "_metadata.file_path"

_PART_INDEX_COLUMNS = ("_file", "_data_set", "_part")

# One natural sort key per component of the relative path, so that part2 sorts before part10.
_NATURAL_SORT_KEYS_EXPR = """
    transform(split(url_decode(replace(below, '+', '%2B')), '/'), name -> struct(
        zip_with(
            split(name, '[0-9]+'),
            regexp_extract_all(name, '0*([0-9]+)'),
            (text, digits) -> struct(text, length(digits), digits)),
        name))"""


@dataclass(frozen=True)
class DataSets:
    """Input files, or folders with part files at any depth. Hidden and empty files are ignored.

    If ``suffix`` is set, ``paths`` must hold a single folder. The datasets are then its non-empty
    entries with that suffix, in natural sort order.
    """

    paths: Sequence[str]
    suffix: str | None = None

    @classmethod
    def of(cls, source: DataSets | Sequence[str] | str) -> DataSets:
        if isinstance(source, DataSets):
            return source
        return cls([source] if isinstance(source, str) else source)

    def load(self, spark: SparkSession, file_format: str, **options: str) -> DataFrame:
        """Read all part files in a single scan."""
        roots = self._roots(spark)
        reader = spark.read.format(file_format).options(
            recursiveFileLookup=True, **options
        )
        scan = reader.load([files.escape_wildcards(path) for path in self.paths])
        if self.suffix is None:
            return scan
        (root,) = roots
        entry_name = substring_index(_relative_path(col(FILE_PATH), lit(root)), "/", 1)
        return scan.filter(entry_name.endswith(self.suffix))

    def numbered_parts(self, spark: SparkSession) -> DataFrame:
        """Return ``_file``, 1-based ``_data_set`` and 0-based ``_part`` without opening files."""
        file_path, root = col("_file"), col("root")
        roots = lit(self._roots(spark)).cast("array<string>")
        part_files = (
            self.load(spark, "binaryFile")
            .select(
                col(FILE_PATH).alias("_file"),
                posexplode(roots).alias("root_no", "root"),
            )
            .filter((file_path == root) | file_path.startswith(concat(root, lit("/"))))
            .withColumn("below", _relative_path(file_path, root))
            .select(file_path, "root_no", expr(_NATURAL_SORT_KEYS_EXPR).alias("keys"))
        )
        root_window = Window.partitionBy("root_no")
        entry_window = root_window.orderBy(col("keys")[0])
        data_set_number = col("root_no") + 1
        first_row_number = lit(1)
        if self.suffix is not None:
            data_set_number = dense_rank().over(entry_window)
            first_row_number = rank().over(entry_window)
        part_number = row_number().over(root_window.orderBy("keys")) - first_row_number
        return broadcast_if_small(
            part_files.select(file_path, data_set_number, part_number).toDF(
                *_PART_INDEX_COLUMNS
            )
        )

    def _roots(self, spark: SparkSession) -> list[str]:
        return [files.resolve_scan_uri(spark, path) for path in self.paths]


def _relative_path(file_path: Column, root: Column) -> Column:
    return substr(file_path, length(root) + 2)
