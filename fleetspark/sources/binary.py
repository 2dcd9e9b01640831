"""Capture files on disk, read with Spark's ``binaryFile`` source.

Each file becomes one row (``path, modification_time, length, content``), so
parallelism comes from the number of files; ``binaryFile`` reads a file whole
and refuses files over 2 GiB.  Spark's file scan skips zero-length files;
an empty capture has no records and is not bad, so no result changes.  Tags
that name the machine, capture and layout are taken from the path with a
regular expression whose named groups are ``machine_tool``, ``biz_id`` and
``config_id``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default path layout: .../<config_id>/<machine_tool>/<biz_id>[_suffix].bin
DEFAULT_PATH_PATTERN = r"/(?P<config_id>[^/]+)/(?P<machine_tool>[^/]+)/(?P<biz_id>[^/_.]+)[^/]*$"
TAGS = ["machine_tool", "biz_id", "config_id"]
FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def read_capture_files(spark: SparkSession, path: str, glob: str = "*.bin",
                       path_pattern: str = DEFAULT_PATH_PATTERN, recursive: bool = True) -> DataFrame:
    """Capture files under ``path`` with their tags parsed from each file's path."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", str(recursive).lower()).load(path))
    return _tagged(files, path_pattern)


def watch_capture_files(spark: SparkSession, path: str, glob: str = "*.bin",
                        path_pattern: str = DEFAULT_PATH_PATTERN,
                        max_files_per_trigger: int = 1000) -> DataFrame:
    """Capture files as they arrive under ``path``, as a stream with the columns of :func:`read_capture_files`.

    The checkpoint records which files were read, so a restart reads only new
    ones.  Write files elsewhere and move them in whole: a file is read once, as
    it is when first seen.
    """
    files = (spark.readStream.format("binaryFile").schema(FILE_COLUMNS).option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files_per_trigger)
             .load(path))
    return _tagged(files, path_pattern)


def _tagged(files: DataFrame, path_pattern: str) -> DataFrame:
    numbers = re.compile(path_pattern).groupindex
    # Java group names allow no underscore, so the pattern goes to Spark with
    # plain groups; they keep the numbers Python gives the named ones.
    java_pattern = re.sub(r"\(\?P<[A-Za-z_][A-Za-z0-9_]*>", "(", path_pattern)
    tags = []
    for tag in TAGS:
        if tag in numbers:
            value = F.regexp_extract("path", java_pattern, numbers[tag])
        else:
            value = F.lit(None).cast("string")
        tags.append(value.alias(tag))
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length",
                        "content", *tags)
