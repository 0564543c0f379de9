"""Raw files on storage as rows of the landing tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The tables that hold files: id column, time column and files read.
FILE_TABLES = {
    "note_files": ("file_id", "arrived_at", "*.{csv,CSV}"),
    "landing_archives": ("archive_id", "published_at", "*.{zip,ZIP}"),
    "landing_reports": ("report_id", "uploaded_at", "*.{csv,CSV}"),
}


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The files below ``path`` in the columns of ``table``.

    Ids are hashes of the path, so a file keeps its id; times are those of the
    last change. An archive's year is the last four-digit year in its file name
    (null without one). A report whose name or subfolder below ``path`` has the
    word ``utenland`` or ``foreign`` belongs to the foreign feed, others to the
    domestic one.
    """
    id_column, time_column, names = FILE_TABLES[table]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", names).load(path)
    extra = []
    if table == "landing_archives":
        name = F.substring_index("path", "/", -1)
        extra = [F.regexp_extract(name, r".*((?:19|20)[0-9]{2})", 1).try_cast("int").alias("archive_year")]
    elif table == "landing_reports":
        root = re.sub(r"^[A-Za-z0-9]+:/*", "/", path).rstrip("/") + "/"
        start = F.instr("path", root)
        below = F.when(start > 0, F.substring("path", start + len(root), F.length("path")))
        below = F.coalesce(below, F.substring_index("path", "/", -1))
        extra = [F.when(F.lower(below).rlike("utenland|foreign"), "foreign").otherwise("domestic").alias("feed")]
    return files.select(
        F.xxhash64("path").alias(id_column), "path", *extra, F.col("modificationTime").alias(time_column), "content"
    )
