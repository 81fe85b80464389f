"""File sinks.

Every writer replaces its target (``overwrite``) unless told otherwise and
returns the written rows read back with the declared schema, so callers get a
DataFrame whose lineage starts at the written files rather than recomputing
the plan that produced them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, functions as F

# CSV options that make a round trip lossless: a marker for null so that an
# empty string stays apart from it, RFC 4180 quoting, no trimming, and
# records that may span lines.  The writer quotes an empty string ("") and
# the reader's default turns a quoted empty field back into one.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Compressed text is read by one task per file, so files stay of moderate size.
COMPRESSED = {"compression": "gzip", "maxRecordsPerFile": "1000000"}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_records(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """JSON Lines, one object per row, with null fields written out, as compressed files."""
    df.write.mode(mode).options(ignoreNullFields="false", **COMPRESSED).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Compressed CSV with a header; read back with the same options and the declared schema."""
    df.write.mode(mode).options(**CSV_OPTIONS, **COMPRESSED).option("emptyValue", '""').csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


class SingleFile:
    """One text written by Spark to a folder of its own, then published as a file under the name wanted.

    The text goes from a task to storage, never through the driver.  ``publish``
    only renames, on any Hadoop file system; it replaces an earlier file at once.
    """

    def __init__(self, text: DataFrame, path: str, last: str = "\n"):
        """Write the only row of ``text``, followed by ``last``."""
        self.spark, self.path = text.sparkSession, path
        self.staged = os.path.join(os.path.dirname(path), f"_staged-{uuid.uuid4().hex[:12]}")
        text.coalesce(1).write.option("lineSep", last).text(self.staged)

    def publish(self) -> None:
        hadoop, conf = self.spark._jvm.org.apache.hadoop.fs, self.spark._jsc.hadoopConfiguration()
        folder = hadoop.Path(self.staged)
        files = folder.getFileSystem(conf)
        part = next(f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("part-"))
        how = self.spark.sparkContext._gateway.new_array(self.spark._jvm.org.apache.hadoop.fs.Options.Rename, 1)
        how[0] = hadoop.Options.Rename.OVERWRITE
        target = files.makeQualified(hadoop.Path(self.path))
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(files.makeQualified(part), target, how)
        files.delete(folder, True)


def write_document(df: DataFrame, path: str) -> DataFrame:
    """Write a one-row DataFrame as the file ``path``: one indented JSON document, nulls kept."""
    text = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                               {"pretty": "true", "ignoreNullFields": "false"}).alias("value"))
    SingleFile(text, path).publish()
    return df.sparkSession.read.schema(df.schema).option("multiLine", "true").json(path)


def write_bodies(bodies: dict[str, DataFrame]) -> None:
    """Write texts (each the only row of a table with the column ``body``) unchanged as files, by path.

    All are written before the first is published.  The writer ends a row with a
    separator, which here is the text's own last character.
    """
    written = []
    for path, body in bodies.items():
        last = body.select(F.right("body", F.lit(1))).first()[0]
        text = body.select(F.expr("left(body, char_length(body) - 1)").alias("value"))
        written.append(SingleFile(text, path, last))
    for file in written:
        file.publish()
