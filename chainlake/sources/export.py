"""Tab-separated exports for download, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Token written for null values in exports.
NULL_TOKEN = "0000-00-00 00:00:00"

TSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "lineSep": "\n",  # a carriage return is part of its field
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzip tab-separated files, replacing any earlier export at ``path``.

    No header; a field holding a tab, newline or double quote is enclosed in
    double quotes with inner quotes doubled; null is written as the null
    token; values are never trimmed. Executors write their partitions
    straight to ``path``.
    """
    df.write.mode("overwrite").options(**TSV_OPTIONS).option("compression", "gzip").csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by ``export_tsv`` back with ``schema``."""
    return spark.read.schema(schema).options(**TSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
