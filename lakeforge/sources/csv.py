"""Headered CSV entity files: schema inference and streaming reads.

Options fixed for the delivered files: the text ``NULL`` is a null (an
empty quoted field stays an empty string), an embedded quote is written
twice inside a quoted field, blanks around values are kept, and the
header must name the declared columns: a file whose header lists them in
another order fails the read instead of binding values by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "NULL",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


# Holds the text of a line that doesn't fit the schema, and NULL for a sound one.
REJECTED_LINE = "rejected_line"
# Set such lines aside instead of failing. Every column is parsed, so that a line is judged
# alike whatever columns a query asks for.
SET_ASIDE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": REJECTED_LINE,
    "columnPruning": "false",
}


# A file counts as new until it has been read, however old its modification
# time is, and a backlog is read oldest first in batches of bounded size.
STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxFileAge": "36500d",
    "maxFilesPerTrigger": "1000",
}


def infer_csv_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0,
                     options: dict | None = None) -> StructType:
    """Infer column types from a sample of a headered CSV file or folder.

    Prefer a declared schema: inference reads the data an extra time and a
    small sample can type a column too narrowly.
    """
    reader = spark.read.options(**{**CSV_READ_OPTIONS, **(options or {})})
    return (reader.option("inferSchema", "true").option("samplingRatio", str(sampling_ratio))
            .csv(path).schema)


def read_csv(spark: SparkSession, path: str, schema: StructType,
             options: dict | None = None) -> DataFrame:
    """Batch read of headered CSV files under a declared schema."""
    return spark.read.schema(schema).options(**{**CSV_READ_OPTIONS, **(options or {})}).csv(path)


def read_csv_stream(spark: SparkSession, folder: str, schema: StructType,
                    options: dict | None = None, set_aside: bool = False) -> DataFrame:
    """The folder's CSV files as a stream under a declared schema.  Each new
    file is read once; files are tracked by path, so an edited file is not
    read again.  ``set_aside`` adds the column ``rejected_line`` with the text
    of lines that don't fit the schema, which otherwise fail the read."""
    if set_aside:
        schema = StructType([*schema.fields, StructField(REJECTED_LINE, StringType())])
        options = {**SET_ASIDE_OPTIONS, **(options or {})}
    return (spark.readStream.schema(schema)
            .options(**{**CSV_READ_OPTIONS, **STREAM_OPTIONS, **(options or {})})
            .csv(folder))


def reject_reason(line: Column, schema: StructType) -> Column:
    """Why a line doesn't fit: ``bad_length`` for too few or too many fields, else ``bad_value``."""
    texts = ", ".join(f"`{name}` string" for name in [*schema.names, REJECTED_LINE])
    options = {k: v for k, v in {**CSV_READ_OPTIONS, **SET_ASIDE_OPTIONS}.items() if k not in ("header", "enforceSchema")}
    return F.when(F.from_csv(line, texts, options)[REJECTED_LINE].isNotNull(), "bad_length").otherwise("bad_value")
