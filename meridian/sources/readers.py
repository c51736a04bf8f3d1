"""Readers for text sources, schema binding, caching and SQL over views."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Stands for a missing value while a file is parsed, so that quoted empty text is kept.
_MISSING = "\x01missing\x01"


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, split: bool = False, line_break: str | None = None
) -> DataFrame:
    """CSV with a header row, as other programs write it: text keeps its white space
    and line breaks, a quote inside quoted text is doubled, quoted empty text is empty
    and an unquoted empty field is null.

    With a schema, columns are found by their name in the header, and a value that its
    type cannot hold is null. Without one, types are inferred in an extra pass over the
    data. Values may hold line breaks, so a file is read by one task; ``split`` lets
    several tasks read a large file whose values hold none. ``line_break`` ends the
    rows; by default it is detected.
    """
    reader = spark.read.options(
        header=True, multiLine=not split, escape='"', nullValue=_MISSING, emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, inferSchema=schema is None,
    )
    if line_break:
        reader = reader.option("lineSep", line_break)
    rows = reader.csv(path)
    if schema is None:
        return rows
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    missing = [f.name for f in fields if f.name not in rows.columns]
    if missing:
        raise ValueError(f"the header of {path} lacks {missing}")
    return rows.select([F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in fields])


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines, one object per line; inferred types unless a schema is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


_WIDENING = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ByteType, T.IntegerType),
    (T.ByteType, T.ShortType),
    (T.IntegerType, T.DoubleType),
    (T.LongType, T.DoubleType),
    (T.FloatType, T.DoubleType),
}


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name to a declared record type.

    Every declared field must be present (by exact name) and convertible
    without loss: same type, or a widening such as int to long. Extra columns
    are dropped. Raises ``ValueError`` naming the offending fields.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    lossy = [
        f"{f.name}: {have[f.name].simpleString()} -> {f.dataType.simpleString()}"
        for f in schema.fields
        if f.name in have
        and have[f.name] != f.dataType
        and (type(have[f.name]), type(f.dataType)) not in _WIDENING
        and not isinstance(have[f.name], T.NullType)
    ]
    if missing or lossy:
        raise ValueError(f"cannot bind to schema; missing fields {missing}, lossy casts {lossy}")
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_documents(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A folder tree of multi-line JSON documents, one row per file.

    A declared schema is required: inference drops empty objects and turns
    dotted keys into nested fields. Unparsable files come back as a row of
    nulls with the text in ``_corrupt_record`` when the schema declares it.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
        .json(path)
        .withColumn("path", F.input_file_name())
    )


def read_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Load a file tree as (path, modification_time, length, content) rows.

    Spark's binary file source skips empty files and names starting with
    ``_`` or ``.``; callers that need every file should keep a listing table.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        "path",
        "modificationTime",
        "length",
        F.decode(F.col("content"), "UTF-8").alias("content"),
    ).withColumnRenamed("modificationTime", "modification_time")


@contextlib.contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` cached for the actions run inside the block, then release it."""
    df.cache()
    try:
        yield df
    finally:
        df.unpersist()


def sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register each keyword argument as a temp view (replacing any of that
    name) and run ``text`` against them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text)
