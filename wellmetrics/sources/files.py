"""Readers for job sheets exported as CSV or JSON documents.

Both read a whole folder in one pass with a declared schema; nothing is inferred per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.functions import col

# Whole-cell texts that mean "missing" in exported sheets.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN", "nan")

JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _typed(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return c
    return c.try_cast(data_type)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    missing: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header row into ``schema``: cells are read as text, a whole cell
    equal to a missing token becomes null, and the rest is cast to the declared type (a value
    that does not cast becomes null). Text keeps its blanks, case, commas and quotes.

    ``multi_line`` allows line breaks inside quoted cells; it reads each file in one task.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.csv(
        path,
        schema=text_schema,
        header=True,
        quote='"',
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
        nullValue=None,
        emptyValue="",
        enforceSchema=False,
    )
    tokens = list(missing)
    return raw.select(
        *[
            _typed(F.when(col(f.name).isin(tokens), F.lit(None)).otherwise(col(f.name)), f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_json(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read JSON documents holding either an array of records or one object of column arrays.

    Each document is read whole (one row per file, so files spread over tasks) and parsed with
    the declared schema; its form is told by its first character. A column-form document whose
    arrays differ in length raises an error. Keys missing from a record give nulls.
    """
    docs = spark.read.text(path, wholetext=True).withColumn("_file", F.input_file_name())
    options = {"timestampNTZFormat": JSON_TIMESTAMP, "allowNonNumericNumbers": "true"}
    records_type = T.ArrayType(schema)
    columns_type = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in schema.fields])
    is_array = F.ltrim(F.col("value")).startswith("[")
    records = docs.where(is_array).select(F.inline(F.from_json("value", records_type, options)))
    by_column = docs.where(~is_array).select(
        "_file", F.from_json("value", columns_type, options).alias("_doc")
    )
    sizes = [F.coalesce(F.size(F.col("_doc")[f.name]), F.lit(-1)) for f in schema.fields]
    present = [F.when(s >= 0, s) for s in sizes]
    n = F.greatest(*present)
    low = F.least(*present)
    checked = by_column.withColumn(
        "_n",
        F.when(n == low, n).otherwise(
            F.raise_error(F.concat(F.lit("column arrays differ in length in "), F.col("_file")))
        ),
    )
    zipped = checked.select(
        F.inline(
            F.transform(
                F.filter(F.sequence(F.lit(0), F.greatest(F.col("_n") - 1, F.lit(0))), lambda i: i < F.col("_n")),
                lambda i: F.struct(*[F.col("_doc")[f.name][i].alias(f.name) for f in schema.fields]),
            )
        )
    )
    return records.select(*[col(f.name) for f in schema.fields]).unionByName(zipped.select(*[col(f.name) for f in schema.fields]))
