"""CSV in the marketplace's source format.

The format: a header line, every string in double quotes (inner quotes
doubled), bare integers, quoted ISO dates, CRLF line ends, UTF-8 without a
byte-order mark, and NULL as an empty unquoted field, so that NULL and an
empty string stay apart.

Spark's CSV writer either quotes every field (integers too) or only fields
that need it, writes NULL and an empty string alike when quoting all, and
changes line breaks inside values.  So each line is rendered with column
expressions and written as text.  The first line of every part file carries the
header before it, and the write stays fully parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_END = "\r\n"
#: A control character that never stands for a whole value: only an unquoted empty field is NULL.
_NULL_MARK = "\u0003"


def _field(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        text = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(dtype, T.DateType):
        text = F.concat(F.lit('"'), F.date_format(c, "yyyy-MM-dd"), F.lit('"'))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def header_line(schema: T.StructType) -> str:
    return ",".join(f'"{f.name}"' for f in schema.fields)


def render_lines(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One string column with each row's CSV line; the header stands before the first line of each partition."""
    line = F.concat_ws(",", *[_field(f.name, f.dataType) for f in schema.fields])
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0  # the lower bits count the rows of a partition
    return df.select(F.when(first, F.concat(F.lit(header_line(schema) + LINE_END), line)).otherwise(line).alias("line"))


def write_source_csv(df: DataFrame, schema: T.StructType, path: str) -> None:
    render_lines(df, schema).write.mode("overwrite").option("lineSep", LINE_END).text(path)


def read_source_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read source-format CSV with a declared schema; malformed input fails the read.

    An unquoted empty field is NULL and a quoted empty field is an empty string.
    Values may span lines, so each part file is read by one task.
    """
    return (spark.read.schema(schema)
            .options(header=True, enforceSchema=False, mode="FAILFAST", quote='"', escape='"',
                     lineSep=LINE_END, multiLine=True, encoding="UTF-8", nullValue=_NULL_MARK, emptyValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, dateFormat="yyyy-MM-dd")
            .csv(path))
