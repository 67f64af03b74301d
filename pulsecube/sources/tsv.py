"""Tab-separated text with a header line (the TSVWithNames layout reports receive).

Layout: a header line of column names, then one line per row, fields separated
by tabs; null is ``\\N``; a backslash, tab, line feed or carriage return inside a
value is written as ``\\\\``, ``\\t``, ``\\n`` or ``\\r``; times are
``yyyy-MM-dd HH:mm:ss.ffffff``. Reading applies a declared schema, never an
inferred one, so a round trip returns every value unchanged: nulls stay
distinct from empty strings, and spaces, case, long values and Unicode forms
are kept.

The writer puts the header line alone in the first file of the export
folder; the reader drops a line equal to the header only in the first file,
so a data row that reads like the header survives the round trip.

Both directions are plain Spark jobs (``write.text`` / ``read.text`` with
string functions), so exports of any size are written and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsecube.sources.workspace import child_names

NULL_TOKEN = "\\N"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Characters escaped inside values, with their two-character escapes; the
# backslash itself comes first so escapes are not escaped again.
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def _escape(col: Column) -> Column:
    for raw, escaped in ESCAPES:
        col = F.replace(col, F.lit(raw), F.lit(escaped))
    return col


def _unescape(col: Column) -> Column:
    # Split on escaped backslashes first; the remaining escapes cannot straddle
    # a split point, so each piece is unescaped on its own and the pieces are
    # joined with single backslashes.
    pieces = F.split(col, r"\\\\", -1)

    def one(piece: Column) -> Column:
        for raw, escaped in ESCAPES[1:]:
            piece = F.replace(piece, F.lit(escaped), F.lit(raw))
        return piece

    return F.array_join(F.transform(pieces, one), "\\")


def _field(name: str, dtype: T.DataType) -> Column:
    col = F.col(name)
    if isinstance(dtype, T.StringType):
        text = _escape(col)
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(col, TIME_FORMAT)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def write_tsv_with_names(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text with one header line at the start."""
    spark = df.sparkSession
    # One partition, so the header is alone in the first file of the folder.
    header = spark.range(1, numPartitions=1).select(F.lit("\t".join(df.columns)).alias("value"))
    lines = df.select(
        F.concat_ws("\t", *[_field(f.name, f.dataType) for f in df.schema.fields]).alias("value")
    )
    header.unionByName(lines).write.mode("errorifexists").text(path)


def _first_file_name(spark: SparkSession, path: str) -> str:
    """Name of the first data file (by name) of a folder, or of the file ``path`` itself."""
    names = sorted(n for n in child_names(spark, path) if not n.startswith(("_", ".")))
    if names:
        return names[0]
    return path.rstrip("/").rsplit("/", 1)[-1]


def read_tsv_with_names(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated text with a header line, applying the declared ``schema``."""
    header = "\t".join(schema.names)
    first = _first_file_name(spark, path)
    # Only the first file starts with the header; a data line that happens to
    # equal it in any other file is kept.
    is_header = (F.col("value") == F.lit(header)) & (F.col("_metadata.file_name") == F.lit(first))
    lines = spark.read.schema("value string").text(path).where(~is_header)
    fields = F.split(F.col("value"), "\t", -1)
    columns = []
    for i, f in enumerate(schema.fields):
        raw = fields.getItem(i)
        value = F.when(raw != F.lit(NULL_TOKEN), raw)
        if isinstance(f.dataType, T.StringType):
            typed = _unescape(value)
        elif isinstance(f.dataType, T.TimestampNTZType):
            typed = F.to_timestamp_ntz(value, F.lit(TIME_FORMAT))
        elif isinstance(f.dataType, T.TimestampType):
            typed = F.to_timestamp(value, TIME_FORMAT)
        else:
            typed = value.cast(f.dataType)
        columns.append(typed.alias(f.name))
    return lines.select(*columns)
