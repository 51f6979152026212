"""Plain text and delimited text in and out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def read_text_lines(spark: SparkSession, path: str, stream: bool = False,
                    line_sep: str | None = None) -> DataFrame:
    """One row ``(line)`` per line of a file or folder; compressed files are read too.

    With ``line_sep`` the records are split on that separator instead of line
    breaks, so a record may span lines. With ``stream=True`` the folder is read as
    a file stream, picking up files as they land.
    """
    reader = spark.readStream if stream else spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path).withColumnRenamed("value", "line")


def write_text_lines(df: DataFrame, path: str, column: str | None = None,
                     mode: str = "errorifexists", line_sep: str | None = None) -> None:
    """Write one text line per row, one file per partition."""
    col = column or df.columns[0]
    writer = df.select(F.col(col).cast("string").alias("value")).write.mode(mode)
    if line_sep is not None:
        writer = writer.option("lineSep", line_sep)
    writer.text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t",
                    mode: str = "errorifexists") -> None:
    """Write rows as delimited text without header or quoting, e.g. word counts as TSV."""
    (df.write.mode(mode).option("sep", sep).option("quote", "")
       .option("escape", "").option("header", "false")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_json_records(spark: SparkSession, path: str,
                      schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; without a schema it is inferred and a field absent from a record is NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = ",", bad_record_column: str = "_bad") -> DataFrame:
    """Typed rows from delimited text; white space before each value is ignored.

    Each line is split as CSV into text fields, and each field is converted to
    its declared type. A line with a value that is missing or does not convert
    keeps NULL in that field (text may be missing) and carries its raw text in ``bad_record_column`` (NULL for
    good lines), so a caller can quarantine it.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    text_schema = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    fields = F.from_csv(F.col("value"), text_schema, {"sep": sep, "ignoreLeadingWhiteSpace": "true"})
    staged = spark.read.text(path).select(F.col("value").alias("_line"), fields.alias("_f"))
    typed = {f.name: F.col(f"_f.{f.name}").try_cast(f.dataType) for f in schema.fields}
    ok = F.lit(True)
    for f in schema.fields:
        if not isinstance(f.dataType, StringType):
            ok = ok & typed[f.name].isNotNull()
    return staged.select(*[c.alias(n) for n, c in typed.items()],
                         F.when(~ok, F.col("_line")).alias(bad_record_column))
