"""Strict CSV ingestion for swaps: each line is either loaded losslessly or rejected.

Spark's CSV parser repairs stray quotes, reads `1,234.5` as a number and skips blank lines. Each
line is therefore validated before Spark splits it, and numeric fields are validated as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField

from swaptally.functions.columns import alias_columns
from swaptally.operators.ordered import accumulate
from swaptally.sources import schemas
from swaptally.sources.scratch import materialize
from swaptally.sources.tables import Table

HEADER_LINE = ",".join(schemas.TRADE_COLUMNS)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schemas.TRADES) - 1}}}\z"
)
_INTEGER_PATTERN = r"\A\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,5})?\z"
# Zero with any exponent, or a huge negative exponent; Spark's cast rejects or hangs on these.
_ZERO_PATTERN = r"\A[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d++|(?:\d++\.?\d*+|\.\d++)[eE]-0*+\d{6,}+)\z"

_STRING_SCHEMA = ", ".join(f"{name} string" for name in schemas.TRADE_COLUMNS)
# Without `charToEscapeQuoteEscaping`, the parser treats NUL as an escape character and drops it.
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all lines under `path` with their file name and split offset, as a batch or stream."""
    return reader.text(path, recursiveFileLookup=True).select(
        *alias_columns(
            file_name="_metadata.file_path",
            split_start="_metadata.file_block_start",
            line_text="value",
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory into `file_name`, `line_no` and `line_text` columns."""
    # Materialize first: numbering takes two passes, and two scans may split the files differently.
    return _with_line_numbers(
        materialize(_with_position(read_text(spark.read, path)), "lines")
    )


def number_batch_lines(raw_lines: DataFrame) -> DataFrame:
    """Add line numbers to a `read_text` micro-batch, whose input splits are already fixed."""
    return _with_line_numbers(_with_position(raw_lines))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed trade columns and an `outcome`.

    The outcome is `header`, `loaded` or `rejected`. Rejected lines keep their `line_text` and
    report their first parse error in `problem`.
    """
    is_well_formed = F.col("line_text").rlike(_RECORD_PATTERN)
    fields = F.when(
        is_well_formed, F.from_csv("line_text", _STRING_SCHEMA, _QUOTE_ESCAPE_OPTIONS)
    )
    # Use explode to parse each line once; a projection would be inlined into every later filter.
    split = lines.select("*", F.explode(F.array(fields)).alias("fields"))
    typed = split.select(
        *schemas.CSV_LINES.names,
        F.isnull("fields").alias("malformed"),
        *(_cast_field(field).alias(field.name) for field in schemas.TRADES),
    )
    validated = typed.withColumn("problem", _first_parse_error())
    outcome = F.expr(
        "CASE WHEN line_no = 1 THEN 'header' WHEN problem IS NULL THEN 'loaded' ELSE 'rejected' END"
    )
    invalid_text = F.when(F.isnotnull("problem"), F.col("line_text"))
    return validated.withColumns({"line_text": invalid_text, "outcome": outcome}).drop(
        "malformed"
    )


def loaded_trades(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed swaps."""
    return parsed.where("outcome = 'loaded'").select(*schemas.TRADE_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number and parse error."""
    return parsed.where("outcome = 'rejected'").select(
        *schemas.CSV_LINES.names, "problem"
    )


def load_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse `lines`, overwrite the table at `path` and return the stored rows.

    Partitioning by outcome separates loaded swaps from the other lines in a single pass.
    """
    table = Table(lines.sparkSession, path, partition_by=["outcome"])
    table.replace(parse_lines(lines))
    return table.read()


def _with_position(df: DataFrame) -> DataFrame:
    return df.withColumn("position", F.monotonically_increasing_id())


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add per-file line numbers while keeping large files distributed across tasks."""
    lines = df.withColumn("line_no", F.lit(1))
    numbered = accumulate(
        lines, ["file_name"], "split_start", ["position"], {"line_no": F.sum}
    )
    return numbered.select(schemas.CSV_LINES.names)


def _cast_field(field: StructField) -> Column:
    """Cast a field to its declared type. Empty values become "" or 0; invalid ones become null."""
    text = F.col(f"fields.{field.name}")
    if field.dataType == schemas.TEXT:
        return F.coalesce(text, F.lit(""))
    number = text.try_cast(field.dataType.simpleString())
    if field.dataType == schemas.INTEGER:
        return F.when(text.isNull(), 0).when(text.rlike(_INTEGER_PATTERN), number)
    return F.coalesce(
        F.when(text.rlike(_DECIMAL_PATTERN), number),
        F.when(text.isNull() | text.rlike(_ZERO_PATTERN), 0),
    )


def _first_parse_error() -> Column:
    error = F.when(F.col("malformed"), "malformed record")
    for field in schemas.TRADES:
        if field.dataType != schemas.TEXT:
            error = error.when(F.isnull(field.name), f"invalid {field.name}")
    return error
