"""Parquet and CSV file I/O. Reads always use an explicit schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# UTF-8 with a header row. Quotes, line breaks and surrounding whitespace survive a round trip.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# nullValue is a sentinel that never occurs in the data, so an unquoted empty field is read as null
# and a quoted one as an empty string.
CSV_READ_OPTIONS = {
    "multiLine": "true",
    "nullValue": "\0",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def read_files(
    spark: SparkSession, paths: Iterable[str], schema: str, file_format: str
) -> DataFrame:
    options = CSV_DIALECT | CSV_READ_OPTIONS if file_format == "csv" else {}
    return (
        spark.read.format(file_format)
        .options(**options)
        .schema(schema)
        .load(list(paths))
    )


def write_files(df: DataFrame, output_dir: str, file_format: str) -> None:
    """Write ``df`` to ``output_dir``, which must not already exist."""
    df.write.format(file_format).options(
        **(CSV_DIALECT if file_format == "csv" else {})
    ).save(output_dir)
