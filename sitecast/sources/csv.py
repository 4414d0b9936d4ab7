"""CSV reader and writer with lossless round trips.

Files follow RFC 4180 with LF line endings. A null is written as an empty field and an empty string as ``""``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    # An explicit separator stops the parser from normalising carriage returns inside values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so each must be small enough for a single task.
_MAX_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE).mode(
        "overwrite"
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # Spark reads unquoted empty fields as null, as well as any string equal to nullValue (default "").
    # A sentinel that appears in no file keeps empty strings distinct from nulls.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel
    )
    return reader.option("mode", "FAILFAST").csv(path)
