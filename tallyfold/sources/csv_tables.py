"""Read and write CSV tables that round-trip losslessly.

The files are standard quoted CSV with a header: null is an empty field and an empty string is
``""``. Quotes, leading and trailing whitespace, line breaks and microseconds are all preserved.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so keep each file small.
_ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write a CSV table in a single pass, optionally partitioned by ``partition_by``."""
    writer = df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        maxRecordsPerFile=_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    )
    writer.csv(path, mode=mode)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_csv`."""
    # By default Spark also reads "" as null. A random nullValue sentinel preserves empty strings.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(path, schema, multiLine=True, mode="FAILFAST").select(
        *schema.names
    )


def publish_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as CSV and return a DataFrame that reads the written files."""
    write_csv(df, path, partition_by)
    return read_csv(df.sparkSession, path, df.schema)
