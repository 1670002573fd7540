"""Read and write tables as Parquet, JSON Lines or CSV. All formats round-trip losslessly.

JSON Lines and CSV outputs are consumed by external tools, which could mistake a partial write for a
complete table, so they are published only once fully written.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rollcall import schemas
from rollcall.sources.publishing import published, publishing
from rollcall.workspace import COMPACT_PARQUET_OPTIONS

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

_JSON = {
    "encoding": "UTF-8",
    "ignoreNullFields": "false",
    "timestampNTZFormat": _TIME_FORMAT,
}

# Escape quotes by doubling rather than with backslashes, and disable trimming. The explicit line
# separator preserves carriage returns inside values.
_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TIME_FORMAT,
}

# Multiline CSV files are not splittable (each is read by a single task), so cap their size.
_CSV_ROWS_PER_FILE = 250_000

# Gzip files are not splittable either, and each line may hold an entire voting record.
_GZIP = {"compression": "gzip", "maxRecordsPerFile": "10000"}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").options(**COMPACT_PARQUET_OPTIONS).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files, failing on any record that cannot be parsed with the schema."""
    return (
        spark.read.schema(schema)
        .options(**_JSON, mode="FAILFAST")
        .json(published(spark, path))
    )


def write_json_lines(rows: DataFrame, path: str, compress: bool = False) -> DataFrame:
    """Overwrite a directory with JSON Lines files, including null fields, and read it back.

    If ``compress`` is set, the files are gzipped and end in ``.json.gz``.
    """
    with publishing(rows.sparkSession, path) as staging_dir:
        rows.write.mode("append").options(**_JSON, **(_GZIP if compress else {})).json(
            staging_dir
        )
    return read_json_lines(rows.sparkSession, path, rows.schema)


def _nested_columns(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, ArrayType | StructType)
    ]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output. An unquoted empty field is null; ``""`` is an empty string."""
    nested_columns = _nested_columns(schema)
    csv_schema = schemas.struct(
        **{
            field.name: schemas.TEXT if field.name in nested_columns else field.dataType
            for field in schema
        }
    )
    # Spark reads a quoted empty field as null unless nullValue is a sentinel absent from the data.
    reader = spark.read.schema(csv_schema).options(
        **_CSV, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    return reader.csv(published(spark, path)).withColumns(
        {
            name: F.from_json(name, schema[name].dataType, _JSON)
            for name in nested_columns
        }
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with CSV files, encoding nested columns as JSON, and read it back."""
    serialized = rows.withColumns(
        {name: F.to_json(name, _JSON) for name in _nested_columns(rows.schema)}
    )
    with publishing(rows.sparkSession, path) as staging_dir:
        serialized.write.mode("append").options(
            **_CSV, maxRecordsPerFile=_CSV_ROWS_PER_FILE
        ).csv(staging_dir)
    return read_csv(rows.sparkSession, path, rows.schema)
