"""Reading named tables from a tables folder, with a schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelake.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A source lacks a required column or has it with another type."""


def check_schema(df: DataFrame, expected: StructType, source: str = "source") -> DataFrame:
    """Select the expected columns in order, failing on a missing or mistyped one.

    Extra columns are ignored; nothing is cast, so a wrong type is an error.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` and check it against the table's schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    expected = TABLES.get(name)
    return check_schema(df, expected, name) if expected is not None else df


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by qualified (``db.table``) or current-database name."""
    return spark.table(name)
