"""Loading the campaign feeds.

Each feed is a Parquet table ``<folder>/<name>.parquet`` (a file or a folder of part files).
Reading checks the file's own schema against the declared one and fails on a missing column or
a column of another type, instead of letting a user-supplied schema silently fill NULLs. The
returned DataFrame selects the declared columns in declared order; the selection is lazy, so
Catalyst still prunes every column a query does not use from the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from offerwatch.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A feed lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns of `df`, failing if any is missing or typed differently."""
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        found = actual.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[df[actual[f.name.lower()].name].alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one campaign feed from `folder` and conform it to its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), SCHEMAS[name], name)


@dataclass(frozen=True)
class CampaignTables:
    """The five campaign feeds as DataFrames."""

    base: DataFrame
    call_record: DataFrame
    decision: DataFrame
    change_record: DataFrame
    letter: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, folder: str) -> CampaignTables:
    """Read all five feeds from `folder`. Nothing is scanned until a query runs."""
    return CampaignTables(**{name: read_table(spark, folder, name) for name in TABLE_NAMES})
