"""The typed warehouse: two catalog namespaces of Parquet tables with declared types.

Tables are created only when absent and their contents are replaced on every
load (``insertInto(..., overwrite=True)``), so publishing twice leaves the same
contents. Columns are matched by position and ``VARCHAR(n)`` widths are enforced
on insert: text longer than its declared width fails the load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.parse import to_amount
from claimwise.functions.text import nullify_tokens
from claimwise.operators.cleaning import rename_columns
from claimwise.schemas import CLEANED_DDL, RESULTS_DDL
from claimwise.sources.files import read_csv, read_json


def create_warehouse(spark: SparkSession, location: str, cleaned_db: str = "cleaned",
                     results_db: str = "results",
                     cleaned_ddl: Mapping[str, str] = CLEANED_DDL,
                     results_ddl: Mapping[str, str] = RESULTS_DDL) -> None:
    """Create both namespaces and all their tables if absent; tables that exist are
    pointed at ``location``, and what they held elsewhere stays where it is."""
    for db, ddl in ((cleaned_db, cleaned_ddl), (results_db, results_ddl)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}/{db}'")
        for table, columns in ddl.items():
            spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{table} ({columns}) USING parquet "
                      f"LOCATION '{location}/{db}/{table}'")
            spark.sql(f"ALTER TABLE {db}.{table} SET LOCATION '{location}/{db}/{table}'")


def load_table(df: DataFrame, table: str, overwrite: bool = True) -> int:
    """Insert ``df`` into catalog ``table`` by position, replacing its contents by
    default; returns the rows written (counted during the insert)."""
    obs = Observation(f"load_{table}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table, overwrite=overwrite)
    return int(obs.get.get("rows", 0) or 0)


def load_csv_by_position(spark: SparkSession, path: str, table: str, overwrite: bool = True,
                         line_breaks_in_text: bool = False) -> int:
    """Bulk-load a headered CSV folder into a typed table: whatever the header says, fields
    are converted to the table's types by position. An empty field is NULL, and so is an
    amount that is no plain decimal number."""
    target = spark.table(table).schema.fields
    raw = read_csv(spark, path, line_breaks_in_text=line_breaks_in_text)
    named = rename_columns(raw, dict(zip(raw.columns, (f"_{k}" for k in range(len(target))))))

    def typed(k: int, field: T.StructField) -> Column:
        text = nullify_tokens(f"_{k}", ("",))
        value = to_amount(text) if isinstance(field.dataType, T.DecimalType) else text
        return value.cast(field.dataType).alias(field.name)
    return load_table(named.select(*[typed(k, field) for k, field in enumerate(target)]), table, overwrite)


def load_json_by_name(spark: SparkSession, path: str, table: str, overwrite: bool = True) -> int:
    """Bulk-load JSON records into a typed table, matching keys to column names:
    an absent key gives NULL, extra keys are ignored. Values are read with the
    table's types, so amounts keep all their digits."""
    return load_table(read_json(spark, path, spark.table(table).schema), table, overwrite)
