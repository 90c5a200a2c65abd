"""Typed loading of the reference tables (insurers, hospitals, diseases, subgroups).

These tables are loaded as they are: no trimming, no de-duplication, no filling.
Only amount text becomes decimal(18,2) (NULL when it is not a plain decimal
number), so the text ``NaN`` in a hospital's state survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.parse import to_amount

# Published name of each reference table, by raw table name.
REFERENCE_TABLE_NAMES = {"insurers": "groups", "hospitals": "hospital",
                         "diseases": "disease", "subgroups": "subgroup"}


def load_insurers(raw: DataFrame) -> DataFrame:
    return raw.select("country", to_amount("premium_written").alias("premium_written"),
                      "zipcode", "grp_id", "grp_name", "grp_type", "city",
                      F.col("year").cast("int").alias("year"))


def load_hospitals(raw: DataFrame) -> DataFrame:
    return raw.select("hospital_id", "hospital_name", "city", "state", "country")


def load_diseases(raw: DataFrame) -> DataFrame:
    return raw.select("subgrp_id", F.col("disease_id").cast("bigint").alias("disease_id"),
                      "disease_name")


def load_subgroups(raw: DataFrame) -> DataFrame:
    return raw.select("subgrp_id", "subgrp_name",
                      to_amount("monthly_premium").alias("monthly_premium"))


LOADERS = {"insurers": load_insurers, "hospitals": load_hospitals,
           "diseases": load_diseases, "subgroups": load_subgroups}
