"""Table names, column orders and declared warehouse types.

Raw tables arrive as Parquet files named ``<table>.parquet`` in an input folder
(text columns hold the file text). Cleaned and published tables use the
warehouse names and types below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw table names as they land in the input folder.
RAW_TABLES = ("claims", "patients", "subscribers", "encounters", "subgroups",
              "diseases", "hospitals", "insurers", "group_subgroups", "hospital_bills",
              "service_contacts", "policy_changes")

# Raw claim record layout, used to read the claims feed with a fixed schema.
RAW_CLAIMS_SCHEMA = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("disease_name", T.StringType()),
    T.StructField("sub_id", T.StringType()),
    T.StructField("claim_or_rejected", T.StringType()),
    T.StructField("claim_type", T.StringType()),
    T.StructField("claim_amount", T.StringType()),
    T.StructField("claim_date", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Raw layouts of every table (DDL text or a StructType), so reads need no
# schema-inference pass.
RAW_SCHEMAS = {
    "claims": RAW_CLAIMS_SCHEMA,
    "patients": (
        "patient_id bigint, patient_name string, patient_gender string, "
        "patient_birth_date string, patient_phone string, disease_name string, city string, "
        "hospital_id string"),
    "subscribers": (
        "sub_id string, first_name string, last_name string, street string, birth_date string, "
        "gender string, phone string, country string, city string, zip_code string, "
        "subgrp_id string, elig_ind string, eff_date string, term_date string"),
    "encounters": (
        "encounter_id bigint, patient_id bigint, hospital_id string, cashless_flag boolean, "
        "total_charges decimal(18,2), procedure_name string, procedure_date date"),
    "hospital_bills": (
        "bill_id bigint, patient_id bigint, hospital_id string, sub_id string, "
        "billed_amount decimal(18,2), bill_date date"),
    "service_contacts": (
        "contact_id bigint, caller_name string, birth_date string, phone string, contact_date date"),
    "policy_changes": (
        "sub_id string, recorded_at timestamp_ntz, subgrp_id string, elig_ind string, "
        "eff_date string, term_date string"),
    "subgroups": ("subgrp_id string, subgrp_name string, monthly_premium string"),
    "diseases": ("subgrp_id string, disease_id bigint, disease_name string"),
    "hospitals": (
        "hospital_id string, hospital_name string, city string, state string, country string"),
    "insurers": (
        "country string, premium_written string, zipcode string, grp_id string, grp_name string, "
        "grp_type string, city string, year int"),
    "group_subgroups": ("subgrp_id string, grp_id string"),
}

CLAIMS_COLUMNS = ("claim_id", "patient_id", "sub_id", "claim_amount", "claim_date",
                  "claim_status", "claim_type", "disease_name", "received_at")
# The layout of cleaned claims, to read them where no file tells it.
CLEANED_CLAIMS_DDL = ("claim_id bigint, patient_id bigint, sub_id string, claim_amount decimal(18,2), "
                      "claim_date date, claim_status string, claim_type string, "
                      "disease_name string, received_at timestamp_ntz")
PATIENTS_COLUMNS = ("patient_id", "patient_name", "patient_gender", "patient_birth_date",
                    "patient_phone", "disease_name", "city", "hospital_id")
SUBSCRIBERS_COLUMNS = ("sub_id", "first_name", "last_name", "street", "birth_date", "gender",
                       "phone", "country", "city", "zip_code", "subgrp_id", "elig_ind",
                       "eff_date", "term_date")
GROUP_SUBGROUPS_COLUMNS = ("subgrp_id", "grp_id")
ENCOUNTERS_COLUMNS = ("encounter_id", "patient_id", "hospital_id", "cashless_flag",
                      "total_charges", "procedure_name", "procedure_date")

# Declared warehouse types, one DDL column list per published table. Widths are
# the warehouse's own, except subscriber.street: raw streets run past 450
# characters, so it is declared wider than the original 255 to let the load pass.
CLEANED_DDL = {
    "claims": """claim_id BIGINT, patient_id BIGINT, sub_id VARCHAR(50),
        claim_amount DECIMAL(18,2), claim_date DATE, claim_status VARCHAR(50),
        claim_type VARCHAR(100), disease_name VARCHAR(255), received_at TIMESTAMP_NTZ""",
    "patients": """patient_id BIGINT, patient_name VARCHAR(255), patient_gender VARCHAR(20),
        patient_birth_date DATE, patient_phone VARCHAR(50), disease_name VARCHAR(255),
        city VARCHAR(100), hospital_id VARCHAR(50)""",
    "subscriber": """sub_id VARCHAR(50), first_name VARCHAR(100), last_name VARCHAR(100),
        street VARCHAR(1000), birth_date DATE, gender VARCHAR(20), phone VARCHAR(50),
        country VARCHAR(100), city VARCHAR(100), zip_code VARCHAR(20), subgrp_id VARCHAR(50),
        elig_ind VARCHAR(10), eff_date DATE, term_date DATE""",
    "group_subgroup": "subgrp_id VARCHAR(50), grp_id VARCHAR(50)",
    "groups": """country VARCHAR(100), premium_written DECIMAL(18,2), zipcode VARCHAR(20),
        grp_id VARCHAR(50), grp_name VARCHAR(255), grp_type VARCHAR(50), city VARCHAR(100),
        year INT""",
    "hospital": """hospital_id VARCHAR(50), hospital_name VARCHAR(255), city VARCHAR(100),
        state VARCHAR(100), country VARCHAR(100)""",
    "disease": "subgrp_id VARCHAR(50), disease_id BIGINT, disease_name VARCHAR(255)",
}

RESULTS_DDL = {
    "disease_max_claims": "disease_name VARCHAR(255), total_claims BIGINT",
    "subscribers_age_lt_30_subgroup": """sub_id VARCHAR(50), first_name VARCHAR(100),
        last_name VARCHAR(100), street VARCHAR(1000), birth_date DATE, gender VARCHAR(20),
        phone VARCHAR(50), country VARCHAR(100), city VARCHAR(100), zip_code VARCHAR(20),
        subgrp_id VARCHAR(50), elig_ind VARCHAR(10), eff_date DATE, term_date DATE, age INT""",
    "group_max_subgroups": "grp_id VARCHAR(50), total_subgroups BIGINT",
    "hospital_most_patients": "hospital_id VARCHAR(50), total_patients BIGINT",
    "subgroup_most_subscriptions": "subgrp_id VARCHAR(50), total_subscriptions BIGINT",
    "total_rejected_claims": "total_rejected_claims BIGINT",
    "city_most_claims": "city VARCHAR(100), total_claims BIGINT",
    "policy_type_most_subscribed": "grp_type VARCHAR(50), total_subscriptions BIGINT",
    "avg_monthly_premium": "average_monthly_premium DECIMAL(18,2)",
    "most_profitable_group": """grp_id VARCHAR(50), grp_name VARCHAR(255), grp_type VARCHAR(50),
        premium_written DECIMAL(18,2)""",
    "patients_below_18_cancer": """patient_id BIGINT, patient_name VARCHAR(255),
        patient_gender VARCHAR(20), patient_birth_date DATE, disease_name VARCHAR(255),
        city VARCHAR(100), hospital_id VARCHAR(50), age INT""",
}

# Documented links between tables: (child table, child key, parent table, parent key).
RELATIONSHIPS = (
    ("claims", "patient_id", "patients", "patient_id"),
    ("claims", "sub_id", "subscribers", "sub_id"),
    ("patients", "hospital_id", "hospitals", "hospital_id"),
    ("subscribers", "subgrp_id", "group_subgroups", "subgrp_id"),
    ("group_subgroups", "grp_id", "insurers", "grp_id"),
    ("diseases", "subgrp_id", "group_subgroups", "subgrp_id"),
)
