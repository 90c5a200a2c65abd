"""Cleaning building blocks and the per-table cleaners.

Every cleaner follows the same order, which matters for its result:

1. drop exact repeated raw rows (before stripping, so rows that differ only in
   padding both survive);
2. strip U+0020 padding from text and turn the exact tokens ``''`` / ``'NaN'``
   into NULL;
3. table-specific typing (dates, amounts, upper-casing, derived status);
4. fill NULL text with ``'NA'`` (numbers, dates and timestamps stay NULL).

Steps 2-4 are one projection, so a cleaner costs one shuffle (the de-duplication)
and no extra pass. ``*_unfilled`` variants stop before step 4; the NULL profile
reads them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.parse import to_amount, to_iso_date
from claimwise.functions.text import MISSING_TEXT, MISSING_TOKENS, clean_text
from claimwise.schemas import (CLAIMS_COLUMNS, ENCOUNTERS_COLUMNS, GROUP_SUBGROUPS_COLUMNS,
                               PATIENTS_COLUMNS, RAW_CLAIMS_SCHEMA, SUBSCRIBERS_COLUMNS)

# Raw claim flag -> cleaned claim status. Anything else (or NULL) is 'NA'.
CLAIM_STATUS_MAP = {"Y": "REJECTED", "N": "ACCEPTED"}


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


# ---------------------------------------------------------------- building blocks

def drop_duplicate_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Whole-row distinct (NULL equals NULL), or distinct on ``subset`` when the
    data guarantees that rows equal on it are copies."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def trim_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: F.trim(F.col(c)) for c in cols if c in df.columns})


def nullify_tokens(df: DataFrame, tokens=MISSING_TOKENS,
                   columns: Iterable[str] | None = None) -> DataFrame:
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c))
                           for c in cols if c in df.columns})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def parse_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: to_iso_date(F.col(c)) for c in columns if c in df.columns})


def uppercase_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: F.upper(F.col(c)) for c in columns if c in df.columns})


def fill_missing_text(df: DataFrame, value: str = MISSING_TEXT) -> DataFrame:
    """Fill NULL in string columns only."""
    cols = string_columns(df)
    return df.fillna(value, subset=cols) if cols else df


def select_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` matched by name: an absent field is NULL, extra fields go."""
    present = set(df.columns)
    return df.select([(F.col(f.name).cast(f.dataType) if f.name in present
                       else F.lit(None).cast(f.dataType)).alias(f.name)
                      for f in schema.fields])


def _clean_text_columns(df: DataFrame, columns: Iterable[str] | None = None) -> dict[str, Column]:
    cols = list(columns) if columns is not None else string_columns(df)
    return {c: clean_text(F.col(c)) for c in cols}


# ---------------------------------------------------------------- table cleaners

def claim_status(flag: Column, status_map: Mapping[str, str] = CLAIM_STATUS_MAP) -> Column:
    expr = None
    for raw, status in status_map.items():
        expr = (F.when(flag == raw, status) if expr is None
                else expr.when(flag == raw, status))
    return expr.otherwise(MISSING_TEXT) if expr is not None else F.lit(MISSING_TEXT)


def typed_claims(raw: DataFrame, status_map: Mapping[str, str] = CLAIM_STATUS_MAP) -> DataFrame:
    """Row-wise claim cleaning (steps 2-3) with no de-duplication and no filling."""
    df = select_by_name(raw, RAW_CLAIMS_SCHEMA)
    text = _clean_text_columns(df, ["disease_name", "sub_id", "claim_or_rejected",
                                    "claim_type", "claim_amount", "claim_date"])
    return df.select(
        "claim_id", "patient_id",
        text["sub_id"].alias("sub_id"),
        to_amount(text["claim_amount"]).alias("claim_amount"),
        to_iso_date(text["claim_date"]).alias("claim_date"),
        claim_status(text["claim_or_rejected"], status_map).alias("claim_status"),
        text["claim_type"].alias("claim_type"),
        text["disease_name"].alias("disease_name"),
        "received_at",
    )


# Raw claims promise that rows equal in these columns are exact copies.
CLAIM_COPY_KEY = ("claim_id", "received_at")


def clean_claims_unfilled(raw: DataFrame, status_map=CLAIM_STATUS_MAP,
                          dedupe_on: Iterable[str] | None = CLAIM_COPY_KEY) -> DataFrame:
    """Claims after de-duplication and typing, before NULL text becomes 'NA'.

    Copies share (claim_id, received_at), so de-duplicating on that key equals
    whole-row distinct, and a query that needs only some claim columns still
    scans only those (the other columns are pruned through the de-duplication).
    ``dedupe_on=None`` compares whole rows: a hash aggregate keyed on every
    column, best when every column is needed anyway (as when writing the table).
    """
    return typed_claims(drop_duplicate_rows(select_by_name(raw, RAW_CLAIMS_SCHEMA), dedupe_on),
                        status_map)


def clean_claims(raw: DataFrame, status_map=CLAIM_STATUS_MAP,
                 dedupe_on: Iterable[str] | None = CLAIM_COPY_KEY) -> DataFrame:
    """Raw claim records -> cleaned claims, one row per surviving raw record.

    ``claim_amount`` becomes decimal(18,2) from plain decimal text, ``claim_date`` a
    date from yyyy-MM-dd text, and the raw flag becomes ``claim_status``
    (Y = REJECTED, N = ACCEPTED, anything else NA; case matters).
    """
    return fill_missing_text(clean_claims_unfilled(raw, status_map, dedupe_on))


def current_claims(raw: DataFrame, status_map=CLAIM_STATUS_MAP) -> DataFrame:
    """Current state of the claims: the cleaned latest version per claim_id.

    The latest version is picked on the raw rows (the arrival time is not changed by
    cleaning) with ``row_number() = 1`` over claim_id, which Spark executes with a
    partial per-partition group limit before the shuffle, so only candidate latest
    rows travel. Copies share claim_id and received_at, so the pick is exact.
    """
    from claimwise.operators.current import latest_per_key
    latest = latest_per_key(select_by_name(raw, RAW_CLAIMS_SCHEMA), "claim_id", "received_at")
    return fill_missing_text(typed_claims(latest, status_map))


def typed_patients(deduped: DataFrame, upper_gender: bool = True) -> DataFrame:
    text = _clean_text_columns(deduped, [c for c in PATIENTS_COLUMNS if c != "patient_id"])
    gender = F.upper(text["patient_gender"]) if upper_gender else text["patient_gender"]
    return deduped.select(
        F.col("patient_id").cast("bigint").alias("patient_id"),
        text["patient_name"].alias("patient_name"),
        gender.alias("patient_gender"),
        to_iso_date(text["patient_birth_date"]).alias("patient_birth_date"),
        text["patient_phone"].alias("patient_phone"),
        text["disease_name"].alias("disease_name"),
        text["city"].alias("city"),
        text["hospital_id"].alias("hospital_id"),
    )


def clean_patients_unfilled(raw: DataFrame, upper_gender: bool = True,
                            dedupe_after: bool = False) -> DataFrame:
    if dedupe_after:
        return drop_duplicate_rows(typed_patients(raw.select(*PATIENTS_COLUMNS), upper_gender))
    return typed_patients(drop_duplicate_rows(raw.select(*PATIENTS_COLUMNS)), upper_gender)


def clean_patients(raw: DataFrame, dedupe_after: bool = False) -> DataFrame:
    """Canonical patients cleaner: gender upper-cased, birth date parsed.

    Repeats are dropped on the raw text (so rows differing only in padding both
    survive); ``dedupe_after=True`` drops repeats after cleaning instead.
    """
    return fill_missing_text(clean_patients_unfilled(raw, True, dedupe_after))


def clean_patients_dated(raw: DataFrame, dedupe_after: bool = False) -> DataFrame:
    """Variant patients cleaner that keeps the gender text as given."""
    return fill_missing_text(clean_patients_unfilled(raw, False, dedupe_after))


def clean_subscribers_unfilled(raw: DataFrame, dedupe_after: bool = False) -> DataFrame:
    if dedupe_after:
        return drop_duplicate_rows(typed_subscribers(raw.select(*SUBSCRIBERS_COLUMNS)))
    return typed_subscribers(drop_duplicate_rows(raw.select(*SUBSCRIBERS_COLUMNS)))


def clean_subscribers(raw: DataFrame, dedupe_after: bool = False) -> DataFrame:
    """Subscribers cleaner: dates parsed, gender keeps its case, zip codes stay text."""
    return fill_missing_text(clean_subscribers_unfilled(raw, dedupe_after))


def clean_group_subgroups_unfilled(raw: DataFrame, dedupe_after: bool = False) -> DataFrame:
    if dedupe_after:
        return drop_duplicate_rows(typed_group_subgroups(raw.select(*GROUP_SUBGROUPS_COLUMNS)))
    return typed_group_subgroups(drop_duplicate_rows(raw.select(*GROUP_SUBGROUPS_COLUMNS)))


def clean_group_subgroups(raw: DataFrame, dedupe_after: bool = False) -> DataFrame:
    """Insurer-to-subgroup bridge cleaner. A pair whose raw copies differ only in
    padding appears twice (repeats are dropped before stripping)."""
    return fill_missing_text(clean_group_subgroups_unfilled(raw, dedupe_after))


def drop_repeated_encounters(raw: DataFrame, on: Iterable[str] | None = ("encounter_id",)) -> DataFrame:
    """Encounters without exact repeated rows. Encounters promise that rows equal in
    encounter_id are copies, so keying on it lets queries prune unused columns;
    ``on=None`` compares whole rows (a hash aggregate on every column)."""
    return drop_duplicate_rows(raw.select(*ENCOUNTERS_COLUMNS), on)


def clean_encounters(raw: DataFrame) -> DataFrame:
    """Hospital visits: repeats dropped, procedure and hospital text stripped,
    missing tokens made NULL and then 'NA'; other columns unchanged."""
    df = drop_repeated_encounters(raw, on=None)
    text = _clean_text_columns(df, ["hospital_id", "procedure_name"])
    return fill_missing_text(df.withColumns(text)).select(*ENCOUNTERS_COLUMNS)


def clean_hospitals(raw: DataFrame) -> DataFrame:
    """Hospital directory with the same cleaning as the other tables: the text
    NaN (e.g. in ``state``) becomes missing and then 'NA'."""
    cols = ["hospital_id", "hospital_name", "city", "state", "country"]
    df = drop_duplicate_rows(raw.select(*cols))
    return fill_missing_text(df.withColumns(_clean_text_columns(df, cols)))


def typed_subscribers(deduped: DataFrame) -> DataFrame:
    text = _clean_text_columns(deduped, SUBSCRIBERS_COLUMNS)
    dates = {"birth_date", "eff_date", "term_date"}
    return deduped.select([(to_iso_date(text[c]) if c in dates else text[c]).alias(c)
                           for c in SUBSCRIBERS_COLUMNS])


def typed_group_subgroups(deduped: DataFrame) -> DataFrame:
    text = _clean_text_columns(deduped, GROUP_SUBGROUPS_COLUMNS)
    return deduped.select([text[c].alias(c) for c in GROUP_SUBGROUPS_COLUMNS])


# The four cleaned tables, by raw table name: (drop repeats, row-wise typing).
# A cleaner is ``fill_missing_text(typed(dedupe(raw)))``. These write or profile
# every column, so repeats are whole rows (hash aggregate on all columns).
TABLE_CLEANERS = {
    "claims": (lambda raw: drop_duplicate_rows(select_by_name(raw, RAW_CLAIMS_SCHEMA)),
               typed_claims),
    "patients": (lambda raw: drop_duplicate_rows(raw.select(*PATIENTS_COLUMNS)),
                 typed_patients),
    "subscribers": (lambda raw: drop_duplicate_rows(raw.select(*SUBSCRIBERS_COLUMNS)),
                    typed_subscribers),
    "group_subgroups": (lambda raw: drop_duplicate_rows(raw.select(*GROUP_SUBGROUPS_COLUMNS)),
                        typed_group_subgroups),
}

CLEANED_COLUMNS = {
    "claims": CLAIMS_COLUMNS,
    "patients": PATIENTS_COLUMNS,
    "subscribers": SUBSCRIBERS_COLUMNS,
    "group_subgroups": GROUP_SUBGROUPS_COLUMNS,
}
