"""Lazily cleaned and loaded inputs of one raw folder, shared by the report jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators import cleaning as C
from claimwise.operators import reference as R
from claimwise.schemas import RAW_CLAIMS_SCHEMA
from claimwise.sources.tables import read_raw


class Inputs:
    """Cleaned (claims, patients, subscribers, bridge, encounters) and loaded
    (insurers, hospitals, diseases, subgroups) tables of ``input_dir``.

    Nothing is computed here: each property is a lazy plan over the raw Parquet
    files, so a report only scans the columns and rows it uses.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.input_dir = input_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.input_dir, name)

    @property
    def claims(self) -> DataFrame:
        return C.clean_claims(self.raw("claims"))

    def claims_columns(self, *columns: str) -> DataFrame:
        """Cleaned claims restricted to ``columns`` (cleaned names).

        Copies share (claim_id, received_at), so distinct over those two plus the
        raw columns behind ``columns`` removes exactly the repeats. Every column
        is then a grouping key (a hash aggregate) and the scan reads only those
        raw columns.
        """
        raw_of = {"claim_status": "claim_or_rejected"}
        needed = ["claim_id", "received_at"] + [raw_of.get(c, c) for c in columns
                                                if c not in ("claim_id", "received_at")]
        raw = C.select_by_name(self.raw("claims"), RAW_CLAIMS_SCHEMA).select(*needed).distinct()
        return C.fill_missing_text(C.typed_claims(raw)).select(*columns)

    @property
    def current_claims(self) -> DataFrame:
        return C.current_claims(self.raw("claims"))

    @property
    def patients(self) -> DataFrame:
        return C.clean_patients(self.raw("patients"))

    @property
    def subscribers(self) -> DataFrame:
        return C.clean_subscribers(self.raw("subscribers"))

    @property
    def bridge(self) -> DataFrame:
        return C.clean_group_subgroups(self.raw("group_subgroups"))

    @property
    def encounters(self) -> DataFrame:
        """Encounters with exact repeats dropped (values otherwise as given)."""
        return C.drop_repeated_encounters(self.raw("encounters"))

    @property
    def insurers(self) -> DataFrame:
        return R.load_insurers(self.raw("insurers"))

    @property
    def hospitals(self) -> DataFrame:
        return R.load_hospitals(self.raw("hospitals"))

    @property
    def diseases(self) -> DataFrame:
        return R.load_diseases(self.raw("diseases"))

    @property
    def subgroups(self) -> DataFrame:
        return R.load_subgroups(self.raw("subgroups"))


class StoredInputs(Inputs):
    """Inputs whose cleaned and loaded tables are already stored (for instance the
    tables just published to the warehouse): ``read(name)`` returns the stored
    ``claims``, ``patients``, ``subscribers``, ``bridge`` or ``insurers`` table, so
    results computed after a publish read them instead of cleaning again.
    """

    def __init__(self, spark: SparkSession, input_dir: str, read: Callable[[str], DataFrame]):
        super().__init__(spark, input_dir)
        self._read = read

    def _stored(self, name: str) -> DataFrame:
        return self._read(name)

    @property
    def claims(self) -> DataFrame:
        return self._stored("claims")

    @property
    def patients(self) -> DataFrame:
        return self._stored("patients")

    @property
    def subscribers(self) -> DataFrame:
        return self._stored("subscribers")

    @property
    def bridge(self) -> DataFrame:
        return self._stored("bridge")

    @property
    def insurers(self) -> DataFrame:
        return self._stored("insurers")
