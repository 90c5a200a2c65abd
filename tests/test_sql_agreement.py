"""Every job that has a SQL statement of its result must return the same rows as
that statement run in DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from claimwise.plans import actuarial, analytics, care, cleaning, coverage, exports, quality, reports
from claimwise.plans.inputs import Inputs
from claimwise.streaming import calls as streaming_calls
from claimwise.streaming import claims as streaming_claims

from result_comparison import assert_same, data_root, duck

MODULES = (reports, care, actuarial, cleaning, coverage, quality, exports, analytics, streaming_calls, streaming_claims)
SKIP = {"CLEANED_VIEWS_SQL", "CURRENT_CLAIMS_SQL", "LOADED_INSURERS_SQL", "LOADED_SUBGROUPS_SQL",
        "HEAVY_HITTER_DISEASES_EXACT_SQL"}


def _pairs():
    out = []
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name not in SKIP:
                job = getattr(mod, name[:-4].lower(), None)
                if callable(job):
                    out.append((name[:-4].lower(), job, getattr(mod, name)))
    return out


PAIRS = _pairs()


def test_every_job_with_sql_is_found():
    names = {p[0] for p in PAIRS}
    assert {"city_most_claims", "clean_claims", "null_profile", "household_linking",
            "claims_arrival_windows", "publish_warehouse"} <= names
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_mid_scale(spark, sf_mid, name, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_on_odd_rows(spark, name, job, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same(job(spark, odd), duck(odd), sql)


def test_claim_export_round_trips_exactly(spark, sf_small):
    got = exports.export_cleaned_claims_json(spark, sf_small)
    assert_same(got, duck(sf_small), cleaning.CLEAN_CLAIMS_SQL)
    want_types = [f.dataType for f in Inputs(spark, sf_small).claims.schema]
    assert [f.dataType for f in got.schema] == want_types


def test_disease_ranking_order(spark, sf_mid):
    got = [tuple(r) for r in reports.disease_claim_ranking(spark, sf_mid).collect()]
    want = sorted(got, key=lambda r: (-r[1], r[0].encode("utf-8")))
    assert got == want
    assert got[0][2] == 1


def test_preview_order(spark, sf_mid):
    got = [(r.claim_id, r.received_at) for r in reports.claims_preview(spark, sf_mid).collect()]
    assert len(got) == 20 and got == sorted(got)
