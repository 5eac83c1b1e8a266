"""Each deterministic job against its reference SQL, on the sf0.01 tables and the odd-rows tables."""

import os

import pytest

from comparison import compare, duck
from replenix.plans import audits, batch, jobs, loading
from replenix.plans.oracles import ORACLES

JOBS = {**{n: getattr(jobs, n) for n in dir(jobs) if not n.startswith("_")},
        **{n: getattr(loading, n) for n in dir(loading) if not n.startswith("_")},
        **{n: getattr(audits, n) for n in dir(audits) if not n.startswith("_")},
        "join_inventory": loading.join_inventory_snapshot,
        "prepare_sales": batch.prepare_sales, "upload_sales": batch.upload_sales,
        "validation_report": batch.validation_report, "forecast_replenishment": batch.forecast_replenishment}
BATCH_ONLY = {n for n in ORACLES if n not in JOBS}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(n for n in ORACLES if n in JOBS))
def test_job_matches_reference_sql(spark, folder, name):
    problems = compare(JOBS[name](spark, folder), duck(folder), ORACLES[name])
    assert not problems, "\n".join(problems)


def test_every_oracle_has_a_job():
    assert BATCH_ONLY <= {"stream_daily_demand", "stream_stock_alerts"}
