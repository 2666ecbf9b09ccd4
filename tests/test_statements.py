"""Tests comparing each job with its reference SQL on edge-case, sample and empty inputs."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from podiumlake.jobs import JOB_GROUPS, JOBS
from podiumlake.sources.scratch import scratch_folder
from podiumlake.sources.store import Store
from podiumlake.statements import statement_names
from podiumlake.warehouse.tables import MODELS
from tests.support import assert_matches_reference_sql

# The bronze tables include a load timestamp; their reference SQL covers all other columns.
BRONZE_STATEMENTS = {
    "bronze_accepted": "admitted_rows",
    "bronze_rejected": "quarantined_rows",
}
JOBS_WITH_STATEMENTS = [
    name for name in JOBS if name in statement_names() or name in BRONZE_STATEMENTS
]

# These jobs write warehouse tables, so each gets a scratch store rather than the shared warehouse.
WRITER_JOBS = {
    job.__name__ for group in ("Builds", "Single tables") for job in JOB_GROUPS[group]
} | {"quarantine_replay"}


@dataclass(frozen=True)
class WarehouseOverlayStore(Store):
    """A per-job store that shares only the sixteen warehouse tables with other jobs."""

    warehouse: Store | None = None

    def path(self, layer, name):
        return (
            self.warehouse.path(layer, name)
            if name in MODELS
            else super().path(layer, name)
        )


def _compare(spark, name, data_dir, warehouse):
    job = JOBS[name]
    if (
        warehouse
        and name not in WRITER_JOBS
        and "store" in inspect.signature(job).parameters
    ):
        result_df = job(
            spark,
            data_dir,
            WarehouseOverlayStore(
                spark, scratch_folder(spark, name), warehouse=warehouse
            ),
        )
    else:
        result_df = job(spark, data_dir)
    assert_matches_reference_sql(
        result_df.drop("_loaded_at"), BRONZE_STATEMENTS.get(name, name), data_dir
    )


@pytest.fixture(scope="module", params=["awkward", "sample", "empty"])
def comparisons(request, spark):
    """Yield a comparison future for each selected job. They run concurrently because each one mostly waits.

    Jobs start from the raw source for the edge-case data and from a stored warehouse for the other datasets.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    warehouse = (
        None
        if request.param == "awkward"
        else request.getfixturevalue(f"{request.param}_store")
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(_compare, spark, name, data_dir, warehouse)
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in {*JOBS_WITH_STATEMENTS, *WRITER_JOBS}]
)
def test_other_jobs_return_no_rows_for_empty_source(
    spark, empty_dir, empty_store, name
):
    assert JOBS[name](spark, empty_dir, empty_store).collect() == []
