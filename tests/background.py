"""Run small jobs concurrently in a background process while other tests run in the main process."""

import traceback
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa

from caretrail.plans import catalog
from tests.support import start_session


class Outcome(NamedTuple):
    rows: pa.Table | None
    plan: str
    error: str | None = None


def run_jobs(
    scratch: Path, cases: list[tuple[str, str]]
) -> dict[tuple[str, str], Outcome]:
    """Run each case and return the outcomes keyed by (source directory, job name)."""
    spark = start_session(scratch)
    jobs = catalog.discover_jobs()

    def run_case(case: tuple[str, str]) -> Outcome:
        source_dir, job_name = case
        try:
            result = jobs[job_name](spark, source_dir)
            return Outcome(
                result.toArrow(), result._jdf.queryExecution().executedPlan().toString()
            )
        except Exception:
            return Outcome(None, "", traceback.format_exc())

    with ThreadPoolExecutor(5) as pool:
        return dict(zip(cases, pool.map(run_case, cases), strict=True))
