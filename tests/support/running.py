"""Helpers for running jobs concurrently and simulating a cluster failure mid-run."""

import itertools
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


def run_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable
) -> Iterator[dict[Callable, Future]]:
    """Submit each distinct ``job`` parameter of the module's selected tests to a thread pool.

    On small inputs, a job spends most of its time in query planning, which uses only one core.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    jobs = [test.callspec.params["job"] for test in tests if "job" in test.fixturenames]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {job: pool.submit(run_job, job) for job in dict.fromkeys(jobs)}
        pool.shutdown(cancel_futures=True)


class SimulatedInterruption(Exception):
    """The simulated stop."""


@contextmanager
def stop_after_write(number: int) -> Iterator[None]:
    """Interrupt the enclosed job right after its n-th Parquet write and assert that it fails."""
    original_write = DataFrameWriter.parquet
    write_counter = itertools.count(1)

    def write_then_interrupt(*args, **kwargs):
        original_write(*args, **kwargs)
        if next(write_counter) == number:
            raise SimulatedInterruption("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_then_interrupt)
        yield
