"""Fault injection helpers that simulate crashes between writes, unreadable files and worker loss."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from closebook.storage import files


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def crash_after_each_commit():
    """Simulate a crash after every table commit. Yields a function that retries a job until it completes."""
    original_publish = files.publish_text

    def publish_and_crash(*args):
        original_publish(*args)
        raise SimulatedCrash("planned crash")

    with patch.object(files, "publish_text", publish_and_crash):
        yield _retry_until_complete


def _retry_until_complete(job):
    """Retry a job after each simulated crash and return the number of crashes."""
    for n_crashes in range(100):
        try:
            job()
        except (SimulatedCrash, StreamingQueryException) as error:
            if "planned crash" not in str(error):
                raise
        else:
            return n_crashes
    raise AssertionError("the job repeats its writes without end")


@contextmanager
def spoil_files(paths):
    """Temporarily corrupt the given files to verify that a job does not read them."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"corrupted for this test, so that opening the file fails")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@contextmanager
def losing_shuffle_output(spark, jobs_apart=6):
    """Repeatedly report Spark's only worker as lost, invalidating all shuffle output written so far.

    Yields a list that records the id of the latest active job at each simulated loss.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    affected_job_ids = []
    stop_event = threading.Event()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_worker_losses():
        while not stop_event.wait(0.05):
            active_job_ids = spark.sparkContext.statusTracker().getActiveJobsIds()
            if active_job_ids and (
                not affected_job_ids
                or min(active_job_ids) >= affected_job_ids[-1] + jobs_apart
            ):
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost on purpose"
                )
                affected_job_ids.append(max(active_job_ids))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_losses)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()
