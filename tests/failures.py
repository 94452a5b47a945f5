"""Fault injection helpers that simulate a job crashing at a given step."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from tallyhouse.streaming.runner import Batch, StreamRun


class InjectedFailure(Exception):
    """Raised by tests to simulate a crash."""


@contextmanager
def stopping_at(
    target_class: type, method_name: str, path_substring: str
) -> Iterator[None]:
    """Patch a method to fail on any table or folder whose path contains ``path_substring``."""
    original_method = getattr(target_class, method_name)

    def fail_on_matching_path(self, *args):
        if path_substring not in getattr(self, "folder", self).path:
            return original_method(self, *args)
        raise InjectedFailure(f"stopped at {method_name}")

    with patch.object(target_class, method_name, fail_on_matching_path):
        yield


def with_batch_redelivery(job):
    """Wrap a streaming job so each batch fails once after it is written and is then replayed."""
    failed_load_ids = set()

    class FailingRun(StreamRun):
        def start(self, stream, handler, mode="append"):
            def handle_and_fail(batch: Batch) -> None:
                handler(batch)
                if batch.load_id not in failed_load_ids:
                    failed_load_ids.add(batch.load_id)
                    raise InjectedFailure("after the batch was stored")

            return super().start(stream, handle_and_fail, mode)

    def run_with_restarts(source, run: StreamRun):
        initial_failure_count = len(failed_load_ids)
        while True:
            try:
                (query := job(source, FailingRun(run.checkpoint))).awaitTermination()
            except StreamingQueryException as exc:
                assert "after the batch was stored" in str(exc)
            else:
                assert (
                    len(failed_load_ids) > initial_failure_count
                ), "the stream had no batch to fail on"
                return query

    return run_with_restarts
