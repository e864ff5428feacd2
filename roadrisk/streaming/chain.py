"""Start and stop multiple streaming queries as a unit."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql.streaming import StreamingQuery

Stage = Callable[[str | None], StreamingQuery]


class StreamingJob(Protocol):
    """A job with one or more streaming queries. Its active ``queries`` may change over time."""

    queries: list[StreamingQuery]

    def catch_up(self) -> None:
        """Process all available data."""

    def start(self, interval: str) -> None:
        """Start the queries with the given trigger interval. They run until :meth:`stop` is called."""

    def stop(self) -> None:
        """Stop all active queries."""


class _SingleQueryJob:
    def __init__(self, stage: Stage):
        self._stage = stage
        self.queries: list[StreamingQuery] = []

    def catch_up(self) -> None:
        self._stage(None).awaitTermination()

    def start(self, interval: str) -> None:
        self.queries.append(self._stage(interval))

    def stop(self) -> None:
        while self.queries:
            self.queries.pop().stop()


class JobChain:
    """A sequence of jobs that may each read upstream output. A stage starts one query, given a trigger interval."""

    def __init__(self, *parts: Stage | StreamingJob):
        self._jobs = [
            _SingleQueryJob(part) if callable(part) else part for part in parts
        ]

    @property
    def queries(self) -> list[StreamingQuery]:
        """The active queries, in chain order."""
        return [query for job in self._jobs for query in job.queries]

    def catch_up(self) -> None:
        """Process all available data through each job in order."""
        for job in self._jobs:
            job.catch_up()

    def start(self, interval: str) -> None:
        """Run all jobs concurrently until :meth:`stop` is called. If any fails to start, all are stopped."""
        try:
            for job in self._jobs:
                job.start(interval)
        except BaseException:
            self.stop()
            raise

    def stop(self) -> None:
        """Stop all jobs."""
        for job in self._jobs:
            job.stop()

    def wait(self) -> None:
        """Block until the chain is stopped or a query terminates, then stop the rest and raise its error, if any."""
        try:
            while queries := self.queries:
                if any(
                    query.awaitTermination(1) and query in self.queries
                    for query in queries
                ):
                    break
        finally:
            self.stop()
