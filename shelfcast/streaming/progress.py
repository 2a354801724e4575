"""Running a stream over all the input that has arrived."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def finish(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait until ``query`` has read all its input; stop it with an error when the time runs out.

    Progress is saved after each batch, so a later run goes on where this one was stopped.
    """
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"the stream has not read all its input within {timeout_seconds} seconds")
