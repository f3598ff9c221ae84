"""Logs streaming query progress: one line per micro-batch, including the rejected record count."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from lensmill.operators.messages import is_accepted

log = logging.getLogger(__name__)

# Key of the record counts in a query progress event's observed metrics.
OBSERVATION_NAME = "records"


def observe_record_counts(decoded_df: DataFrame) -> DataFrame:
    """Attach ``accepted`` and ``rejected`` record counts as observed metrics, avoiding an extra Spark job."""
    accepted_count = count_if(is_accepted())
    rejected_count = count_if(~is_accepted())
    return decoded_df.observe(
        OBSERVATION_NAME,
        accepted_count.alias("accepted"),
        rejected_count.alias("rejected"),
    )


class ProgressLog(StreamingQueryListener):
    """Logs query starts, progress and failures. Register it with ``spark.streams.addListener``, as the CLI does."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("%s started as stream %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        metrics = progress.observedMetrics.get(OBSERVATION_NAME)
        log.info(
            "%s: micro-batch %d read %d rows in %d ms%s",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            (
                f", accepted {metrics.accepted} and rejected {metrics.rejected}"
                if metrics
                else ""
            ),
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            log.error("Stream %s failed: %s", event.id, event.exception)
