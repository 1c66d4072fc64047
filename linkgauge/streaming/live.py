"""Long-running Bronze and Silver ingestion on a processing-time trigger, with automatic restart."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from time import monotonic, sleep

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from linkgauge.sources.lake import Lake
from linkgauge.streaming.ingest import WATERMARK_DELAY, ingest_messages
from linkgauge.streaming.runner import DEFAULT_TRIGGER, StreamJob

logger = logging.getLogger(__name__)

RESTART_BACKOFF_SECONDS = (5, 30, 120)
# A failure after this much uptime is treated as unrelated and resets the retry count.
_HEALTHY_UPTIME_SECONDS = 600


def run_live(
    messages: DataFrame,
    lake: Lake,
    trigger: str = DEFAULT_TRIGGER,
    delay: str = WATERMARK_DELAY,
    restart_pauses: Sequence[float] = RESTART_BACKOFF_SECONDS,
    until_idle: bool = False,
) -> None:
    """Ingest a message stream, such as ``Topic(...).stream(spark)``, into the lake until stopped.

    If either query fails, for example during a broker or storage outage, both restart from their
    checkpoints after a backoff. The exception is re-raised once ``restart_pauses`` is exhausted.
    """
    job = StreamJob(lake.checkpoints, trigger, until_idle)
    retry_count = 0
    while True:
        start_time = monotonic()
        try:
            return ingest_messages(messages, lake.bronze, lake.silver, job, delay)
        except StreamingQueryException:
            if monotonic() - start_time > _HEALTHY_UPTIME_SECONDS:
                retry_count = 0
            if retry_count == len(restart_pauses):
                raise
            logger.exception(
                "ingestion failed; resuming in %s seconds", restart_pauses[retry_count]
            )
            sleep(restart_pauses[retry_count])
            retry_count += 1
