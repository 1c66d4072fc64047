"""Catch-up job that runs all layers, from the message backlog to the client summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from linkgauge.plans.refresh import rebuild_gold
from linkgauge.sources.lake import Lake, read_silver
from linkgauge.streaming.ingest import ingest_messages
from linkgauge.streaming.runner import StreamJob


def run_catch_up(
    messages: DataFrame, lake: Lake, run_time: datetime | None = None
) -> DataFrame:
    """Stream the backlog into Bronze and Silver, then rebuild and return Gold.

    Gold is built from committed stream output only. Orphan files from failed attempts are ignored.
    """
    ingest_messages(
        messages, lake.bronze, lake.silver, StreamJob(lake.checkpoints, trigger=None)
    )
    return rebuild_gold(
        read_silver(messages.sparkSession, lake.silver), lake.gold, run_time
    )
