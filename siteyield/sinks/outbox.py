"""Outbox that queues alert messages as JSON Lines for a relay to post to a chat room.

Spark may run a task more than once, so it never posts messages directly. Each record contains
the ``destination``, the ready-to-send ``message`` payload, and some metadata.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.session import create_small_df
from siteyield.storage import StoragePath

_MESSAGE_SCHEMA = """
    run_id bigint, report_date date, destination string, n_sites bigint, preview_site_ids string,
    message struct<
        content: string,
        username: string,
        embeds: array<struct<
            title: string, color: int, description: string,
            fields: array<struct<name: string, value: string>>
        >>
    >
"""


def write_alert_outbox(
    digests: DataFrame,
    outbox: StoragePath,
    covered: Iterable[object],
    by: str = "report_date",
) -> None:
    """Write the digests that have a ``destination``, partitioned by report date or ``run_id``.

    ``covered`` lists the dates or runs that were processed. If one of them no longer produces a
    message, its previous message is removed from the outbox.
    """
    with outbox.staging() as staging:
        digests.filter(F.col("destination") != "").write.partitionBy(by).json(
            str(staging)
        )
        outbox.publish_partitions(staging, by, covered)


def withdraw_message(outbox: StoragePath, day: date) -> None:
    """Remove the message for ``day`` from the outbox, if there is one."""
    outbox.set_aside(f"report_date={day}")


def read_outbox(outbox: StoragePath) -> DataFrame:
    """Read the pending messages."""
    if not outbox.names():
        return create_small_df(outbox.spark, [], _MESSAGE_SCHEMA)
    return outbox.spark.read.json(str(outbox), _MESSAGE_SCHEMA, mode="FAILFAST")
