"""The result of a report job."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report's name and rows. ``written`` is false if it had no data, which is a failure."""

    name: str
    rows: DataFrame
    written: bool

    def __post_init__(self) -> None:
        if not self.written:
            log.error("%s was not written: there is no data for it", self.name)
