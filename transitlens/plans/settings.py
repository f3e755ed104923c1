"""Parameters shared by the jobs: analysis window, weather station, model cutoff."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Settings:
    """Run parameters.  The window is inclusive on both ends."""

    window_start: dt.date = dt.date(2025, 6, 1)
    window_end: dt.date = dt.date(2026, 5, 31)
    station: str = "S0100"
    cutoff: dt.date = dt.date(2026, 3, 1)
    seed: int = 42

    def __post_init__(self) -> None:
        if self.window_start > self.window_end:
            raise ValueError(
                f"window start {self.window_start} is after its end {self.window_end}"
            )

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        """The session's ``spark.transitlens.<name>`` for each setting it names, else the default."""
        given = {f: spark.conf.get(f"spark.transitlens.{f.name}", None) for f in fields(cls)}
        read = {dt.date: dt.date.fromisoformat, int: int, str: str}
        return cls(**{f.name: read[type(f.default)](value) for f, value in given.items() if value is not None})

    @property
    def window_days(self) -> int:
        return (self.window_end - self.window_start).days + 1
