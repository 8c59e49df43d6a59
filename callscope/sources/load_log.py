"""A record of the date ranges that a job began and finished loading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from callscope.session import path_exists

_SCHEMA = "event int, start date, until date, finished boolean"


class LoadLog:
    """One row per beginning and end of a load of ``[start, until)``, in order, stored at ``path``.

    A run that stopped on its way leaves its dates open until another run finishes them.
    Runs of one job must not overlap in time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _events(self) -> list:
        """Two rows a run."""
        if not path_exists(self.spark, self.path):
            return []
        return self.spark.read.schema(_SCHEMA).parquet(self.path).orderBy("event").collect()

    def _add(self, start: date, until: date, finished: bool) -> None:
        if start >= until:
            return
        row = (len(self._events()), start, until, finished)
        self.spark.createDataFrame([row], _SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def begin(self, start: date, until: date) -> None:
        self._add(start, until, False)

    def finish(self, start: date, until: date) -> None:
        self._add(start, until, True)

    def next_start(self, default: date) -> date:
        """The earliest date that a run began to load and none has finished since; if there
        is none, the day after the newest finished date, or ``default`` before any run."""
        unfinished, newest = [], default
        for _, start, until, finished in self._events():
            if finished:
                newest = until if newest is default else max(newest, until)
                sides = [side for a, b in unfinished for side in ((a, min(b, start)), (max(a, until), b))]
                unfinished = [(a, b) for a, b in sides if a < b]
            else:
                unfinished.append((start, until))
        return min((a for a, _ in unfinished), default=newest)
