"""The bundle of input tables a report reads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from callscope.schemas import SCHEMAS


def scan_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table stored as ``{path}/{name}.{fmt}`` with its declared schema.

    The declared schema spares a footer scan for inference and keeps column types
    stable however the files were written; Catalyst still prunes columns and pushes
    filters into the scan.
    """
    reader = spark.read.format(fmt)
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.load(f"{path.rstrip('/')}/{name}.{fmt}")


def with_maps(df: DataFrame, name: str) -> DataFrame:
    """Read attribute columns that came as JSON text, as databases return them, into maps."""
    texts = dict(df.dtypes)
    maps = {f.name: F.from_json(f.name, f.dataType) for f in SCHEMAS[name].fields
            if isinstance(f.dataType, MapType) and texts.get(f.name) == "string"} if name in SCHEMAS else {}
    return df.withColumns(maps) if maps else df


class SupportTables:
    """Lazily loaded input tables, one attribute per table name.

    Build it from a folder (``SupportTables(spark, path)``) or from DataFrames already
    at hand (``SupportTables.from_frames(spark, {...})``), e.g. JDBC reads.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {name: with_maps(df, name) for name, df in (frames or {}).items()}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "SupportTables":
        return cls(spark, None, frames=frames)

    def replaced(self, **frames: DataFrame) -> "SupportTables":
        """The same tables with other rows for some of them."""
        return SupportTables(self.spark, self.path, self.fmt, {**self._frames, **frames})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = scan_table(self.spark, self.path, name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in SCHEMAS or name in self._frames:
            return self.table(name)
        raise AttributeError(name)
