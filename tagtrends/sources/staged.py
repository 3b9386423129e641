"""Access to staged dump tables.

A staged dump root holds one Parquet table per dump table, ``<root>/<name>.parquet``, either a
single file or a folder partitioned by ``community`` as written by the staging job. Tables are
read lazily; the declared columns are checked against the file schema up front so that a missing
column fails the run with the table's name instead of silently reading nulls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.schemas import STAGED


def read_staged_table(spark: SparkSession, root: str, name: str, with_file: bool = False) -> DataFrame:
    """Read staged table ``name`` under ``root`` with its declared columns and types.

    With ``with_file`` a ``_file`` column names the Parquet file each row came from.
    """
    schema = STAGED[name]
    path = f"{root.rstrip('/')}/{name}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        df = spark.createDataFrame([], schema)  # no staged site had a row of this table
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"staged table '{name}' at {path} lacks declared column(s): {', '.join(missing)}")
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    if with_file:
        cols.append(F.col("_metadata.file_path").alias("_file"))
    return df.select(cols)


class Dump:
    """The eight staged tables of one or many sites, opened lazily.

    A table is read the first time a job asks for it, so a job that needs six tables never
    touches the other two. ``for_site`` narrows every table to one site with a filter that
    reaches the Parquet scan.
    """

    def __init__(self, tables: dict[str, Callable[[], DataFrame]], site: str | None = None):
        self._tables, self._site, self._opened = tables, site, {}

    @classmethod
    def of(cls, **frames: DataFrame) -> "Dump":
        """A dump over DataFrames already at hand, e.g. built by a test."""
        return cls({n: (lambda df=df: df) for n, df in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self._tables:
                raise KeyError(f"dump has no table '{name}'")
            self._opened[name] = self._tables[name]()
        df = self._opened[name]
        return df if self._site is None else df.where(F.col("community") == self._site)

    def for_site(self, site: str) -> "Dump":
        narrowed = Dump(self._tables, site)
        narrowed._opened = self._opened
        return narrowed

    def for_sites(self, sites: list[str]) -> "Dump":
        """The dump narrowed to several sites."""
        return Dump({name: (lambda name=name: self.table(name).where(F.col("community").isin(sites))) for name in self._tables})

    posts = property(lambda self: self.table("posts"))
    comments = property(lambda self: self.table("comments"))
    votes = property(lambda self: self.table("votes"))
    post_history = property(lambda self: self.table("post_history"))
    post_links = property(lambda self: self.table("post_links"))
    tags = property(lambda self: self.table("tags"))
    users = property(lambda self: self.table("users"))
    badges = property(lambda self: self.table("badges"))


def open_dump(spark: SparkSession, root: str) -> Dump:
    """Open the staged tables under ``root``."""
    return Dump({n: (lambda n=n: read_staged_table(spark, root, n)) for n in STAGED})
