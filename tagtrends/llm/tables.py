"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tagtrends.session import checkpoint_dir

#: Runs of anything but ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
#: The column that :func:`with_row_keys` adds.
ROW_KEY = "_row_key"
#: The folders that :func:`saved` wrote for the result that :func:`saved_alone` is building.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back: later uses neither recompute it nor depend on its executors."""
    path = shared_folder(df.sparkSession, name)
    steps = _steps.get()
    if steps is not None:
        steps.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build`` returns, :func:`saved`; the tables that were saved on the way to it are deleted once it is written.

    They can be several times as large as the input. If ``build`` or the write fails, they stay, for a look at what went wrong.
    """
    steps: list[str] = []
    before = _steps.set(steps)
    try:
        df = build()
    finally:
        _steps.reset(before)
    result = saved(df, name)
    for step in steps:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(step)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def _lies_in_files(df: DataFrame) -> bool:
    """Whether ``df`` is a table just as its files hold it, so that a place in a file names one row."""
    if not df._jdf.queryExecution().analyzed().children().isEmpty():
        return False
    try:
        return bool(df.select("_metadata.row_index").columns)
    except AnalysisException:
        return False


def with_row_keys(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of ``df`` (all by default) and a whole number of its own for every row, repeated rows and rows without an id included.

    The number is the row's place in the table's files, so it is the same whenever they are read. Rows that
    do not come straight from files are written to shared storage first.
    """
    columns = columns or ("*",)
    if not _lies_in_files(df):
        df, columns = saved(df.select(*columns), "keyed-rows"), ("*",)
    names = df.select(*columns).columns
    # longer than any name in the table, and so different from all
    file, place, number = (f"{max(names, key=len)}_{part}" for part in ("file", "place", "number"))
    rows = df.select(*columns, F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
    files = df.select(F.col("_metadata.file_path").alias(file)).distinct()
    files = saved(files.select(file, F.row_number().over(Window.orderBy(file)).cast("long").alias(number)), "row-files")
    return rows.join(F.broadcast(files), file).select(*names, (F.shiftleft(number, 40) + F.col(place)).alias(ROW_KEY))


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand at most 1,000 rows at once to Python: ten thousand long texts, its default, can fill a worker's memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= 1000:
        spark.conf.set(name, "1000")


def map_rows(df: DataFrame, function: Callable[[list[list]], dict[str, list]], schema: str, rows: int = 256) -> DataFrame:
    """Apply ``function`` to slices of at most ``rows`` rows.

    It gets the columns as Python lists and returns the columns of ``schema``, of any common length.
    Short slices keep the memory of long texts low.
    """
    small_batches(df.sparkSession)
    arrow = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                out = function(*[column.to_pylist() for column in part.columns])
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def id_bucket(id_column: Column, buckets: int) -> Column:
    """crc32 of the id as text, modulo ``buckets``: a split of rows that never changes between runs."""
    return F.crc32(id_column.cast("string").cast("binary")) % buckets
