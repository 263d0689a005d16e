"""File, JDBC and collection readers.

Every reader takes its location as an argument. Schemas are always given,
never inferred, so scans stay cheap and columns keep their declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread_rows: bool = False) -> DataFrame:
    """A Parquet table by name from a folder of tables. With ``spread_rows``
    a scan that yields fewer tasks than the cluster has cores is spread out
    first (see ``spread``)."""
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if spread_rows else df


# Stored input bytes per task below which spreading a narrow scan does not
# pay (compressed text columns hold several times as many raw bytes).
SPREAD_MIN_BYTES_PER_TASK = 512 * 1024


def spread(df: DataFrame, min_bytes_per_task: int = SPREAD_MIN_BYTES_PER_TASK) -> DataFrame:
    """Redistribute rows round-robin when a scan gives fewer tasks than the
    cluster's default parallelism (a few large unsplittable files), so that
    CPU-heavy parsing runs on every core. The task count follows the stored
    size of the input files, at most one task per ``min_bytes_per_task``, so
    a small table is not scattered over thousands of empty tasks. A large
    input already has many splits and is returned as it is, without a
    shuffle (and without listing its files here)."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    have = df.rdd.getNumPartitions()
    if have >= cores:
        return df
    size = 0
    for path in df.inputFiles():
        status = _file_status(spark, path)
        size += status.getLen() if status is not None else 0
    target = min(cores, -(-size // min_bytes_per_task))
    return df.repartition(target) if target > have else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per text line."""
    return spark.read.text(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A partitioned Parquet table read under an explicit schema, so that
    partition columns such as ``day`` keep their declared (text) type."""
    return spark.read.schema(schema).parquet(path)


def read_csv_positional(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless CSV whose fields bind to the schema by position."""
    return spark.read.schema(schema).option("header", False).csv(path)


def read_csv_header(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """CSV whose first line is a header; fields still bind by position."""
    return (spark.read.schema(schema).option("header", True)
            .option("enforceSchema", True).csv(path))


def read_json(spark: SparkSession, path: str, schema: StructType | str,
              multi_line: bool = False) -> DataFrame:
    """JSON documents under a given (possibly nested) schema."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LIBSVM files as ``label double, features vector``."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def read_jdbc(spark: SparkSession, url: str, table: str, column: str,
              lower: int, upper: int, partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A relational table read in ``partitions`` parallel id ranges of
    ``column``; the bounds only shape the ranges, no row is filtered."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def read_documents(spark: SparkSession, collection: str, where: Column | str | None = None,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """A document collection as a table. The filter is applied on the scan,
    so stores that support it (Parquet, search engines) receive it."""
    df = spark.read.format(fmt).options(**(options or {})).load(collection)
    return df.where(where) if where is not None else df


def _file_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    return _file_status(spark, path) is not None


def _is_directory(spark: SparkSession, path: str) -> bool:
    status = _file_status(spark, path)
    return status is not None and status.isDirectory()


def stream_files(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """A streaming read of files as they arrive. ``path`` may be a folder
    that files are added to, or a single file (watched through its folder)."""
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.load(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).load(folder or "/")


def read_line_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded text lines from files arriving in a watched folder."""
    return stream_files(spark, path, "value string", fmt="text",
                        max_files_per_trigger=max_files_per_trigger)


def read_json_stream(spark: SparkSession, path: str, schema: StructType | str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON files picked up as they arrive in a folder."""
    return stream_files(spark, path, schema, fmt="json",
                        max_files_per_trigger=max_files_per_trigger)
