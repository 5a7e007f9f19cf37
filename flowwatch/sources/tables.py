"""Reading the input tables, and CSV in and out at the edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowwatch.workspace import path_exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of an input folder. Scans stay lazy, so filters and
    column choices later in the plan reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reads headed CSV. With a schema the header must match it by name;
    without one, types are inferred, which costs an extra pass over the data."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.option("enforceSchema", False).schema(schema).csv(path)


def csv_profile(cells: DataFrame) -> DataFrame:
    """(position, column, type, records, distinct_values) of each column of a
    table of texts, as read from headed CSV without types.

    A column is ``int`` if all its cells are whole numbers within 32 bits, else
    ``bigint`` within 64 bits, else ``double`` if all are numbers, else ``string``;
    without rows, every column is. Equal cells are merged where they are read."""
    names = cells.columns
    single = cells.select(F.posexplode(F.array(*[F.col(f"`{c}`").cast("string") for c in names])).alias("at", "cell"))
    whole = F.col("cell").rlike(r"^[+-]?[0-9]+\z")
    found = single.groupBy("at", "cell").agg(F.count("*").alias("n")).groupBy("at").agg(
        F.sum("n").alias("records"),
        F.count("cell").alias("distinct_values"),
        *[F.every(F.coalesce(whole & F.col("cell").try_cast(t).isNotNull(), F.lit(False))).alias(t) for t in ("int", "bigint")],
        F.every(F.col("cell").try_cast("double").isNotNull()).alias("double"),
    )
    kind = F.when(F.col("int"), "int").when(F.col("bigint"), "bigint").when(F.col("double"), "double").otherwise("string")
    columns = cells.sparkSession.createDataFrame(list(enumerate(names)), "at int, column string")
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("records", "distinct_values")]
    return columns.join(found, "at", "left").select((F.col("at") + 1).alias("position"), "column", kind.alias("type"), *counts)


def with_profile_types(cells: DataFrame, profile: DataFrame) -> DataFrame:
    """``cells`` with the types that ``csv_profile`` found."""
    return cells.select(*[F.col(f"`{r['column']}`").cast(r["type"]).alias(r["column"]) for r in profile.orderBy("position").collect()])


def csv_export(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes headed CSV files, one per partition, in parallel."""
    df.write.mode(mode).option("header", True).csv(path)


def merge_by_key(spark: SparkSession, rows: DataFrame, store_path: str, key: str) -> None:
    """Appends to a Parquet store only the rows whose key it does not hold
    yet, so a resent or re-run batch adds nothing.

    The anti-join shuffles both sides on the key; the store is read before
    the append starts, so the job never reads what it writes."""
    if path_exists(spark, store_path + "/_SUCCESS"):
        held = spark.read.parquet(store_path).select(key)
        fresh = rows.join(held, key, "left_anti")
    else:
        fresh = rows
    fresh.write.mode("append").parquet(store_path)
