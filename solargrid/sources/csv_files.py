"""Header CSV export and import of statistics tables and surface matrices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.functions.grid import AZIMUTH_AXIS, Axis
from solargrid.sources.files import list_subdirs

# Column types of the statistics tables when read back from CSV.
STATISTICS_TYPES = {
    "site_id": "string",
    "dataset_id": "bigint",
    "tilt": "int",
    "azimuth": "int",
    "month": "int",
    "hour": "int",
    "day_of_year": "int",
    "n_years": "bigint",
    "E_y_mean": "double",
    "E_y_std": "double",
    "E_m_mean": "double",
    "E_m_std": "double",
    "E_d_mean": "double",
    "E_d_std": "double",
    "P_mean": "double",
    "P_std": "double",
    "P_min": "double",
    "P_max": "double",
}
STATISTICS_COLUMNS = {
    "annual_stats": ["site_id", "dataset_id", "tilt", "azimuth", "n_years", "E_y_mean", "E_y_std"],
    "monthly_stats": ["site_id", "dataset_id", "tilt", "azimuth", "month", "n_years", "E_m_mean", "E_m_std"],
    "daily_stats": ["site_id", "dataset_id", "tilt", "azimuth", "day_of_year", "n_years", "E_d_mean", "E_d_std"],
    "diurnal_profile": ["site_id", "dataset_id", "tilt", "azimuth", "hour", "P_mean", "P_std", "P_min", "P_max"],
    "diurnal_by_month": [
        "site_id", "dataset_id", "tilt", "azimuth", "month", "hour", "P_mean", "P_std", "P_min", "P_max",
    ],
}
PERIOD_COLUMNS = {
    "annual_stats": [],
    "monthly_stats": ["month"],
    "daily_stats": ["day_of_year"],
    "diurnal_profile": ["hour"],
    "diurnal_by_month": ["month", "hour"],
}


def write_statistics_csv(df: DataFrame, path: str, order: Sequence[str], split_by: str | None = None) -> None:
    """Header CSV without index, rows ascending by ``order``.

    With ``split_by`` each value gets its own output folder
    (``<split_by>=<v>``) and the column itself is not written. It then comes first in the order, or the
    writer would sort again by it alone.
    """
    first = [split_by] if split_by else []
    writer = df.orderBy(*first, *[c for c in order if c != split_by]).write.mode("overwrite").option("header", True)
    if split_by:
        writer = writer.partitionBy(split_by)
    writer.csv(path)


def _typed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c) if c in present else F.lit(None)).cast(STATISTICS_TYPES.get(c, "string")).alias(c)
            for c in columns
        ]
    )


def read_statistics_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A statistics table read back by column name and cast to its types.

    Columns absent from a file (e.g. P_min, P_max) read as null.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return _typed(raw, STATISTICS_COLUMNS[table])


def read_split_statistics_csv(spark: SparkSession, path: str, table: str, split_by: str = "month") -> DataFrame:
    """A table exported as one output per ``split_by`` value, with it restored.

    Each output folder is read on its own with its own header, so outputs
    written with different column sets still line up by name.
    """
    frames = []
    for folder in list_subdirs(spark, path):
        if not folder.startswith(f"{split_by}="):
            continue
        value = folder.split("=", 1)[1]
        raw = spark.read.option("header", True).option("inferSchema", False).csv(f"{path}/{folder}")
        frames.append(raw.withColumn(split_by, F.lit(value)))
    if not frames:
        schema = ", ".join(f"`{c}` {STATISTICS_TYPES.get(c, 'string')}" for c in STATISTICS_COLUMNS[table])
        return spark.createDataFrame([], schema)
    combined = frames[0]
    for f in frames[1:]:
        combined = combined.unionByName(f, allowMissingColumns=True)
    return _typed(combined, STATISTICS_COLUMNS[table])


def matrix_header(azimuth_axis: Axis = AZIMUTH_AXIS) -> list[str]:
    """Header of a surface matrix: tilt, then the grid azimuths ascending."""
    return ["tilt", *[str(a) for a in azimuth_axis.values()]]


def write_surface_matrices(
    pivoted: DataFrame, path: str, column_of: Mapping[int, str], azimuth_axis: Axis = AZIMUTH_AXIS
) -> None:
    """One header CSV per (site_id, metric): rows by tilt descending.

    ``pivoted`` holds one row per (site_id, metric, tilt) with one column per
    azimuth named by ``column_of``. Each surface is sent to one task, so each
    output folder gets a single ordered file.
    """
    renamed = pivoted.select(
        "site_id", "metric", "tilt", *[F.col(column_of[a]).alias(str(a)) for a in azimuth_axis.values()]
    )
    (
        renamed.repartition("site_id", "metric")
        .sortWithinPartitions("site_id", "metric", F.col("tilt").desc())
        .write.mode("overwrite")
        .option("header", True)
        .partitionBy("site_id", "metric")
        .csv(path)
    )


def read_surface_matrices(spark: SparkSession, path: str, azimuth_axis: Axis = AZIMUTH_AXIS) -> DataFrame:
    """Matrix CSVs back into long (site_id, metric, tilt, azimuth, value).

    Both axes come back as integers; empty cells are null values.
    """
    header = matrix_header(azimuth_axis)
    fields = ", ".join([f"`{header[0]}` INT", *[f"`{h}` DOUBLE" for h in header[1:]], "site_id STRING", "metric STRING"])
    raw = spark.read.option("header", True).schema(fields).csv(path)
    long = raw.unpivot(["site_id", "metric", "tilt"], header[1:], "azimuth", "value")
    return long.select("site_id", "metric", "tilt", F.col("azimuth").cast("int").alias("azimuth"), "value")
