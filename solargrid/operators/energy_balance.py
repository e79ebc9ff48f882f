"""Energy balance of metered plants, hour by hour: what is used on site, fed in, and still bought.

The strings of a plant are added up at single hours before they meet the load. Adding up their statistics would
miss that all strings share the same clouds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.functions.numeric import not_nan, percent_of, ratio


def hourly_output(prepared: DataFrame, facts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Energy in kWh of each plant for every hour in which all of its strings have an output.

    ``facts`` holds one dataset per site. A string's output is the power of its
    grid cell for the dataset's ``peakpower``, scaled to the string's capacity.
    Strings at one cell are added up first, so a fact is repeated once per
    plant that has strings there.
    """
    known = F.count_if(not_nan(F.col("kwp"))) == F.count("*")
    cells = prepared.groupBy("plant_id", "site_id", F.col("tilt_grid").alias("tilt"), F.col("azimuth_grid").alias("azimuth")).agg(
        F.when(known, F.sum("kwp")).alias("kwp"), F.count("*").alias("n_here")
    )
    n_strings = prepared.groupBy("plant_id").agg(F.count("*").alias("n_strings"))
    sizes = datasets.select("dataset_id", "peakpower")
    per_kwp = ratio(F.col("P") / F.lit(1000.0), F.col("peakpower"))
    output = per_kwp * F.col("kwp")
    hours = facts.join(cells, ["site_id", "tilt", "azimuth"]).join(sizes, "dataset_id").where(not_nan(output))
    whole = hours.groupBy("plant_id", "time").agg(F.sum(output).alias("output_kwh"), F.sum("n_here").alias("n_here"))
    return whole.join(n_strings, "plant_id").where(F.col("n_here") == F.col("n_strings")).select("plant_id", "time", "output_kwh")


def monthly_balance(plants: DataFrame, output: DataFrame, load: DataFrame) -> DataFrame:
    """Mean energies per plant and calendar month, over the hours with both output and load.

    ``load(plant_id, month, hour, load_kwh)`` is the metered profile. Every one
    of ``plants`` gets 12 rows; without counted hours ``n_years`` is 0 and the
    rest null.
    """
    use = load.select("plant_id", "month", "hour", F.col("load_kwh").alias("load"))
    hours = output.withColumns({"month": F.month("time"), "hour": F.hour("time")}).join(use, ["plant_id", "month", "hour"])
    summed = hours.groupBy("plant_id", "month").agg(
        F.count_distinct(F.year("time")).alias("n"),
        F.sum("output_kwh").alias("output"), F.sum("load").alias("load"), F.sum(F.least("output_kwh", "load")).alias("used"),
    )
    rows = plants.select("plant_id").distinct().withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    means = rows.join(summed, ["plant_id", "month"], "left").select(
        "plant_id", "month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_years"),
        *[(F.col(c) / F.col("n")).alias(f"{c}_kwh") for c in ("output", "load", "used")],
    )
    return means.withColumns({
        "feed_in_kwh": F.col("output_kwh") - F.col("used_kwh"),
        "grid_kwh": F.col("load_kwh") - F.col("used_kwh"),
        "self_consumption_pct": percent_of(F.col("used_kwh"), F.col("output_kwh")),
        "self_sufficiency_pct": percent_of(F.col("used_kwh"), F.col("load_kwh")),
    })
