"""How well each orientation's output covers the measured load of a plant's household.

Self-consumption is scored hour by hour: in every hour the
household uses ``min(output, load)`` of the plant's energy and buys the rest.
Matching averaged profiles instead would overstate it, because the mean of
``min`` is not the ``min`` of the means on cloudy days.

The load is what the plant's meter recorded, as a mean per calendar month and
hour. Meter readings and hourly stamps are on the same clock. The output is
that of the whole plant turned to one orientation: ``P`` is in W for the
dataset's ``peakpower`` and is scaled to the plant's capacity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.functions.joins import bounded_broadcast
from solargrid.functions.numeric import not_nan, percent_of, ratio, sample_std
from solargrid.functions.ranking import pick_one
from solargrid.sources.hourly import SERIES_KEY

# Central European Time, the local clock of daily profiles.
UTC_OFFSET_HOURS = 1
# Hours of a day in each calendar month: the slots of a load profile.
LOAD_SLOTS = 12 * 24
# A plant's profile takes about 2.5 KB, so this many are 25 MB to broadcast.
BROADCAST_PLANT_LIMIT = 10_000
# Halving steps that find a place among up to 2047 powers. Stamps are to the minute, so an hour of the day has at
# most 31 * 60 = 1860 facts in a month.
_SEARCH_STEPS = [1 << k for k in range(10, -1, -1)]


def household_load_profile(readings: DataFrame) -> DataFrame:
    """Mean load per plant, calendar month and hour of day, with ``n_readings``.

    Readings without a value are dropped. Of the others the one sent last
    counts per plant and hour, at equal ``sent_at`` the larger. Hours that
    were never measured give no row.
    """
    measured = readings.where(not_nan(F.col("load_kwh")) & F.col("plant_id").isNotNull() & F.col("hour_start").isNotNull())
    latest = measured.groupBy("plant_id", "hour_start").agg(F.max(F.struct("sent_at", "load_kwh")).alias("_last"))
    return latest.groupBy(
        "plant_id", F.month("hour_start").alias("month"), F.hour("hour_start").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_readings"), F.avg("_last.load_kwh").alias("load_kwh"))


def metered_plants(profile: DataFrame, capacity: DataFrame) -> DataFrame:
    """Plants with a load and a known capacity: ``plant_id, site_id, kwp_total, loads``.

    ``loads`` has ``LOAD_SLOTS`` entries, 24 hours for each month from January
    on; slots without readings are null.
    """
    slot = (F.col("month") - 1) * 24 + F.col("hour")
    by_slot = F.map_from_entries(F.collect_list(F.struct(slot.alias("slot"), "load_kwh")))
    loads = profile.groupBy("plant_id").agg(by_slot.alias("_by_slot")).select(
        "plant_id",
        F.transform(F.sequence(F.lit(0), F.lit(LOAD_SLOTS - 1)), lambda i: F.try_element_at("_by_slot", i)).alias("loads"),
    )
    known = capacity.where(F.col("kwp_total").isNotNull()).select("plant_id", "site_id", "kwp_total")
    return known.join(loads, "plant_id")


def sorted_hours(facts: DataFrame) -> DataFrame:
    """Per series, year, calendar month and hour of day: its powers in ascending order.

    ``sums`` holds the sum of the 0, 1, 2... smallest ``powers``. Null and NaN powers are left out, but
    ``n_facts`` counts them. A row has as many powers as the month has days.
    """
    p, t = F.col("P"), F.col("time")
    slots = facts.groupBy(*SERIES_KEY, F.year(t).alias("year"), F.month(t).alias("month"), F.hour(t).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_facts"), F.sort_array(F.collect_list(F.when(not_nan(p), p))).alias("powers")
    )
    with_next = lambda sums, power: F.concat(sums, F.array(F.element_at(sums, -1) + power))
    return slots.withColumn("sums", F.aggregate("powers", F.array(F.lit(0.0)), with_next))


def _with_covered(slots: DataFrame) -> DataFrame:
    """Adds ``covered``: how many of the ascending ``powers`` give at most ``load``, by binary search."""
    found = slots.withColumn("covered", F.lit(0))
    for step in _SEARCH_STEPS:
        ahead = F.get("powers", F.col("covered") + (step - 1)) * F.col("scale") <= F.col("load")
        found = found.withColumn("covered", F.when(ahead, F.col("covered") + step).otherwise(F.col("covered")))
    return found


def yearly_self_consumption(facts: DataFrame, datasets: DataFrame, plants: DataFrame) -> DataFrame:
    """Per plant, series of its site and year: energy produced, used at home, and load.

    ``datasets`` gives each dataset's ``peakpower`` (kWp); without one, or
    with 0, there is no output. Only hours with a power value and a load
    count; a year without any has null energies. ``n_facts`` counts every
    fact, so the dataset choice can be made from these rows.

    The facts are grouped once for all plants. A plant's load is the same on
    every day of a month at an hour, so the sum of min(output, load) over those
    days is one look-up in their sorted powers: the sum of those below the
    load, and the load for each of the others. Plants are joined hour by hour,
    which deals a site with many series out to 24 keys where the plants are too
    many to broadcast.
    """
    sizes = datasets.select("dataset_id", F.col("peakpower").alias("_kwp")).where(F.col("dataset_id").isNotNull())
    of_hour = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda month: F.get("loads", month * 24 + F.col("hour")))
    by_hour = plants.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("loads", of_hour)
    slots = (
        sorted_hours(facts).join(bounded_broadcast(sizes), "dataset_id", "left")
        .join(bounded_broadcast(by_hour, 24 * BROADCAST_PLANT_LIMIT), ["site_id", "hour"])
        .withColumn("scale", ratio(F.col("kwp_total"), F.col("_kwp") * 1000.0))
        .withColumn("load", F.get("loads", F.col("month") - 1))
    )
    n = F.size("powers")
    counts = (n > 0) & F.col("scale").isNotNull() & F.col("load").isNotNull()
    used = F.get("sums", F.col("covered")) * F.col("scale") + F.col("load") * (n - F.col("covered"))
    return _with_covered(slots).groupBy("plant_id", *SERIES_KEY, "year").agg(
        F.sum(F.when(counts, F.get("sums", n) * F.col("scale"))).alias("produced_kwh"),
        F.sum(F.when(counts, used)).alias("self_kwh"),
        F.sum(F.when(counts, F.col("load") * n)).alias("load_kwh"),
        F.sum("n_facts").alias("n_facts"),
    )


def self_consumption_scores(yearly: DataFrame) -> DataFrame:
    """Per plant and series: across-year means of the yearly energies and the two shares.

    ``self_consumption_pct`` is the share of the output used at home,
    ``self_sufficiency_pct`` the share of the load the plant covers. A
    series without any counted hour keeps a row with ``n_years`` 0 and its
    ``n_facts``.
    """
    scores = yearly.groupBy("plant_id", *SERIES_KEY).agg(
        F.sum("n_facts").cast("bigint").alias("n_facts"),
        F.count("self_kwh").alias("n_years"),
        F.avg("self_kwh").alias("self_kwh_mean"),
        sample_std(F.col("self_kwh")).alias("self_kwh_std"),
        F.avg("produced_kwh").alias("produced_kwh_mean"),
        F.avg("load_kwh").alias("load_kwh_mean"),
    )
    return scores.withColumns(
        {
            "self_consumption_pct": percent_of(F.col("self_kwh_mean"), F.col("produced_kwh_mean")),
            "self_sufficiency_pct": percent_of(F.col("self_kwh_mean"), F.col("load_kwh_mean")),
        }
    )


def self_consumption_optimum(scores: DataFrame) -> DataFrame:
    """Per plant: the orientation whose output covers most of its load.

    ``scores`` holds all datasets of the plant's site with ``n_facts``. One
    aggregate per dataset finds its fact count and the orientation with the
    largest mean self-consumed energy (ties: lowest tilt, then lowest
    azimuth); one per plant keeps the dataset with the most facts (ties:
    smaller id). The facts are aggregated once for all of it.
    """
    # Equal series add up in any order, so sums that differ by rounding alone are ties.
    used = F.round("self_kwh_mean", 9)
    row = F.struct("tilt", "azimuth", "produced_kwh_mean", "self_kwh_mean", "self_consumption_pct")
    per_dataset = scores.groupBy("plant_id", "site_id", "dataset_id").agg(
        F.sum("n_facts").alias("n_rows"),
        F.min_by(row, F.when(not_nan(used), F.struct(-used, F.col("tilt"), F.col("azimuth")))).alias("_self"),
    )
    best = pick_one(per_dataset, ["plant_id", "site_id"], [-F.col("n_rows"), F.col("dataset_id")], ["_self"])
    return best.where(F.col("_self").isNotNull()).select(
        "plant_id",
        "site_id",
        F.col("_self.tilt").alias("tilt"),
        F.col("_self.azimuth").alias("azimuth"),
        F.col("_self.produced_kwh_mean").alias("output_kwh"),
        F.col("_self.self_kwh_mean").alias("used_kwh"),
        F.col("_self.self_consumption_pct").alias("self_consumption_pct"),
    )
