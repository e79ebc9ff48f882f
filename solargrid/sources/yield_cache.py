"""Saved yield cache documents: flattening and merging.

A document holds ``meta`` (site settings and the data year) and ``data``, a
map keyed ``tilt_<t>_azi_<a>`` with signed integer angles whose values hold
E_y and the 12 monthly E_m (January first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solargrid.functions.ranking import pick_one

# Cache entry key: tilt and azimuth as signed integers, e.g. tilt_30_azi_-90.
ENTRY_KEY_PATTERN = r"^tilt_(-?[0-9]+)_azi_(-?[0-9]+)$"

DATA_TYPE = "map<string,struct<E_y:double,E_m:array<double>>>"


def entry_key(tilt, azimuth):
    """The cache key of an orientation, e.g. tilt_30_azi_-90."""
    return F.format_string("tilt_%d_azi_%d", tilt, azimuth)


def entry_angles(key: str) -> list[Column]:
    """Tilt and azimuth of a cache key."""
    return [F.regexp_extract(key, ENTRY_KEY_PATTERN, k).cast("int").alias(name) for k, name in ((1, "tilt"), (2, "azimuth"))]


def read_yield_cache(cache: DataFrame) -> DataFrame:
    """One row per entry of each document, with angles recovered from keys."""
    entries = cache.select("cache_id", "site_id", F.col("meta.year").alias("year"), F.explode("data").alias("key", "entry"))
    return entries.select(
        "cache_id",
        "site_id",
        "year",
        *entry_angles("key"),
        F.col("entry.E_y").alias("E_y"),
        F.col("entry.E_m").alias("E_m"),
    )


def merge_yield_cache(cache: DataFrame) -> DataFrame:
    """One document per (site_id, year) where earlier saves win.

    meta comes from the earliest-saved document (ties: smallest cache_id);
    each entry key appears once, valued from the earliest-saved document that
    holds it. Entries are merged per key before the map is rebuilt, and a map
    holds at most one entry per grid cell, so no group grows with the data.
    """
    saved = F.struct(F.col("saved_at"), F.col("cache_id"))
    docs = cache.select("site_id", F.col("meta.year").alias("year"), "meta", "data", "saved_at", "cache_id")
    meta = docs.groupBy("site_id", "year").agg(F.min_by("meta", saved).alias("meta"))
    entries = (
        docs.select("site_id", "year", "saved_at", "cache_id", F.explode("data").alias("key", "value"))
        .groupBy("site_id", "year", "key")
        .agg(F.min_by("value", saved).alias("value"))
    )
    data = entries.groupBy("site_id", "year").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("data")
    )
    data = data.withColumnsRenamed({"site_id": "_site", "year": "_year"})
    same = meta["site_id"].eqNullSafe(data["_site"]) & meta["year"].eqNullSafe(data["_year"])
    return meta.join(data, same, "left").select(
        "site_id",
        "year",
        "meta",
        F.coalesce(F.col("data"), F.create_map().cast(DATA_TYPE)).alias("data"),
        F.coalesce(F.size("data"), F.lit(0)).cast("int").alias("n_entries"),
    )


def cache_entries(merged: DataFrame) -> DataFrame:
    """One row per entry of merged documents: ``site_id``, ``year``, ``key``, ``value``."""
    return merged.select("site_id", "year", F.explode("data").alias("key", "value"))


def updated_entries(merged: DataFrame, answers: DataFrame) -> DataFrame:
    """The entries of merged documents and those that ``answers`` add, marked by ``is_new``.

    ``answers(site_id, year, tilt, azimuth, E_y, E_m, run_id, run_ts)`` are good
    answers. One is added only where the cache of its site and year has no entry
    for its orientation: cached entries stay, even those without values. Of
    several answers for one cell the earliest run counts, then the smaller run_id.
    """
    cached = cache_entries(merged)
    first = pick_one(
        answers, ["site_id", "year", "tilt", "azimuth"], [F.col("run_ts"), F.col("run_id")], ["E_y", "E_m", "run_ts"]
    ).select(
        "site_id", "year", entry_key(F.col("tilt"), F.col("azimuth")).alias("key"),
        F.struct("E_y", "E_m").alias("value"), "run_ts",
    )
    known = cached.select(F.col("site_id").alias("_site"), F.col("year").alias("_year"), F.col("key").alias("_key"))
    same = [F.col("site_id") == F.col("_site"), F.col("year").eqNullSafe(F.col("_year")), F.col("key") == F.col("_key")]
    added = first.join(known, same, "left_anti").withColumn("is_new", F.lit(True))
    return cached.withColumn("is_new", F.lit(False)).unionByName(added, allowMissingColumns=True)


def updated_documents(merged: DataFrame, entries: DataFrame, sites: DataFrame) -> DataFrame:
    """One document per site and year with all ``entries``, in the shape of ``merge_yield_cache``.

    Documents keep their metadata. A new one gets its site's settings, and the
    time of the first run that answered; settings of unknown sites are null.
    """
    data = entries.groupBy("site_id", "year").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("data"),
        F.min("run_ts").alias("_first_run"),
    )
    meta = merged.select(F.col("site_id").alias("_site"), F.col("year").alias("_year"), "meta")
    same = [F.col("site_id").eqNullSafe(F.col("_site")), F.col("year").eqNullSafe(F.col("_year"))]
    joined = data.join(meta, same, "full").join(
        sites.select(F.col("site_id").alias("_known"), "lat", "lon", "peakpower", "loss"), F.col("site_id") == F.col("_known"), "left"
    )
    fetched = F.date_format("_first_run", "yyyy-MM-dd'T'HH:mm:ss")
    settings = F.struct("lat", "lon", "year", "peakpower", "loss", fetched.alias("fetched_at"))
    return joined.select(
        F.coalesce("site_id", "_site").alias("site_id"),
        F.coalesce("year", "_year").alias("year"),
        F.when(F.col("_site").isNotNull(), F.col("meta")).otherwise(settings).alias("meta"),
        F.coalesce("data", F.create_map().cast(DATA_TYPE)).alias("data"),
        F.coalesce(F.size("data"), F.lit(0)).cast("int").alias("n_entries"),
    )


def write_yield_cache(merged: DataFrame, path: str) -> None:
    """Writes merged documents as JSON, one folder per site."""
    merged.repartition("site_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "site_id"
    ).json(path)
