"""What the versions in the raw table tell about the feeds: definitions, settling, and values as once known.

A reading of one area and instant has a handful of versions, one per fetch. They are gathered into an array in fetch order, so
a question about any moment is answered without joining the raw table to itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.config import ACTUAL_SOURCE, FORECAST_SOURCE, LOAD_SERIES, REVISION_TOLERANCE
from loadlens.functions.timecols import hour_floor
from loadlens.operators.versions import deal
from loadlens.sources.store import on_dates

DEFINITION = ["series_name", "unit", "interval_minutes", "schema_version"]
SETTLEMENT_DAYS = (1, 2, 3, 5, 7, 14, 30, 60)
LAG_DAYS = (1, 2, 7, 14)


def definition_history(raw: DataFrame) -> DataFrame:
    """Periods in which a series kept its name, unit, interval and schema version.

    A fetch that leaves one of them out says nothing about it, so the last known value carries on.
    """
    series = ["country", "source", "series_id"]
    in_order = Window.partitionBy(*series).orderBy("ingested_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # A fetch repeats its definitions on every reading. Copies go first, in hash tables, so that no task sorts all readings of its files.
    definitions = raw.select(*series, "ingested_at", *DEFINITION).distinct().repartition(*series)
    seen = definitions.groupBy(*series, "ingested_at").agg(*[F.max(c).alias(c) for c in DEFINITION])
    known = seen.select(*series, "ingested_at", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in DEFINITION])
    same = F.lit(True)
    for column in DEFINITION:
        same = same & F.col(column).eqNullSafe(F.lag(column).over(in_order))
    starts = (F.row_number().over(in_order) == 1) | ~same
    periods = (
        known.withColumn("_starts", starts.cast("int"))
        .withColumn("_period", F.sum("_starts").over(so_far))
        .groupBy(*series, "_period", *DEFINITION)
        .agg(F.min("ingested_at").alias("valid_from"), F.count(F.lit(1)).alias("fetches"))
    )
    following = F.lead("valid_from").over(Window.partitionBy(*series).orderBy("valid_from"))
    return periods.select(*series, *DEFINITION, "valid_from", following.alias("valid_to"), "fetches")


def load_versions_by_reading(raw: DataFrame, source: str = ACTUAL_SOURCE) -> DataFrame:
    """country, ts_utc and versions: the load values of a reading in fetch order (at, value).

    Of values fetched at the same time the greatest one counts.
    """
    rows = raw.where((F.col("series_id") == LOAD_SERIES) & (F.col("source") == source))
    fetched = rows.groupBy("country", "ts_utc", "ingested_at").agg(F.max("value").alias("value"))
    versions = F.sort_array(F.collect_list(F.struct(F.col("ingested_at").alias("at"), "value")))
    return fetched.groupBy("country", "ts_utc").agg(versions.alias("versions"))


def version_at(versions: str | Column, moment: Column) -> Column:
    """The version known at a moment (at, value), null if none had been fetched."""
    versions = F.col(versions) if isinstance(versions, str) else versions
    return F.try_element_at(F.filter(versions, lambda version: version["at"] <= moment), F.lit(-1))


def settlement_curve(raw: DataFrame, ages=SETTLEMENT_DAYS, tolerance: float = REVISION_TOLERANCE) -> DataFrame:
    """Per area and age in days: how many actual load values are known and final by then, and how far off the others are.

    A reading counts for an age only if the raw table reaches that far.
    """
    newest = raw.agg(F.max("ingested_at")).first()[0]
    moment = F.timestamp_seconds(F.unix_micros("ts_utc") / 1_000_000 + F.col("age_days") * 86_400)
    aged = (
        load_versions_by_reading(raw)
        .withColumn("age_days", F.explode(F.array(*map(F.lit, ages))))
        .where(moment <= F.lit(newest))
        .select(
            "country", "age_days",
            version_at("versions", moment)["value"].alias("known"),
            F.element_at("versions", -1)["value"].alias("final"),
        )
    )
    gap = F.abs(F.col("known") - F.col("final"))
    return aged.groupBy("country", "age_days").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("known").alias("known"),
        F.count_if(gap <= tolerance).alias("settled"),
        F.avg(gap).alias("mean_gap_mw"),
    )


def point_in_time_lags(raw: DataFrame) -> DataFrame:
    """Earlier actual load as it was known when the operator's forecast came out, beside its final value."""
    hour = ["country", "clock", "hour_utc"]
    is_actual = F.col("source") == ACTUAL_SOURCE
    rows = raw.where((F.col("series_id") == LOAD_SERIES) & F.col("source").isin(ACTUAL_SOURCE, FORECAST_SOURCE)).select(
        "country", F.hour("ts_utc").alias("clock"), hour_floor("ts_utc").alias("hour_utc"), "ingested_at",
        # Of a forecast only the time of its fetch counts.
        F.when(is_actual, F.col("ts_utc")).alias("instant"), F.when(is_actual, F.col("value")).alias("value"),
    )
    # Lags are whole days, so an hour and all that it looks back on share the hour of the day. Rows move once, to their area and that hour.
    fetched = deal(rows, "country", "clock").groupBy(*hour, "instant", "ingested_at").agg(F.max("value").alias("value"))
    versions = F.sort_array(F.collect_list(F.struct(F.col("ingested_at").alias("at"), "value")))
    readings = fetched.groupBy(*hour, "instant").agg(versions.alias("versions"))
    hours = readings.groupBy(*hour).agg(
        F.min(F.when(F.col("instant").isNull(), F.col("versions")[0]["at"])).alias("published_at"),
        F.collect_list(F.when(F.col("instant").isNotNull(), F.col("versions"))).alias("readings"),
    )
    by_time = Window.partitionBy("country", "clock").orderBy(F.unix_seconds("hour_utc"))

    def before(days: int) -> Column:
        return F.first("readings").over(by_time.rangeBetween(-86_400 * days, -86_400 * days)).alias(f"readings_{days}d")

    def mean(days: int, value) -> Column:
        held = F.filter(F.transform(f"readings_{days}d", value), lambda x: x.isNotNull())
        return F.try_divide(F.aggregate(held, F.lit(0.0), lambda total, x: total + x), F.size(held))

    def known(days: int) -> Column:
        return mean(days, lambda versions: version_at(versions, F.col("published_at"))["value"]).alias(f"known_{days}d")

    def final(days: int) -> Column:
        return mean(days, lambda versions: F.element_at(versions, -1)["value"]).alias(f"final_{days}d")

    asked = hours.select("country", "hour_utc", "published_at", *map(before, LAG_DAYS)).where("published_at is not null")
    return asked.select("country", "hour_utc", "published_at", *map(known, LAG_DAYS), final(1), final(2))


def reconcile(expected: DataFrame, fetches: DataFrame, raw: DataFrame, tolerance: float = REVISION_TOLERANCE) -> DataFrame:
    """Compare what each landed fetch should have left in the raw table with what is there.

    `expected` holds the rows that the fetches flatten to, in the raw columns; `fetches` lists the fetches themselves.
    """
    fetch = ["country", "source", "source_url", "ingested_at"]
    reading = [*fetch, "ts_utc", "series_id"]
    landed = fetches.select("country", "source", F.col("url").alias("source_url"), F.col("fetched_at").alias("ingested_at")).distinct()
    # The raw table keeps all fetches ever made. Only the days of those that landed are read, and each reading moves once, to its fetch.
    days = [r[0] for r in landed.select(F.to_date("ingested_at")).distinct().collect()]
    stored = on_dates(raw, "ingested_at", days).select(*reading, "value", F.lit(True).alias("is_stored"))
    wanted = expected.select(*reading, "value", F.lit(False).alias("is_stored"))
    dealt = wanted.unionByName(stored).repartition(*fetch)
    # In order of value, the closest two of an expected and a stored value are neighbours.
    by_value = Window.partitionBy(*reading).orderBy("value", "is_stored")
    value, before = F.col("value"), F.lag("value").over(by_value)
    near = (value.isNull() & before.isNull()) | F.coalesce(F.abs(value - before) <= tolerance, F.lit(False))
    alike = near & (F.col("is_stored") != F.lag("is_stored").over(by_value))
    readings = dealt.withColumn("alike", F.coalesce(alike, F.lit(False))).groupBy(*reading).agg(
        F.max(F.when(~F.col("is_stored"), True)).alias("e"), F.max(F.when(F.col("is_stored"), True)).alias("s"), F.max("alike").alias("alike")
    )
    e, s = F.col("e").isNotNull(), F.col("s").isNotNull()
    counts = readings.groupBy(*fetch).agg(
        F.count_if(e).alias("expected"), F.count_if(s).alias("stored"), F.count_if(e & ~s).alias("missing"), F.count_if(s & ~e).alias("extra"),
        F.count_if(e & s & ~F.col("alike")).alias("changed"),
    )
    numbers = ["expected", "stored", "missing", "extra", "changed"]
    status = (
        F.when((F.col("expected") == 0) & (F.col("stored") == 0), "empty")
        .when(F.col("stored") == 0, "absent")
        .when(F.col("missing") + F.col("extra") + F.col("changed") == 0, "complete")
        .otherwise("partial")
    )
    return landed.join(counts, fetch, "left").na.fill(0, numbers).select(
        "country", "source", F.col("source_url").alias("url"), F.col("ingested_at").alias("fetched_at"), *numbers, status.alias("status")
    )


def extend_hours(stored: DataFrame, hourly: DataFrame) -> DataFrame:
    """The stored hourly table with the hours it lacks, and with whole values where its own are null or incomplete.

    `origin` says whether a row was kept, mended or added, and `difference_mw` how far the new load is from the stored one. A whole stored hour
    never changes, and no stored hour is lost.
    """
    key = ["country", "series_type", "hour_utc"]
    old = stored.dropDuplicates(key).select(*key, F.struct("load_mw", "is_complete_hour").alias("old"))
    new = hourly.select(*key, F.struct("load_mw", "is_complete_hour").alias("new"))

    def whole(side: str):
        return F.coalesce(F.col(side)["load_mw"].isNotNull() & F.col(side)["is_complete_hour"], F.lit(False))

    origin = F.when(F.col("old").isNull(), "added").when(~whole("old") & whole("new"), "mended").otherwise("kept")
    row = F.when(F.col("origin") == "kept", F.col("old")).otherwise(F.col("new"))
    joined = old.join(new, key, "full").withColumn("origin", origin).withColumn("row", row)
    return joined.select(*key, "row.load_mw", "row.is_complete_hour", "origin", (F.col("new.load_mw") - F.col("old.load_mw")).alias("difference_mw"))
