"""Forecast how many pickups each zone will see on every day of a month.

A zone's daily pickups are few and vary by chance, so a forecast is the weighted
mean of all its past days, the recent ones counting more, times how busy the
service usually is on that weekday. How fast old days lose their weight is chosen
by trying each half-life on the month before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.session import broadcast_if_small

HALF_LIVES = (7, 14, 28, 56, 112, 365)  # days
DOUBT = 50  # pickups on a weekday at which its own pattern counts half
ZONE = ["service_type", "pickup_location_id"]


def _month_before(month: dt.date) -> dt.date:
    return (month - dt.timedelta(days=1)).replace(day=1)


def _forecasts(daily: DataFrame, month: dt.date, half_lives: tuple[int, ...]) -> DataFrame:
    """Each zone and day of ``month`` with ``actual_pickups`` and one forecast for each half-life.

    ``daily`` has one row for each service, zone and day with a pickup. A few pickups are
    dated years too early by a wrong clock; history begins where the first percent of pickups ends.
    """
    past = daily.where(F.col("day") < F.lit(month))
    by_day = past.groupBy("day").agg(F.sum("pickups").alias("pickups")).orderBy("day").toPandas()  # a row for each day
    begun = by_day["pickups"].cumsum() > 0.01 * by_day["pickups"].sum()
    history = (month - by_day["day"][begun].min()).days if begun.any() else 1
    age = F.datediff(F.lit(month), "day")
    recent = past.where(age <= history)

    def weighted(half_life: int) -> Column:
        """Pickups in a mean day, if days without any count as zero."""
        fade = 0.5 ** (1 / half_life)
        return F.sum(F.col("pickups") * F.pow(F.lit(fade), age)) / (fade * (1 - fade ** history) / (1 - fade))

    levels = recent.groupBy(*ZONE).agg(*(weighted(h).alias(f"level_{h}") for h in half_lives))
    weekdays = recent.groupBy("service_type", F.dayofweek("day").alias("weekday")).agg(F.sum("pickups").alias("met"))
    usual = weekdays.groupBy("service_type").agg((F.sum("met") / 7).alias("usual"))
    busy = (weekdays.join(usual, "service_type")
            .withColumn("busy", (F.col("met") + DOUBT) / (F.col("usual") + DOUBT)).drop("met", "usual"))
    following = (month + dt.timedelta(days=31)).replace(day=1)
    days = F.sequence(F.lit(month), F.lit(following - dt.timedelta(days=1)))
    asked = past.select(*ZONE).distinct().withColumn("day", F.explode(days)).withColumn("weekday", F.dayofweek("day"))
    # A service without any pickup on some weekday has no row for it: then all that is known is the doubt.
    return (asked.join(levels, ZONE, "left").join(broadcast_if_small(busy), ["service_type", "weekday"], "left")
            .join(daily, [*ZONE, "day"], "left")
            .select(*ZONE, "day", F.coalesce("pickups", F.lit(0)).alias("actual_pickups"),
                    *(F.coalesce(F.col(f"level_{h}") * F.coalesce("busy", F.lit(1.0)), F.lit(0.0)).alias(f"forecast_{h}")
                      for h in half_lives)))


def forecast_demand(daily: DataFrame, month: dt.date, half_lives: tuple[int, ...] = HALF_LIVES) -> DataFrame:
    """Rows ``service_type``, ``pickup_location_id``, ``day``, ``actual_pickups``, ``forecast_pickups``.

    Every zone with a pickup before the month gets a row for each of its days. Nothing
    picked up in the month or later has a part in the forecast.
    """
    tried = _forecasts(daily.where(F.col("day") < F.lit(month)), _month_before(month), half_lives)
    errors = tried.agg(*(F.avg(F.pow(F.col(f"forecast_{h}") - F.col("actual_pickups"), F.lit(2))) for h in half_lives)).first()
    best = min(zip((float("inf") if e is None else e for e in errors), half_lives))[1]
    return _forecasts(daily, month, (best,)).withColumnRenamed(f"forecast_{best}", "forecast_pickups")
