"""Daily extracted-row volumes per activity, their rolling statistics and alerts.

Rolling frames count recorded days (rows), not calendar days: a day without
executions is skipped, never counted as zero. Windows are partitioned by
activity, over at most one row per activity and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admetrics.functions.scalars import ts

LOW, HIGH = 0.9, 1.1


def daily_volumes(report: DataFrame, as_of: str, days: int | None = 100) -> DataFrame:
    """Rows extracted per activity and UTC start date, for starts after `as_of` minus `days`."""
    rows = report
    if days is not None:
        rows = rows.filter(F.col("start_time") > F.timestamp_add("DAY", F.lit(-days), ts(as_of)))
    return rows.groupBy("activity_name", F.to_date("start_time").alias("start_date")).agg(
        F.sum("extracted_rows").cast("bigint").alias("daily_row_count"))


def _frame(k: int) -> Window:
    return Window.partitionBy("activity_name").orderBy("start_date").rowsBetween(-(k - 1), 0)


def rolling_volume_stats(daily: DataFrame) -> DataFrame:
    """11-row sum; 2-, 11- and 31-row truncated averages; rounded 11-row population spread."""
    staged = daily.select(
        "activity_name",
        "start_date",
        "daily_row_count",
        *[F.sum("daily_row_count").over(_frame(k)).cast("bigint").alias(f"_s{k}") for k in (2, 11, 31)],
        *[F.count("daily_row_count").over(_frame(k)).alias(f"_n{k}") for k in (2, 11, 31)],
        F.round(F.stddev_pop("daily_row_count").over(_frame(11)), 0).cast("bigint").alias("stddev"),
    )
    return staged.select(
        "activity_name",
        "start_date",
        "daily_row_count",
        F.col("_s11").alias("total_row_count"),
        F.expr("CASE WHEN _n2 > 0 THEN _s2 div _n2 END").alias("avg_row_count"),
        F.expr("CASE WHEN _n11 > 0 THEN _s11 div _n11 END").alias("avg_row_count2"),
        F.expr("CASE WHEN _n31 > 0 THEN _s31 div _n31 END").alias("avg_row_count3"),
        "stddev",
    )


def _ratio(count: Column, avg: Column, zero_count_null: bool = False) -> Column:
    ok = avg.isNotNull() & (avg != 0) & count.isNotNull()
    if zero_count_null:
        ok = ok & (count != 0)
    return F.when(ok, count.cast("double") / avg.cast("double"))


def _alert(count: Column, avg: Column, low: float, high: float) -> Column:
    ratio = F.when(avg.isNotNull() & (avg != 0), count.cast("double") / avg.cast("double"))
    inside = ratio.isNotNull() & (ratio >= low) & (ratio <= high)
    return F.when(inside, F.lit(0)).otherwise(F.lit(1))


def volume_alerts(stats: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Flags and ratios of each day's count against its 2-, 11- and 31-row averages."""
    c = F.col("daily_row_count")
    out = [F.col(x) for x in stats.columns]
    for prefix, avg_col in (("one_day", "avg_row_count"), ("ten_day", "avg_row_count2"),
                            ("thirty_day", "avg_row_count3")):
        a = F.col(avg_col)
        out.append(_alert(c, a, low, high).alias(f"{prefix}_avg_alert"))
        out.append(_ratio(c, a, zero_count_null=(prefix == "one_day")).alias(f"{prefix}_percent_of_avg"))
    return stats.select(*out)


def forecast_alerts(daily: DataFrame, history: int = 28, min_history: int = 7,
                    threshold: float = 3.0) -> DataFrame:
    """Trend forecast of each day's count from the previous `history` recorded days.

    A least-squares line of count on day number is fitted over the trailing
    window (window sums only, so it stays JVM-side); the day is flagged when
    its residual exceeds `threshold` residual standard deviations of the fit.
    Days with fewer than `min_history` prior recorded days are never flagged.
    """
    x = F.datediff(F.col("start_date"), F.lit("2000-01-01").cast("date")).cast("double")
    y = F.col("daily_row_count").cast("double")
    # centred on whole numbers near their means, so that squares of large counts keep their precision
    activity = Window.partitionBy("activity_name")
    base = daily.withColumns({"_x0": F.round(F.avg(x).over(activity)), "_y0": F.round(F.avg(y).over(activity))}) \
        .withColumns({"_x": x - F.col("_x0"), "_y": y - F.coalesce("_y0", F.lit(0.0))})
    w = Window.partitionBy("activity_name").orderBy("start_date").rowsBetween(-history, -1)
    has_y = F.col("_y").isNotNull()
    xs = F.when(has_y, F.col("_x"))
    stats = base.select(
        "*",
        F.count("_y").over(w).alias("_n"),
        F.sum(xs).over(w).alias("_sx"),
        F.sum("_y").over(w).alias("_sy"),
        F.sum(xs * xs).over(w).alias("_sxx"),
        F.sum(xs * F.col("_y")).over(w).alias("_sxy"),
        F.sum(F.col("_y") * F.col("_y")).over(w).alias("_syy"),
    )
    n, sx, sy, sxx, sxy, syy = (F.col(c) for c in ("_n", "_sx", "_sy", "_sxx", "_sxy", "_syy"))
    det = n * sxx - sx * sx
    slope = F.when(det != 0, (n * sxy - sx * sy) / det).otherwise(F.lit(0.0))
    fitted = stats.withColumn("_b", slope).withColumn("_a", (sy - F.col("_b") * sx) / n)
    a, b = F.col("_a"), F.col("_b")
    sse = syy - 2 * a * sy - 2 * b * sxy + n * a * a + 2 * a * b * sx + b * b * sxx
    dof = F.greatest(n - 2, F.lit(1))
    resid_sd = F.sqrt(F.greatest(sse / dof, F.lit(0.0)))
    forecast = a + b * F.col("_x")
    scored = fitted.withColumn("_f", forecast).withColumn("_sd", resid_sd)
    z = F.when(F.col("_sd") > 0, (F.col("_y") - F.col("_f")) / F.col("_sd"))
    flag = F.when(
        (n >= min_history) & has_y
        & ((F.abs(z) > threshold) | ((F.col("_sd") == 0) & (F.abs(F.col("_y") - F.col("_f")) > 0.5))),
        F.lit(1)).otherwise(F.lit(0))
    return scored.select(
        "activity_name",
        "start_date",
        "daily_row_count",
        n.cast("bigint").alias("history_days"),
        F.when(n > 0, F.round(F.col("_f") + F.col("_y0"), 1)).alias("forecast_row_count"),
        F.when(n > 0, F.round(F.col("_sd"), 1)).alias("residual_sd"),
        F.round(z, 3).alias("z_score"),
        flag.alias("forecast_alert"),
    )
