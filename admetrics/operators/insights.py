"""Marketing reports over the insights fact and the raw delivery events.

All are aggregations with partial (map-side) aggregation before their
shuffle; rankings use row_number filters that Spark limits per partition
before the exchange, so a large account never gathers all its ads in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admetrics.functions.scalars import last_per_type, micros_to_money, normalized_event_type

QUARTER = ("2024-01-01", "2024-03-31")


def account_monthly_performance(fact: DataFrame) -> DataFrame:
    """Monthly totals per account with click-through rate, cost per click and cost per mille."""
    agg = fact.groupBy("account_id", F.trunc(F.to_date("report_start_dt"), "month").alias("month")).agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("unique_clicks").cast("bigint").alias("unique_clicks"),
        F.sum("link_clicks").cast("bigint").alias("link_clicks"),
    )
    imp, clicks, spend = F.col("impressions"), F.col("link_clicks"), F.col("spend")
    return agg.select(
        "*",
        F.when(imp != 0, clicks.cast("double") / imp.cast("double")).alias("ctr"),
        F.when(clicks != 0, spend.cast("double") / clicks.cast("double")).alias("cpc"),
        F.when(imp != 0, 1000.0 * spend.cast("double") / imp.cast("double")).alias("cpm"),
    )


def breakdown_mix_by_campaign(fact: DataFrame) -> DataFrame:
    """Share of each campaign's impressions by age band and gender."""
    agg = fact.groupBy("campaign_id", "target_age_range", "target_gender").agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"))
    total = F.sum("impressions").over(Window.partitionBy("campaign_id"))
    return agg.select("*", F.when(total != 0, F.col("impressions").cast("double") / total.cast("double"))
                      .alias("share"))


def campaign_daily_spend_clicks(fact: DataFrame) -> DataFrame:
    """Spend, link clicks and active ads per campaign, day, age band and gender."""
    return fact.groupBy(
        "campaign_id", F.to_date("report_start_dt").alias("day"), "target_age_range", "target_gender"
    ).agg(
        F.max("campaign_name").alias("campaign_name"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("link_clicks").cast("bigint").alias("link_clicks"),
        F.count_distinct("ad_id").alias("ads"),
    )


def spend_hierarchy_rollup(fact: DataFrame, since: str = QUARTER[0], until: str = QUARTER[1]) -> DataFrame:
    """Spend and impressions at ad, ad set, campaign, account and grand-total level.

    One ROLLUP; `grouping_id` tells a subtotal from a group whose id is NULL.
    """
    rows = fact.filter(F.to_date("report_start_dt").between(F.lit(since).cast("date"), F.lit(until).cast("date")))
    agg = rows.rollup("account_id", "campaign_id", "adset_id", "ad_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.count_distinct("ad_id").alias("ads"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("ad"))
        .when(F.col("_gid") == 1, F.lit("adset"))
        .when(F.col("_gid") == 3, F.lit("campaign"))
        .when(F.col("_gid") == 7, F.lit("account"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), "account_id", "campaign_id", "adset_id", "ad_id",
                      "impressions", "spend", "ads")


def top_ads_by_spend(fact: DataFrame, n: int = 10) -> DataFrame:
    """The `n` ads with the highest spend in each account, ranked."""
    per_ad = fact.filter(F.col("ad_id").isNotNull()).groupBy("account_id", "ad_id").agg(
        F.max("ad_name").alias("ad_name"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
    )
    w = Window.partitionBy("account_id").orderBy(F.col("spend").desc_nulls_last(), F.col("ad_id").asc())
    ranked = per_ad.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("account_id", "rank", "ad_id", "ad_name", "spend", "impressions")


def video_funnel_by_ad(fact: DataFrame) -> DataFrame:
    """Video watch funnel per ad as counts and shares of impressions."""
    rows = fact.filter(F.col("video_p25_watched_count").isNotNull())
    stages = [("p25", "video_p25_watched_count"), ("p50", "video_p50_watched_count"),
              ("p75", "video_p75_watched_count"), ("p95", "video_p95_watched_count"),
              ("p100", "video_p100_watched_count"), ("s10", "video_10_sec_watched_count"),
              ("s30", "video_30_sec_watched_count")]
    agg = rows.groupBy("ad_id").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        *[F.sum(src).cast("bigint").alias(name) for name, src in stages],
    )
    imp = F.col("impressions")
    shares = [
        F.when(imp.isNotNull() & (imp != 0), F.col(name).cast("double") / imp.cast("double")).alias(f"share_{name}")
        for name in ("p25", "p50", "p75", "p95", "p100")
    ]
    return agg.select("*", *shares)


def action_type_totals(current: DataFrame) -> DataFrame:
    """Per account and action type: records naming it, summed digit-only values, bad values."""
    exploded = current.select("account_id", F.explode(last_per_type(F.col("actions"))).alias("a"))
    digits = F.col("a.value").rlike(r"^[0-9]+\z")
    return exploded.groupBy("account_id", F.col("a.action_type").alias("action_type")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(digits, F.col("a.value").try_cast("bigint"))).cast("bigint").alias("total"),
        F.count_if(~F.coalesce(digits, F.lit(False))).alias("bad_values"),
    )


def unique_events(events: DataFrame) -> DataFrame:
    """Each event once: repeated deliveries share their event_id and are whole-row copies."""
    return events.dropDuplicates(["event_id"])


def insights_rollup_from_events(events: DataFrame) -> DataFrame:
    """The report grain (ad, day, age, gender) computed from raw delivery events.

    Distinct viewers are counted exactly; Spark plans the distinct counts with
    an expand step so one hot ad is spread over many tasks by viewer.
    """
    ev = unique_events(events).withColumn("_t", normalized_event_type(F.col("event_type")))
    is_imp = F.col("_t") == "impression"
    is_click = F.col("_t") == "link_click"
    is_view = F.col("_t") == "video_view"

    def reached(pct: int):
        return F.count_if(is_view & (F.col("watch_ms").cast("bigint") * 100 >= F.col("video_ms").cast("bigint") * pct))

    agg = ev.groupBy("ad_id", F.to_date("event_ts").alias("day"), "age", "gender").agg(
        F.min("account_id").alias("account_id"),
        F.min("campaign_id").alias("campaign_id"),
        F.min("adset_id").alias("adset_id"),
        F.count_if(is_imp).alias("impressions"),
        F.count_distinct(F.when(is_imp, F.col("viewer_id"))).alias("reach"),
        F.coalesce(F.sum(F.when(is_imp, F.col("cost_micros"))), F.lit(0)).alias("_micros"),
        F.count_if(is_click).alias("link_clicks"),
        F.count_distinct(F.when(is_click, F.col("viewer_id"))).alias("unique_link_clicks"),
        F.count_if(is_view).alias("video_views"),
        reached(25).alias("video_p25"),
        reached(50).alias("video_p50"),
        reached(75).alias("video_p75"),
        reached(95).alias("video_p95"),
        reached(100).alias("video_p100"),
    )
    freq = F.when(F.col("reach") > 0, F.round(
        F.col("impressions").cast("decimal(20,0)") / F.col("reach").cast("decimal(20,0)"), 7)).cast("decimal(18,7)")
    spend = F.round(F.col("_micros").cast("decimal(38,0)") / F.lit(1_000_000).cast("decimal(38,0)"), 2) \
        .cast("decimal(18,2)")
    return agg.select(
        "ad_id", "day", "age", "gender", "account_id", "campaign_id", "adset_id",
        "impressions", "reach", freq.alias("frequency"), spend.alias("spend"),
        "link_clicks", "unique_link_clicks", "video_views",
        "video_p25", "video_p50", "video_p75", "video_p95", "video_p100",
    )


def approx_reach_by_campaign(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Impressions (exact distinct events) and estimated distinct viewers per campaign and month.

    Reach uses HyperLogLog++ (`approx_count_distinct`) with relative standard
    deviation `rsd`: a fixed-size sketch per group, merged across partitions.
    """
    imps = unique_events(events.filter(normalized_event_type(F.col("event_type")) == "impression"))
    return imps.groupBy("campaign_id", F.trunc(F.to_date("event_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.approx_count_distinct("viewer_id", rsd).alias("reach_estimate"),
    )


def event_arrival_lateness(events: DataFrame) -> DataFrame:
    """Per event day: events, events later than one hour and one day, and the largest delay."""
    ev = unique_events(events)
    delay = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("received_at")) / F.lit(1_000_000.0)
    return ev.withColumn("_d", delay).groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_d") > 3600).alias("late_1h"),
        F.count_if(F.col("_d") > 86400).alias("late_1d"),
        F.max("_d").alias("max_delay_seconds"),
    )


def insights_events_reconciliation(fact: DataFrame, events: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Reported versus event-derived impressions and spend per ad and day, flagging gaps."""
    return compare_ad_days(reported_days(fact), delivered_days(events), tolerance)


def reported_days(fact: DataFrame) -> DataFrame:
    """(ad_id, day, impressions, spend) of every fact row."""
    return fact.select("ad_id", F.to_date("report_start_dt").alias("day"), "impressions", "spend")


def delivered_days(events: DataFrame) -> DataFrame:
    """(ad_id, day, cost_micros) of every impression, repeated events once."""
    return unique_events(events).filter(normalized_event_type(F.col("event_type")) == "impression").select(
        "ad_id", F.to_date("event_ts").alias("day"), "cost_micros")


def compare_ad_days(reports: DataFrame, impressions: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Totals of both sides per ad and day; flag 1 where one is missing or impressions differ by more than `tolerance`."""
    reported = reports.groupBy("ad_id", "day").agg(
        F.sum("impressions").cast("bigint").alias("reported_impressions"),
        F.sum("spend").cast("decimal(28,2)").alias("reported_spend"),
        F.lit(True).alias("_r"),
    )
    observed = impressions.groupBy("ad_id", "day").agg(
        F.count(F.lit(1)).alias("event_impressions"),
        (F.sum("cost_micros").cast("decimal(38,0)") / F.lit(1_000_000).cast("decimal(38,0)"))
        .cast("decimal(28,6)").alias("event_spend"),
        F.lit(True).alias("_e"),
    )
    both = reported.join(observed, ["ad_id", "day"], "full_outer")
    r, e = F.col("reported_impressions"), F.col("event_impressions")
    gap = F.abs(r - e).cast("double") > F.lit(tolerance) * F.greatest(r, e).cast("double")
    flag = F.when(F.col("_r").isNull() | F.col("_e").isNull() | F.coalesce(gap, F.lit(False)), 1).otherwise(0)
    return both.select("ad_id", "day", "reported_impressions", "event_impressions", "reported_spend",
                       "event_spend", flag.alias("flag"))


def campaign_audience_overlap(events: DataFrame) -> DataFrame:
    """Per pair of an account's campaigns with viewers in common: both audiences and what they share.

    Viewers who saw the same campaigns are counted together first, so pairs are formed once per
    distinct set of campaigns and not once per viewer.
    """
    seen = events.where(normalized_event_type(F.col("event_type")) == "impression")
    sets = seen.groupBy("account_id", "viewer_id").agg(F.array_sort(F.collect_set("campaign_id")).alias("campaigns")) \
        .groupBy("account_id", "campaigns").count()
    firsts = sets.select("account_id", "count", "campaigns", F.posexplode("campaigns").alias("at", "campaign_a"))
    pairs = firsts.select("account_id", "count", "campaign_a", F.explode(
        F.slice("campaigns", F.col("at") + 1, F.size("campaigns"))).alias("campaign_b"))
    shared = pairs.groupBy("account_id", "campaign_a", "campaign_b").agg(F.sum("count").alias("shared_viewers"))
    # a campaign paired with itself gives its audience
    audiences = shared.where("campaign_a = campaign_b")
    a = audiences.select("account_id", "campaign_a", F.col("shared_viewers").alias("viewers_a"))
    b = audiences.select("account_id", "campaign_b", F.col("shared_viewers").alias("viewers_b"))
    return shared.where("campaign_a <> campaign_b").join(a, ["account_id", "campaign_a"]) \
        .join(b, ["account_id", "campaign_b"]).select(
            "account_id", "campaign_a", "campaign_b", "viewers_a", "viewers_b", "shared_viewers",
            (F.col("shared_viewers") / F.least("viewers_a", "viewers_b")).alias("overlap"))


def response_by_exposure(events: DataFrame) -> DataFrame:
    """Per campaign and how often people had seen it: viewers, their link clicks from then on, and cost.

    Exposure 0 holds clicks before any impression. Each viewer's events are put in order on their own, so the
    window never holds more than one person's history with a campaign.
    """
    kind = normalized_event_type(F.col("event_type"))
    own = unique_events(events).select(
        "campaign_id", "viewer_id", "event_ts", "event_id", "cost_micros", (kind == "impression").alias("seen"),
        (kind == "link_click").alias("clicked")).where("seen or clicked")
    before = Window.partitionBy("campaign_id", "viewer_id").orderBy("event_ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = own.withColumn("exposure", F.count_if("seen").over(before).cast("int"))
    totals = numbered.groupBy("campaign_id", "exposure").agg(
        F.count_if("seen").alias("viewers"), F.count_if("clicked").alias("link_clicks"),
        F.sum(F.when(F.col("seen"), F.col("cost_micros"))).alias("micros"))
    return totals.select(
        "campaign_id", "exposure", "viewers", "link_clicks",
        F.when(F.col("viewers") > 0, F.col("link_clicks") / F.col("viewers")).alias("click_rate"), micros_to_money("micros").alias("spend"))


def campaign_reach_growth(events: DataFrame) -> DataFrame:
    """Per campaign and day with an impression: people reached, those reached for the first time, and all so far."""
    seen = unique_events(events.where(normalized_event_type(F.col("event_type")) == "impression"))
    daily = seen.groupBy("campaign_id", "viewer_id", F.to_date("event_ts").alias("day")).agg(F.sum("cost_micros").alias("micros"))
    first = F.min("day").over(Window.partitionBy("campaign_id", "viewer_id")) == F.col("day")
    days = daily.withColumn("first", first).groupBy("campaign_id", "day").agg(
        F.count("*").alias("viewers"), F.count_if("first").alias("new_viewers"), F.sum("micros").alias("micros"))
    so_far = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("campaign_id", "day", "viewers", "new_viewers", F.sum("new_viewers").over(so_far).alias("total_viewers"),
                       micros_to_money("micros").alias("spend"))
