"""Marketing reports: over the current single-day fact rows or over raw delivery events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admetrics.operators import files, insights, levels
from admetrics.operators.fact import build_fact, latest_per_key
from admetrics.schemas import LANDING_ORDER, RECORD_KEY
from admetrics.session import run_folder
from admetrics.sources.sinks import write_table
from admetrics.sources.tables import Tables


def single_day_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose report covers one day.

    The one-day condition is on natural-key columns, so it is applied to the
    landed records before validation and deduplication: multi-day spans are
    never shuffled.
    """
    recs = Tables(spark, data_dir).insight_records
    return build_fact(recs.filter(F.col("date_start") == F.col("date_stop")))


def campaign_daily_spend_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and link clicks per campaign, day, age band and gender."""
    return insights.campaign_daily_spend_clicks(single_day_fact(spark, data_dir))


def account_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly account totals with CTR, CPC and CPM."""
    return insights.account_monthly_performance(single_day_fact(spark, data_dir))


def breakdown_mix_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's impressions split by age band and gender."""
    return insights.breakdown_mix_by_campaign(single_day_fact(spark, data_dir))


def spend_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and impressions at every hierarchy level for the first quarter of 2024."""
    since, until = insights.QUARTER
    recs = Tables(spark, data_dir).insight_records.filter(
        (F.col("date_start") == F.col("date_stop")) & F.col("date_start").between(since, until))
    return insights.spend_hierarchy_rollup(build_fact(recs), since, until)


def top_ads_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-spending ads of each account."""
    return insights.top_ads_by_spend(single_day_fact(spark, data_dir))


def video_funnel_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video watch funnel per ad."""
    return insights.video_funnel_by_ad(single_day_fact(spark, data_dir))


def action_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per account and every reported action type."""
    recs = Tables(spark, data_dir).insight_records.filter(F.col("date_start") == F.col("date_stop"))
    return insights.action_type_totals(latest_per_key(recs, RECORD_KEY, LANDING_ORDER))


def insights_rollup_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insights grain computed from raw delivery events."""
    return insights.insights_rollup_from_events(Tables(spark, data_dir).ad_events)


def approx_reach_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per campaign and month."""
    return insights.approx_reach_by_campaign(Tables(spark, data_dir).ad_events)


def event_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late delivery events arrive, per event day."""
    return insights.event_arrival_lateness(Tables(spark, data_dir).ad_events)


def insights_events_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported versus event-derived impressions and spend per ad and day."""
    return insights.insights_events_reconciliation(single_day_fact(spark, data_dir),
                                                   Tables(spark, data_dir).ad_events)


def check_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint checks over the loaded fact rows."""
    return files.check_quality(build_fact(Tables(spark, data_dir).insight_records))


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each pair of an account's campaigns both reached."""
    return insights.campaign_audience_overlap(Tables(spark, data_dir).ad_events)


def response_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How people respond to the first, second and each later time they see a campaign."""
    return insights.response_by_exposure(Tables(spark, data_dir).ad_events)


def campaign_reach_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each campaign reached for the first time, day by day."""
    return insights.campaign_reach_growth(Tables(spark, data_dir).ad_events)


def insights_by_level(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every level, time increment and breakdown, answered from a summary stored in `out`."""
    path = f"{out or run_folder(spark, 'insights_by_level')}/delivery_summary"
    write_table(levels.summarize_delivery(Tables(spark, data_dir).ad_events), path)
    return levels.report_by_level(spark.read.parquet(path))
