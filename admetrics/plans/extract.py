"""Record-level jobs over landed insight records and report pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admetrics.functions.scalars import is_date_text
from admetrics.operators import records as rec
from admetrics.operators import reshape
from admetrics.operators.validate import split_load_errors as _split_errors
from admetrics.schemas import EXTRACT_COLUMNS
from admetrics.session import run_folder
from admetrics.sources.pages import field_inventory, page_records, parse_pages, quarantined_pages, raw_records
from admetrics.sources.tables import Tables

# Action types given their own columns by `pivot_actions`.
PIVOT_TYPES = [
    "video_view",
    "page_engagement",
    "post_engagement",
    "link_click",
    "like",
    "comment",
    "post",
    "post_reaction",
    "landing_page_view",
    "onsite_conversion.post_save",
]

REPORT_SINCE, REPORT_UNTIL = "2024-01-01", "2024-03-31"
REPORT_FIELDS = ["file_name", "record_pos", "account_id", "ad_id", "date_start", "date_stop", "age", "gender",
                 "impressions", "spend"]


def flatten_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record as a row of the 39-column text extract."""
    return reshape.flatten_records(Tables(spark, data_dir).insight_records)


def flatten_insights_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract as first shipped (column 25 from `clicks`, column 33 always empty)."""
    return reshape.flatten_records(Tables(spark, data_dir).insight_records, legacy=True)


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic flattening of every record: `list_index_field` columns for every element."""
    return reshape.flatten_nested(Tables(spark, data_dir).insight_records)


def pivot_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both action lists pivoted into one column per requested type."""
    return reshape.pivot_actions(Tables(spark, data_dir).insight_records, PIVOT_TYPES,
                                 keep=["file_name", "record_pos"])


def actions_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action list as a map from type to its last value."""
    return reshape.actions_to_map(Tables(spark, data_dir).insight_records, keep=["file_name", "record_pos"])


def select_report(spark: SparkSession, data_dir: str, since: str = REPORT_SINCE,
                  until: str = REPORT_UNTIL, fields: list[str] | None = None) -> DataFrame:
    """Records of active accounts whose dates both fall in [since, until]."""
    t = Tables(spark, data_dir)
    active = t.ad_accounts.filter(F.col("account_status") == "ACTIVE").select("account_id")
    recs = t.insight_records
    in_range = (
        is_date_text(F.col("date_start")) & is_date_text(F.col("date_stop"))
        & F.col("date_start").between(since, until) & F.col("date_stop").between(since, until)
    )
    return recs.filter(in_range).join(active, "account_id", "left_semi").select(*(fields or REPORT_FIELDS))


# An extract for campaign managers: fewer columns than the fixed one, and landing-page views besides.
CAMPAIGN_FIELDS = {
    **{name: reshape.text_field(name) for name in [
        "date_start", "date_stop", "ad_id", "ad_name", "adset_id", "adset_name", "account_id", "account_name",
        "campaign_id", "campaign_name", "age", "gender"]},
    "video_avg_time_watched_actions": reshape.first_list_value("video_avg_time_watched_actions"),
    "impressions": reshape.text_field("impressions"),
    "spend": reshape.text_field("spend"),
    "page_engagement": reshape.last_typed_value("page_engagement"),
    "inline_link_clicks": reshape.text_field("inline_link_clicks"),
    "total_actions": reshape.text_field("total_actions"),
    "landing_page_view": reshape.last_typed_value("landing_page_view"),
}


def extract_columns(spark: SparkSession, data_dir: str,
                    registry: dict[str, reshape.FieldRule] | None = None) -> DataFrame:
    """Every landed record as the columns of a registry of named rules."""
    return reshape.extract_fields(Tables(spark, data_dir).insight_records, registry or CAMPAIGN_FIELDS)


def report_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and JSON type that landed pages hold, how often and since when."""
    parsed = parsed_pages(spark, data_dir)
    return field_inventory(parsed.where(F.col("_reason").isNull()))


def report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single value of every record that landed pages hold, by its path, whether a schema declares it or not."""
    parsed = parsed_pages(spark, data_dir)
    records = raw_records(parsed.where(F.col("_reason").isNull()), ["page_file"])
    return reshape.flatten_values(records, "record", ["page_file", "record_index"])


def preview_extract(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First `n` extract rows in a fixed order (a top-n, never a full sort)."""
    extract = reshape.flatten_records(Tables(spark, data_dir).insight_records)
    lead = ["date_start", "account_id", "ad_id", "age", "gender"]
    order = lead + [c for c in EXTRACT_COLUMNS if c not in lead]
    return extract.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order]).limit(n)


def split_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field of a landed record that breaks its fact column's rule."""
    return _split_errors(Tables(spark, data_dir).insight_records)


def load_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected fields by fact column and error code."""
    return rec.load_error_summary(split_load_errors(spark, data_dir))


def track_load(spark: SparkSession, data_dir: str, max_error_rate: float = 0.05) -> DataFrame:
    """Per landed file: processed, loaded and rejected records, unique keys, bad-file flag."""
    return rec.track_load(Tables(spark, data_dir).insight_records, max_error_rate)


def dedupe_insight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every natural key, with version and copy counts."""
    return rec.dedupe_insight_records(Tables(spark, data_dir).insight_records)


def restated_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose impressions or spend a later landing revised."""
    return rec.restated_insights(Tables(spark, data_dir).insight_records)


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control record (row count, column profile, hash) of the full extract."""
    return rec.profile_extract(flatten_insights(spark, data_dir), EXTRACT_COLUMNS)


def parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed pages (copies share their page_file) with the parsed envelope."""
    return parse_pages(Tables(spark, data_dir).report_pages.dropDuplicates(["page_file"]))


def read_report_pages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per record of every distinct landed page that parses, with its cursor.

    Pages that do not parse are stored with the reason under `out`, in `quarantine`.
    """
    parsed = parsed_pages(spark, data_dir)
    folder = out or run_folder(spark, "read_report_pages")
    quarantined_pages(parsed).write.mode("overwrite").parquet(f"{folder}/quarantine")
    rows = page_records(parsed, keep=["page_file", "report_run_id", "page_no"])
    fields = ["account_id", "ad_id", "date_start", "date_stop", "age", "gender", "impressions", "spend"]
    return rows.select(
        "page_file", "report_run_id", "page_no", "record_index", "after_cursor",
        F.col("after_cursor").isNull().alias("is_last"),
        *[F.col(f"record.{f}").alias(f) for f in fields],
    )


def append_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows from landed records and from every landed page, appended by name."""
    t = Tables(spark, data_dir)
    from_records = reshape.flatten_records(t.insight_records).select(F.lit("records").alias("origin"), "*")
    parsed = parse_pages(t.report_pages)
    records = page_records(parsed, keep=[]).select("record.*")
    from_pages = reshape.flatten_records(records).select(F.lit("pages").alias("origin"), "*")
    return reshape.append_extracts(from_records, from_pages)
