"""Column lists and schemas shared by the extract, the fact table and the readers.

The extract is the fixed 39-column text layout that the insights extract job
has always produced; the fact is its typed 46-column warehouse form.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Action lists a record may carry, in the order the report service documents them.
ACTION_LISTS = [
    "actions",
    "unique_actions",
    "action_values",
    "outbound_clicks",
    "unique_outbound_clicks",
    "video_avg_time_watched_actions",
    "video_avg_percent_watched_actions",
    "video_p25_watched_actions",
    "video_p50_watched_actions",
    "video_p75_watched_actions",
    "video_p95_watched_actions",
    "video_p100_watched_actions",
    "video_10_sec_watched_actions",
    "video_30_sec_watched_actions",
]

# Scalar record fields, all delivered as text.
SCALAR_FIELDS = [
    "date_start",
    "date_stop",
    "account_id",
    "account_name",
    "campaign_id",
    "campaign_name",
    "adset_id",
    "adset_name",
    "ad_id",
    "ad_name",
    "age",
    "gender",
    "impressions",
    "reach",
    "frequency",
    "spend",
    "clicks",
    "unique_clicks",
    "inline_link_clicks",
    "unique_inline_link_clicks",
    "inline_post_engagement",
    "social_impressions",
    "social_reach",
    "total_actions",
    "total_unique_actions",
    "call_to_action_clicks",
]

ACTION_ELEMENT = T.StructType(
    [T.StructField("action_type", T.StringType()), T.StructField("value", T.StringType())]
)

# Declared schema of one insight record as the service sends it (every leaf is text).
RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in SCALAR_FIELDS]
    + [T.StructField(f, T.ArrayType(ACTION_ELEMENT)) for f in ACTION_LISTS]
)

# Envelope of one report page: records plus the cursor to the next page.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("data", T.ArrayType(RECORD_SCHEMA)),
        T.StructField(
            "paging",
            T.StructType(
                [
                    T.StructField(
                        "cursors",
                        T.StructType(
                            [
                                T.StructField("before", T.StringType()),
                                T.StructField("after", T.StringType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField("_corrupt_body", T.StringType()),
    ]
)

# Action types pivoted into their own extract column, in extract order.
PIVOTED_ACTIONS = [
    "page_engagement",
    "like",
    "post_engagement",
    "post",
    "comment",
    "post_reaction",
    "link_click",
]

# The 39 extract columns in their fixed order.
EXTRACT_COLUMNS = [
    "date_start",
    "date_stop",
    "ad_id",
    "ad_name",
    "adset_id",
    "adset_name",
    "account_id",
    "account_name",
    "campaign_id",
    "campaign_name",
    "age",
    "gender",
    "video_avg_time_watched_actions_0_value",
    "impressions",
    "spend",
    "page_engagement",
    "like",
    "post_engagement",
    "post",
    "comment",
    "post_reaction",
    "video_avg_percent_watched_actions_0_value",
    "outbound_clicks_0_value",
    "unique_outbound_clicks_0_value",
    "unique_clicks",
    "link_click",
    "unique_inline_link_clicks",
    "video_p25_watched_actions_0_value",
    "video_p50_watched_actions_0_value",
    "video_p75_watched_actions_0_value",
    "video_p95_watched_actions_0_value",
    "video_p100_watched_actions_0_value",
    "video_10_sec_watched_actions_0_value",
    "video_30_sec_watched_actions_0_value",
    "frequency",
    "reach",
    "social_impressions",
    "social_reach",
    "call_to_action_clicks",
]

# Extract column -> (fact column, fact type), position by position.
EXTRACT_TO_FACT = [
    ("date_start", "report_start_dt", "timestamp_ntz"),
    ("date_stop", "report_end_dt", "timestamp_ntz"),
    ("ad_id", "ad_id", "string"),
    ("ad_name", "ad_name", "string"),
    ("adset_id", "adset_id", "string"),
    ("adset_name", "adset_name", "string"),
    ("account_id", "account_id", "string"),
    ("account_name", "account_name", "string"),
    ("campaign_id", "campaign_id", "string"),
    ("campaign_name", "campaign_name", "string"),
    ("age", "target_age_range", "string"),
    ("gender", "target_gender", "string"),
    ("video_avg_time_watched_actions_0_value", "video_avg_time_watched", "bigint"),
    ("impressions", "impressions", "bigint"),
    ("spend", "spend", "decimal(18,2)"),
    ("page_engagement", "page_engagement_count", "bigint"),
    ("like", "like_count", "bigint"),
    ("post_engagement", "post_engagement_count", "bigint"),
    ("post", "post_share_count", "bigint"),
    ("comment", "comment_count", "bigint"),
    ("post_reaction", "post_reaction_count", "bigint"),
    ("video_avg_percent_watched_actions_0_value", "video_avg_percent_watched", "decimal(6,2)"),
    ("outbound_clicks_0_value", "outbound_clicks", "bigint"),
    ("unique_outbound_clicks_0_value", "unique_outbound_clicks", "bigint"),
    ("unique_clicks", "unique_clicks", "bigint"),
    ("link_click", "link_clicks", "bigint"),
    ("unique_inline_link_clicks", "unique_link_clicks", "bigint"),
    ("video_p25_watched_actions_0_value", "video_p25_watched_count", "bigint"),
    ("video_p50_watched_actions_0_value", "video_p50_watched_count", "bigint"),
    ("video_p75_watched_actions_0_value", "video_p75_watched_count", "bigint"),
    ("video_p95_watched_actions_0_value", "video_p95_watched_count", "bigint"),
    ("video_p100_watched_actions_0_value", "video_p100_watched_count", "bigint"),
    ("video_10_sec_watched_actions_0_value", "video_10_sec_watched_count", "bigint"),
    ("video_30_sec_watched_actions_0_value", "video_30_sec_watched_count", "bigint"),
    ("frequency", "frequency", "decimal(18,7)"),
    ("reach", "reach", "bigint"),
    ("social_impressions", "social_impressions", "bigint"),
    ("social_reach", "social_reach", "bigint"),
    ("call_to_action_clicks", "call_to_action_clicks", "bigint"),
]

AUDIT_COLUMNS = [
    ("cidw_load_dttm", "timestamp_ntz"),
    ("cidw_extractfilename", "string"),
    ("cidw_etlload_id", "bigint"),
    ("cidw_rowhash", "string"),
    ("cidw_is_testdata", "boolean"),
]

BUSINESS_COLUMNS = [fact for _, fact, _ in EXTRACT_TO_FACT] + ["data_breakdown", "source_system"]

FACT_COLUMNS = BUSINESS_COLUMNS + [name for name, _ in AUDIT_COLUMNS]
FACT_SCHEMA = ", ".join(
    [f"{fact} {dtype}" for _, fact, dtype in EXTRACT_TO_FACT] + ["data_breakdown string", "source_system string"]
    + [f"{name} {dtype}" for name, dtype in AUDIT_COLUMNS])

# Natural key of a landed record (text form) and of the fact (typed form).
RECORD_KEY = ["account_id", "ad_id", "date_start", "date_stop", "age", "gender"]
FACT_KEY = [
    "account_id",
    "ad_id",
    "report_start_dt",
    "report_end_dt",
    "target_age_range",
    "target_gender",
]

# Order in which a later landing supersedes an earlier one.
LANDING_ORDER = ["landed_at", "file_name", "record_pos"]

PROCESS_COLUMNS = [
    "cidw_etlprocess_id",
    "processname",
    "processcategory",
    "extractoverlap",
    "source",
    "lastcompletiondttm",
    "filecount",
    "recsperfile",
    "workflow",
    "etl_processor",
    "table_name",
]

PROCESS_ATTRIBUTES = [
    "processcategory",
    "extractoverlap",
    "source",
    "filecount",
    "recsperfile",
    "workflow",
    "etl_processor",
    "table_name",
]

PARAM_COLUMNS = ["cidw_etlparam_id", "processname", "param_name", "context", "param_value"]

EXECUTION_COLUMNS = [
    "cidw_etlload_id",
    "cidw_etlprocess_id",
    "status",
    "startdttm",
    "enddttm",
    "rowsprocessed",
    "context",
    "cidw_batch_id",
]

TRANSFER_COLUMNS = [
    "cidw_etlload_id",
    "cidw_etlprocess_id",
    "processname",
    "context",
    "source",
    "destination",
    "filename",
    "size_bytes",
    "rows_processed",
    "transfer_status",
    "transfer_dtm",
    "duration_seconds",
    "cidw_batch_id",
    "cidw_load_dttm",
]

# Every table the warehouse lands for this project.
PROJECT_TABLES = [
    "ad_events",
    "insight_records",
    "report_pages",
    "ad_accounts",
    "etl_processes",
    "etl_params",
    "process_updates",
    "param_updates",
    "etl_executions",
    "etl_file_transfers",
    "etl_control_files",
    "load_tracker_log",
]
