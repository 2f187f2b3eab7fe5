"""Reference SQL for the jobs, written independently of the DataFrame code.

Each constant is one DuckDB statement over the landed tables registered as
views under their names. Tests run them and compare with the jobs' output.
Fragments shared by several statements are plain text constants.
"""

from __future__ import annotations

# First element / last element of a type / scalar of every extract column.
EXTRACT_SELECT = """
    date_start, date_stop, ad_id, ad_name, adset_id, adset_name, account_id, account_name,
    campaign_id, campaign_name, age, gender,
    video_avg_time_watched_actions[1]."value" AS video_avg_time_watched_actions_0_value,
    impressions, spend,
    list_filter(actions, lambda x: x.action_type = 'page_engagement')[-1]."value" AS page_engagement,
    list_filter(actions, lambda x: x.action_type = 'like')[-1]."value" AS "like",
    list_filter(actions, lambda x: x.action_type = 'post_engagement')[-1]."value" AS post_engagement,
    list_filter(actions, lambda x: x.action_type = 'post')[-1]."value" AS post,
    list_filter(actions, lambda x: x.action_type = 'comment')[-1]."value" AS comment,
    list_filter(actions, lambda x: x.action_type = 'post_reaction')[-1]."value" AS post_reaction,
    video_avg_percent_watched_actions[1]."value" AS video_avg_percent_watched_actions_0_value,
    outbound_clicks[1]."value" AS outbound_clicks_0_value,
    unique_outbound_clicks[1]."value" AS unique_outbound_clicks_0_value,
    {col25},
    list_filter(actions, lambda x: x.action_type = 'link_click')[-1]."value" AS link_click,
    unique_inline_link_clicks,
    video_p25_watched_actions[1]."value" AS video_p25_watched_actions_0_value,
    video_p50_watched_actions[1]."value" AS video_p50_watched_actions_0_value,
    video_p75_watched_actions[1]."value" AS video_p75_watched_actions_0_value,
    video_p95_watched_actions[1]."value" AS video_p95_watched_actions_0_value,
    video_p100_watched_actions[1]."value" AS video_p100_watched_actions_0_value,
    {col33},
    video_30_sec_watched_actions[1]."value" AS video_30_sec_watched_actions_0_value,
    frequency, reach, social_impressions, social_reach, call_to_action_clicks
"""

FLATTEN_INSIGHTS_SQL = "SELECT " + EXTRACT_SELECT.format(
    col25="unique_clicks",
    col33='video_10_sec_watched_actions[1]."value" AS video_10_sec_watched_actions_0_value',
) + " FROM insight_records"

FLATTEN_INSIGHTS_LEGACY_SQL = "SELECT " + EXTRACT_SELECT.format(
    col25="clicks",
    col33="CAST(NULL AS VARCHAR) AS video_p10_watched_actions_0_value",
) + " FROM insight_records"

# The extract of every record with its location, for the validation rules.
_EXTRACT_CTE = "x AS (SELECT file_name, record_pos, landed_at, " + EXTRACT_SELECT.format(
    col25="unique_clicks",
    col33='video_10_sec_watched_actions[1]."value" AS video_10_sec_watched_actions_0_value',
) + " FROM insight_records)"

_INT = "({v} IS NULL OR (regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL))"

# One row per (record, extract field) with its fact column and rule outcome.
_CHECKS_CTE = """
checks AS (
  SELECT file_name, record_pos, c.column_name, c.raw_value, c.errorcode
  FROM x, UNNEST([
    {'column_name': 'report_start_dt', 'raw_value': date_start, 'errorcode': 'DATE',
     'ok': date_start IS NULL OR (regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  AND TRY_STRPTIME(date_start, '%Y-%m-%d') IS NOT NULL)},
    {'column_name': 'report_end_dt', 'raw_value': date_stop, 'errorcode': 'DATE',
     'ok': date_stop IS NULL OR (regexp_full_match(date_stop, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 AND TRY_STRPTIME(date_stop, '%Y-%m-%d') IS NOT NULL)},
    {'column_name': 'ad_id', 'raw_value': ad_id, 'errorcode': 'LENGTH', 'ok': ad_id IS NULL OR length(ad_id) <= 50},
    {'column_name': 'ad_name', 'raw_value': ad_name, 'errorcode': 'LENGTH', 'ok': ad_name IS NULL OR length(ad_name) <= 50},
    {'column_name': 'adset_id', 'raw_value': adset_id, 'errorcode': 'LENGTH', 'ok': adset_id IS NULL OR length(adset_id) <= 50},
    {'column_name': 'adset_name', 'raw_value': adset_name, 'errorcode': 'LENGTH', 'ok': adset_name IS NULL OR length(adset_name) <= 50},
    {'column_name': 'account_id', 'raw_value': account_id, 'errorcode': 'LENGTH', 'ok': account_id IS NULL OR length(account_id) <= 50},
    {'column_name': 'account_name', 'raw_value': account_name, 'errorcode': 'LENGTH', 'ok': account_name IS NULL OR length(account_name) <= 50},
    {'column_name': 'campaign_id', 'raw_value': campaign_id, 'errorcode': 'LENGTH', 'ok': campaign_id IS NULL OR length(campaign_id) <= 50},
    {'column_name': 'campaign_name', 'raw_value': campaign_name, 'errorcode': 'LENGTH', 'ok': campaign_name IS NULL OR length(campaign_name) <= 50},
    {'column_name': 'target_age_range', 'raw_value': age, 'errorcode': 'LENGTH', 'ok': age IS NULL OR length(age) <= 50},
    {'column_name': 'target_gender', 'raw_value': gender, 'errorcode': 'LENGTH', 'ok': gender IS NULL OR length(gender) <= 50},
    {'column_name': 'spend', 'raw_value': spend, 'errorcode': 'DECIMAL',
     'ok': spend IS NULL OR regexp_full_match(spend, '-?[0-9]{1,16}(\\.[0-9]{1,2})?')},
    {'column_name': 'frequency', 'raw_value': frequency, 'errorcode': 'DECIMAL',
     'ok': frequency IS NULL OR regexp_full_match(frequency, '-?[0-9]{1,11}(\\.[0-9]{1,7})?')},
    {'column_name': 'video_avg_percent_watched', 'raw_value': video_avg_percent_watched_actions_0_value,
     'errorcode': 'DECIMAL', 'ok': video_avg_percent_watched_actions_0_value IS NULL
        OR regexp_full_match(video_avg_percent_watched_actions_0_value, '-?[0-9]{1,4}(\\.[0-9]{1,2})?')}
""" + "".join(
    f""",
    {{'column_name': '{fact}', 'raw_value': {src}, 'errorcode': 'INTEGER',
     'ok': {_INT.format(v=src)}}}"""
    for src, fact in [
        ("video_avg_time_watched_actions_0_value", "video_avg_time_watched"),
        ("impressions", "impressions"),
        ('"like"', "like_count"),
        ("page_engagement", "page_engagement_count"),
        ("post_engagement", "post_engagement_count"),
        ("post", "post_share_count"),
        ("comment", "comment_count"),
        ("post_reaction", "post_reaction_count"),
        ("outbound_clicks_0_value", "outbound_clicks"),
        ("unique_outbound_clicks_0_value", "unique_outbound_clicks"),
        ("unique_clicks", "unique_clicks"),
        ("link_click", "link_clicks"),
        ("unique_inline_link_clicks", "unique_link_clicks"),
        ("video_p25_watched_actions_0_value", "video_p25_watched_count"),
        ("video_p50_watched_actions_0_value", "video_p50_watched_count"),
        ("video_p75_watched_actions_0_value", "video_p75_watched_count"),
        ("video_p95_watched_actions_0_value", "video_p95_watched_count"),
        ("video_p100_watched_actions_0_value", "video_p100_watched_count"),
        ("video_10_sec_watched_actions_0_value", "video_10_sec_watched_count"),
        ("video_30_sec_watched_actions_0_value", "video_30_sec_watched_count"),
        ("reach", "reach"),
        ("social_impressions", "social_impressions"),
        ("social_reach", "social_reach"),
        ("call_to_action_clicks", "call_to_action_clicks"),
    ]
) + """
  ]) AS t(c)
  WHERE NOT c.ok
)"""

SPLIT_LOAD_ERRORS_SQL = f"""
WITH {_EXTRACT_CTE}, {_CHECKS_CTE}
SELECT file_name, record_pos, column_name, raw_value, errorcode,
       CASE errorcode
         WHEN 'DATE' THEN 'not a valid yyyy-MM-dd date'
         WHEN 'LENGTH' THEN 'longer than 50 characters'
         WHEN 'INTEGER' THEN 'not a whole number that fits 64 bits'
         WHEN 'DECIMAL' THEN 'not a decimal with at most '
              || CASE column_name WHEN 'spend' THEN '16 integer and 2' WHEN 'frequency' THEN '11 integer and 7'
                                  ELSE '4 integer and 2' END || ' fraction digits'
       END AS errorreason
FROM checks
"""

LOAD_ERROR_SUMMARY_SQL = f"""
WITH {_EXTRACT_CTE}, {_CHECKS_CTE}
SELECT column_name, errorcode, count(*) AS errors, count(DISTINCT file_name) AS files,
       count(DISTINCT (file_name, record_pos)) AS records, min(raw_value) AS example_value
FROM checks GROUP BY column_name, errorcode
"""

_CURRENT_EXTRACT = EXTRACT_SELECT.format(
    col25="unique_clicks",
    col33='video_10_sec_watched_actions[1]."value" AS video_10_sec_watched_actions_0_value')

# Records without errors, reduced to the latest landing per natural key, then typed.
_FACT_CTE = f"""
{_EXTRACT_CTE}, {_CHECKS_CTE},
bad AS (SELECT DISTINCT file_name, record_pos FROM checks),
r AS (
  SELECT i.* FROM insight_records i
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.file_name = i.file_name AND b.record_pos = i.record_pos)
),
cur AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY account_id, ad_id, date_start, date_stop, age, gender
                                   ORDER BY landed_at DESC, file_name DESC, record_pos DESC) AS rn
    FROM r) WHERE rn = 1
),
cx AS (SELECT file_name, {_CURRENT_EXTRACT} FROM cur),
""" + """fact AS (
  SELECT CAST(CAST(date_start AS DATE) AS TIMESTAMP) AS report_start_dt,
         CAST(CAST(date_stop AS DATE) AS TIMESTAMP) AS report_end_dt,
         ad_id, ad_name, adset_id, adset_name, account_id, account_name, campaign_id, campaign_name,
         age AS target_age_range, gender AS target_gender,
         CAST(video_avg_time_watched_actions_0_value AS BIGINT) AS video_avg_time_watched,
         CAST(impressions AS BIGINT) AS impressions,
         CAST(spend AS DECIMAL(18,2)) AS spend,
         CAST(page_engagement AS BIGINT) AS page_engagement_count,
         CAST("like" AS BIGINT) AS like_count,
         CAST(post_engagement AS BIGINT) AS post_engagement_count,
         CAST(post AS BIGINT) AS post_share_count,
         CAST(comment AS BIGINT) AS comment_count,
         CAST(post_reaction AS BIGINT) AS post_reaction_count,
         CAST(video_avg_percent_watched_actions_0_value AS DECIMAL(6,2)) AS video_avg_percent_watched,
         CAST(outbound_clicks_0_value AS BIGINT) AS outbound_clicks,
         CAST(unique_outbound_clicks_0_value AS BIGINT) AS unique_outbound_clicks,
         CAST(unique_clicks AS BIGINT) AS unique_clicks,
         CAST(link_click AS BIGINT) AS link_clicks,
         CAST(unique_inline_link_clicks AS BIGINT) AS unique_link_clicks,
         CAST(video_p25_watched_actions_0_value AS BIGINT) AS video_p25_watched_count,
         CAST(video_p50_watched_actions_0_value AS BIGINT) AS video_p50_watched_count,
         CAST(video_p75_watched_actions_0_value AS BIGINT) AS video_p75_watched_count,
         CAST(video_p95_watched_actions_0_value AS BIGINT) AS video_p95_watched_count,
         CAST(video_p100_watched_actions_0_value AS BIGINT) AS video_p100_watched_count,
         CAST(video_10_sec_watched_actions_0_value AS BIGINT) AS video_10_sec_watched_count,
         CAST(video_30_sec_watched_actions_0_value AS BIGINT) AS video_30_sec_watched_count,
         CAST(frequency AS DECIMAL(18,7)) AS frequency,
         CAST(reach AS BIGINT) AS reach,
         CAST(social_impressions AS BIGINT) AS social_impressions,
         CAST(social_reach AS BIGINT) AS social_reach,
         CAST(call_to_action_clicks AS BIGINT) AS call_to_action_clicks,
         'age,gender' AS data_breakdown, 'ads_insights_api' AS source_system,
         TIMESTAMP '2024-07-01 00:00:00' AS cidw_load_dttm, file_name AS cidw_extractfilename,
         CAST(1 AS BIGINT) AS cidw_etlload_id, CAST(false AS BOOLEAN) AS cidw_is_testdata
  FROM cx
),
day_fact AS (SELECT * FROM fact WHERE report_start_dt = report_end_dt)
"""

TRACK_LOAD_SQL = f"""
WITH {_EXTRACT_CTE}, {_CHECKS_CTE},
bad AS (SELECT DISTINCT file_name, record_pos FROM checks),
flagged AS (
  SELECT i.*, EXISTS (SELECT 1 FROM bad b WHERE b.file_name = i.file_name AND b.record_pos = i.record_pos) AS err
  FROM insight_records i
),
per_file AS (
  SELECT file_name, count(*) AS p, count(*) FILTER (WHERE err) AS e,
         count(DISTINCT (account_id, ad_id, date_start, date_stop, age, gender)) FILTER (WHERE NOT err) AS u
  FROM flagged GROUP BY file_name
)
SELECT file_name, p AS noofprocessedrecs, p - e AS noofloadedrecs, e AS nooferrorrecs, u AS noofuniquekeys,
       (e::DOUBLE / p) > 0.05 AS isbadfile,
       CASE WHEN (e::DOUBLE / p) > 0.05 THEN 'error rate above threshold' END AS badfilereason
FROM per_file
"""

CAMPAIGN_DAILY_SPEND_CLICKS_SQL = f"""
WITH {_FACT_CTE}
SELECT campaign_id, CAST(report_start_dt AS DATE) AS day, target_age_range, target_gender,
       max(campaign_name) AS campaign_name, CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
       CAST(sum(link_clicks) AS BIGINT) AS link_clicks, count(DISTINCT ad_id) AS ads
FROM day_fact GROUP BY ALL
"""

ACCOUNT_MONTHLY_PERFORMANCE_SQL = f"""
WITH {_FACT_CTE},
m AS (
  SELECT account_id, CAST(date_trunc('month', report_start_dt) AS DATE) AS month,
         CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
         CAST(sum(unique_clicks) AS BIGINT) AS unique_clicks, CAST(sum(link_clicks) AS BIGINT) AS link_clicks
  FROM day_fact GROUP BY ALL
)
SELECT *, CASE WHEN impressions <> 0 THEN link_clicks::DOUBLE / impressions END AS ctr,
       CASE WHEN link_clicks <> 0 THEN spend::DOUBLE / link_clicks END AS cpc,
       CASE WHEN impressions <> 0 THEN 1000 * spend::DOUBLE / impressions END AS cpm
FROM m
"""

BREAKDOWN_MIX_BY_CAMPAIGN_SQL = f"""
WITH {_FACT_CTE},
g AS (
  SELECT campaign_id, target_age_range, target_gender, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions
  FROM day_fact GROUP BY ALL
)
SELECT *, CASE WHEN sum(impressions) OVER (PARTITION BY campaign_id) <> 0
               THEN impressions::DOUBLE / sum(impressions) OVER (PARTITION BY campaign_id) END AS share
FROM g
"""

TOP_ADS_BY_SPEND_SQL = f"""
WITH {_FACT_CTE},
a AS (
  SELECT account_id, ad_id, max(ad_name) AS ad_name, CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
         CAST(sum(impressions) AS BIGINT) AS impressions
  FROM day_fact WHERE ad_id IS NOT NULL GROUP BY account_id, ad_id
),
ranked_ads AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY spend DESC NULLS LAST, ad_id) AS INTEGER) AS rank
  FROM a
)
SELECT account_id, rank, ad_id, ad_name, spend, impressions FROM ranked_ads WHERE rank <= 10
"""

VIDEO_FUNNEL_BY_AD_SQL = f"""
WITH {_FACT_CTE},
a AS (
  SELECT ad_id, CAST(sum(impressions) AS BIGINT) AS impressions,
         CAST(sum(video_p25_watched_count) AS BIGINT) AS p25, CAST(sum(video_p50_watched_count) AS BIGINT) AS p50,
         CAST(sum(video_p75_watched_count) AS BIGINT) AS p75, CAST(sum(video_p95_watched_count) AS BIGINT) AS p95,
         CAST(sum(video_p100_watched_count) AS BIGINT) AS p100,
         CAST(sum(video_10_sec_watched_count) AS BIGINT) AS s10,
         CAST(sum(video_30_sec_watched_count) AS BIGINT) AS s30
  FROM day_fact WHERE video_p25_watched_count IS NOT NULL GROUP BY ad_id
)
SELECT *, CASE WHEN impressions <> 0 THEN p25::DOUBLE / impressions END AS share_p25,
       CASE WHEN impressions <> 0 THEN p50::DOUBLE / impressions END AS share_p50,
       CASE WHEN impressions <> 0 THEN p75::DOUBLE / impressions END AS share_p75,
       CASE WHEN impressions <> 0 THEN p95::DOUBLE / impressions END AS share_p95,
       CASE WHEN impressions <> 0 THEN p100::DOUBLE / impressions END AS share_p100
FROM a
"""

DEDUPE_INSIGHT_RECORDS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, ad_id, date_start, date_stop, age, gender
                               ORDER BY landed_at DESC, file_name DESC, record_pos DESC) AS rn,
         count(*) OVER (PARTITION BY account_id, ad_id, date_start, date_stop, age, gender) AS copies
  FROM insight_records
),
versions AS (
  SELECT account_id, ad_id, date_start, date_stop, age, gender, count(DISTINCT landed_at) AS versions
  FROM insight_records GROUP BY ALL
)
SELECT r.account_id, r.ad_id, r.date_start, r.date_stop, r.age, r.gender, file_name, record_pos, landed_at,
       impressions, spend, v.versions, r.copies
FROM ranked r JOIN versions v
  ON r.account_id IS NOT DISTINCT FROM v.account_id AND r.ad_id IS NOT DISTINCT FROM v.ad_id
 AND r.date_start IS NOT DISTINCT FROM v.date_start AND r.date_stop IS NOT DISTINCT FROM v.date_stop
 AND r.age IS NOT DISTINCT FROM v.age AND r.gender IS NOT DISTINCT FROM v.gender
WHERE rn = 1
"""

# The execution log joined to the registry, with the labels every run report uses.
_LOG_COLUMNS = """
    p.processcategory AS activity_category, p.processname AS activity_name,
    CASE WHEN e.status = 'S' THEN 'Succeeded' ELSE 'Incomplete' END AS task_status,
    e.startdttm AS start_time, coalesce(e.enddttm, e.startdttm) AS end_time,
    CAST(coalesce(date_diff('second', date_trunc('second', e.startdttm), date_trunc('second', e.enddttm)), 0)
         AS BIGINT) AS activity_duration,
    e.rowsprocessed AS extracted_rows
"""

ACTIVITY_LOG_SQL = f"""
SELECT e.cidw_etlload_id, {_LOG_COLUMNS}
FROM etl_executions e JOIN etl_processes p USING (cidw_etlprocess_id)
"""

_RUN_REPORT_CTE = f"""
j AS (
  SELECT e.*, p.processname, p.processcategory
  FROM etl_executions e JOIN etl_processes p USING (cidw_etlprocess_id)
  WHERE e.startdttm >= TIMESTAMP '2015-02-02 22:06:59'
),
tagged AS (
  SELECT j1.*, coalesce((SELECT min(m.enddttm) FROM j m
                         WHERE m.processname = 'VacuumFull' AND m.startdttm >= j1.startdttm),
                        TIMESTAMP '2099-01-01 00:00:01') AS runendtag
  FROM j j1
),
report AS (
  SELECT runendtag, {_LOG_COLUMNS.replace('p.', '').replace('e.', '')}
  FROM tagged
  WHERE EXISTS (SELECT 1 FROM etl_processes WHERE processname = 'VacuumFull')
)
"""

_RUN_REPORT_LEGACY_CTE = _RUN_REPORT_CTE + """,
legacy AS (
  SELECT * FROM report
  UNION ALL
  SELECT TIMESTAMP '2099-01-01 00:00:01', min(processcategory), 'VacuumFull', 'Incomplete',
         TIMESTAMP '2099-01-01 00:00:01', TIMESTAMP '2099-01-01 00:00:01', CAST(0 AS BIGINT), 0
  FROM etl_processes WHERE processname = 'VacuumFull' HAVING count(*) > 0
)
"""

RUN_REPORT_SQL = f"WITH {_RUN_REPORT_CTE} SELECT * FROM report"
RUN_REPORT_LEGACY_SQL = f"WITH {_RUN_REPORT_LEGACY_CTE} SELECT * FROM legacy"

LATEST_RUNS_SQL = f"""
WITH {_RUN_REPORT_CTE}
SELECT * FROM report
WHERE runendtag IN (SELECT DISTINCT runendtag FROM report ORDER BY runendtag DESC LIMIT 2)
"""

TOP_RUNS_SQL = f"""
WITH {_RUN_REPORT_CTE},
tags AS (SELECT DISTINCT runendtag FROM report),
ranked AS (SELECT runendtag, CAST(row_number() OVER (ORDER BY runendtag DESC) AS INTEGER) AS rank FROM tags)
SELECT 2 AS n, rank, runendtag FROM ranked WHERE rank <= 2
UNION ALL
SELECT 10 AS n, rank, runendtag FROM ranked WHERE rank <= 10
"""

_CURRENT_SELECT = """
SELECT CASE WHEN runendtag = TIMESTAMP '2099-01-01 00:00:01' THEN 'Partial Run'
            ELSE 'Ended ' || strftime(timezone('America/Los_Angeles', timezone('UTC', runendtag)),
                                      '%Y-%m-%d %H:%M:%S') || ' (PST)' END AS run_tag,
       CASE activity_category WHEN 'extract' THEN '1) Extract' WHEN 'stage' THEN '2) Stage'
            WHEN 'ods' THEN '3) ODS' WHEN 'core' THEN '4) Core' WHEN 'maintenance' THEN '5) Maint'
            ELSE '99) Other' END AS area,
       {source} AS source,
       activity_name AS activity, task_status AS status,
       timezone('America/Los_Angeles', timezone('UTC', start_time)) AS start_pst,
       timezone('America/Los_Angeles', timezone('UTC', end_time)) AS end_pst,
       {minutes} AS minutes,
       extracted_rows AS src_rows
"""

CURRENT_RUN_REPORT_SQL = f"""
WITH {_RUN_REPORT_CTE}
{_CURRENT_SELECT.format(
    source="CASE WHEN contains(activity_name, '_fxas_') THEN 'FXAS' WHEN contains(activity_name, '_fx_') THEN 'FN' "
           "WHEN contains(activity_name, '_fv_') THEN 'FV' ELSE '--' END",
    minutes="CAST(round(CAST(activity_duration AS DECIMAL(20,0)) / 60, 2) AS DECIMAL(20,2))")}
FROM report
WHERE runendtag = TIMESTAMP '2099-01-01 00:00:01'
   OR runendtag = (SELECT max(runendtag) FROM report WHERE runendtag < TIMESTAMP '2099-01-01 00:00:01')
"""

CURRENT_RUN_REPORT_LEGACY_SQL = f"""
WITH {_RUN_REPORT_LEGACY_CTE}
{_CURRENT_SELECT.format(
    source="CASE WHEN activity_name LIKE '%_fxas_%' THEN 'FXAS' WHEN activity_name LIKE '%_fx_%' THEN 'FN' "
           "WHEN activity_name LIKE '%_fv_%' THEN 'FV' ELSE '--' END",
    minutes="CAST(round(CAST(activity_duration AS DECIMAL(20,0)) "
            "+ CAST(activity_duration % 60 AS DECIMAL(20,0)) / 60, 2) AS DECIMAL(20,2))")}
FROM legacy
WHERE runendtag IN (SELECT DISTINCT runendtag FROM legacy ORDER BY runendtag DESC LIMIT 2)
"""

AREA_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_RUN_REPORT_SQL})
SELECT area, source, min(start_pst) AS start_pst, max(end_pst) AS end_pst,
       CAST(sum(minutes) AS DECIMAL(30,2)) AS total_run_time
FROM cur WHERE status = 'Succeeded' GROUP BY area, source
"""

_RUN_STATS_BODY = """
top AS (SELECT DISTINCT runendtag FROM {src} ORDER BY runendtag DESC LIMIT 10),
g AS (
  SELECT runendtag, max(CASE WHEN activity_name = '{marker}' THEN 1 ELSE 0 END) AS done,
         min(start_time) AS s, max(end_time) AS e, CAST(sum(activity_duration) AS BIGINT) AS activity_duration,
         count(*) FILTER (WHERE task_status = 'Succeeded') AS ok,
         count(*) FILTER (WHERE task_status = 'Incomplete') AS failed
  FROM {src} WHERE runendtag IN (SELECT runendtag FROM top) GROUP BY runendtag
),
k AS (
  SELECT *, date_diff('minute', date_trunc('minute', s), date_trunc('minute', e)) AS m,
         date_diff('second', date_trunc('second', s), date_trunc('second', e)) AS sec
  FROM g WHERE NOT (runendtag = TIMESTAMP '2099-01-01 00:00:01' AND ok = 0)
)
SELECT CASE WHEN runendtag = TIMESTAMP '2099-01-01 00:00:01' THEN 'Partial Run'
            ELSE 'Ended ' || strftime(timezone('America/Los_Angeles', timezone('UTC', runendtag)),
                                      '%Y-%m-%d %H:%M:%S') || ' (PST)' END AS run_tag,
       CASE WHEN done = 1 THEN 'Yes' ELSE 'No' END AS completed,
       CAST(m AS BIGINT) AS run_minutes_duration,
       CAST(trunc(m / 60) AS BIGINT)::VARCHAR || 'h ' || (m % 60)::VARCHAR || 'm ' || (sec % 60)::VARCHAR || 's'
         AS run_duration,
       activity_duration, ok AS activity_instances_succeeded, failed AS activity_instances_failed
FROM k
"""

RUN_STATS_SQL = f"WITH {_RUN_REPORT_CTE}, " + _RUN_STATS_BODY.format(src="report", marker="VacuumFull")
RUN_STATS_LEGACY_SQL = f"WITH {_RUN_REPORT_LEGACY_CTE}, " + _RUN_STATS_BODY.format(src="legacy",
                                                                                   marker="vacuumfull")

BATCH_SUMMARY_SQL = """
SELECT cidw_batch_id, CASE WHEN count(*) FILTER (WHERE status IS DISTINCT FROM 'S') = 0 THEN 'S' ELSE 'F' END
         AS status,
       min(startdttm) AS startdttm, max(enddttm) AS enddttm, count(*) AS loads,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'S') AS failed
FROM etl_executions WHERE cidw_batch_id IS NOT NULL GROUP BY cidw_batch_id
"""

_DAILY_CTE = f"""
{_RUN_REPORT_CTE},
daily AS (
  SELECT activity_name, CAST(start_time AS DATE) AS start_date, CAST(sum(extracted_rows) AS BIGINT) AS daily_row_count
  FROM report WHERE start_time > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 100 DAY
  GROUP BY ALL
),
stats AS (
  SELECT activity_name, start_date, daily_row_count,
    CAST(sum(daily_row_count) OVER w11 AS BIGINT) AS total_row_count,
    CAST(trunc(sum(daily_row_count) OVER w2 / nullif(count(daily_row_count) OVER w2, 0)) AS BIGINT) AS avg_row_count,
    CAST(trunc(sum(daily_row_count) OVER w11 / nullif(count(daily_row_count) OVER w11, 0)) AS BIGINT) AS avg_row_count2,
    CAST(trunc(sum(daily_row_count) OVER w31 / nullif(count(daily_row_count) OVER w31, 0)) AS BIGINT) AS avg_row_count3,
    CAST(round(stddev_pop(daily_row_count) OVER w11) AS BIGINT) AS stddev
  FROM daily
  WINDOW w2 AS (PARTITION BY activity_name ORDER BY start_date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW),
         w11 AS (PARTITION BY activity_name ORDER BY start_date ROWS BETWEEN 10 PRECEDING AND CURRENT ROW),
         w31 AS (PARTITION BY activity_name ORDER BY start_date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)
)
"""

DAILY_VOLUMES_SQL = f"WITH {_DAILY_CTE} SELECT * FROM daily"
ROLLING_VOLUME_STATS_SQL = f"WITH {_DAILY_CTE} SELECT * FROM stats"

VOLUME_ALERTS_SQL = f"""
WITH {_DAILY_CTE}
SELECT *,
  CASE WHEN avg_row_count <> 0 AND daily_row_count::DOUBLE / avg_row_count BETWEEN 0.9 AND 1.1 THEN 0 ELSE 1 END
    AS one_day_avg_alert,
  CASE WHEN avg_row_count <> 0 AND daily_row_count <> 0 THEN daily_row_count::DOUBLE / avg_row_count END
    AS one_day_percent_of_avg,
  CASE WHEN avg_row_count2 <> 0 AND daily_row_count::DOUBLE / avg_row_count2 BETWEEN 0.9 AND 1.1 THEN 0 ELSE 1 END
    AS ten_day_avg_alert,
  CASE WHEN avg_row_count2 <> 0 THEN daily_row_count::DOUBLE / avg_row_count2 END AS ten_day_percent_of_avg,
  CASE WHEN avg_row_count3 <> 0 AND daily_row_count::DOUBLE / avg_row_count3 BETWEEN 0.9 AND 1.1 THEN 0 ELSE 1 END
    AS thirty_day_avg_alert,
  CASE WHEN avg_row_count3 <> 0 THEN daily_row_count::DOUBLE / avg_row_count3 END AS thirty_day_percent_of_avg
FROM stats
"""

CLASSIFY_ACTIVITY_SQL = """
SELECT cidw_etlprocess_id, processname,
       CASE processcategory WHEN 'extract' THEN '1) Extract' WHEN 'stage' THEN '2) Stage' WHEN 'ods' THEN '3) ODS'
            WHEN 'core' THEN '4) Core' WHEN 'maintenance' THEN '5) Maint' ELSE '99) Other' END AS area,
       CASE WHEN contains(processname, '_fxas_') THEN 'FXAS' WHEN contains(processname, '_fx_') THEN 'FN'
            WHEN contains(processname, '_fv_') THEN 'FV' ELSE '--' END AS source,
       CASE WHEN processname LIKE '%_fxas_%' THEN 'FXAS' WHEN processname LIKE '%_fx_%' THEN 'FN'
            WHEN processname LIKE '%_fv_%' THEN 'FV' ELSE '--' END AS source_legacy
FROM etl_processes
"""

CONTROL_TOTALS_SQL = """
SELECT DISTINCT replace(cidw_extractfilename, 'control.txt', 'part_01.txt.gz') AS filename, total_records
FROM etl_control_files
"""

RECENT_FILE_TRANSFERS_SQL = """
SELECT * FROM etl_file_transfers WHERE cidw_load_dttm >= TIMESTAMP '2024-06-01 00:00:00'
"""

FILE_SCORECARD_SQL = f"""
WITH ct AS ({CONTROL_TOTALS_SQL}),
t AS (
  SELECT * FROM etl_file_transfers
  WHERE cidw_load_dttm >= TIMESTAMP '2024-06-01 00:00:00' AND starts_with(source, 'exports/prod/')
    AND NOT contains(processname, 'LTD')
)
SELECT replace(t.processname, 'etl_extract_', '') AS table_name,
       coalesce(split_part(t.source, '/', 4), '') AS file_date,
       coalesce(split_part(t.source, '/', 5), '') AS file_hour,
       CASE WHEN t.destination IS NOT NULL THEN split_part(t.destination, '/', 2) END AS file_name,
       CASE WHEN abs(TRY_CAST(split_part(t.source, '/', 5) AS INTEGER) % 2) = 1 THEN 1 ELSE 0 END
         AS outside_processing_window,
       CASE WHEN t.transfer_status IS NOT NULL AND t.transfer_status <> 'S' THEN 1 ELSE 0 END
         AS incomplete_processing_files,
       CASE WHEN t.rows_processed = 0 THEN 1 ELSE 0 END AS empty_file,
       ct.total_records AS total_source_records,
       CASE WHEN t.transfer_status = 'S' THEN t.rows_processed ELSE 0 END AS total_processed_records,
       t.duration_seconds, t.transfer_dtm AS process_start_time, t.cidw_load_dttm, '' AS current_failure
FROM t LEFT JOIN ct ON t.filename = ct.filename
"""

CONTROL_TOTAL_MISMATCHES_SQL = f"""
WITH ct AS ({CONTROL_TOTALS_SQL}),
d AS (SELECT filename, count(*) AS n, min(total_records) AS total FROM ct GROUP BY filename),
s AS (
  SELECT filename, CAST(sum(rows_processed) AS BIGINT) AS transferred_rows
  FROM (SELECT DISTINCT * FROM etl_file_transfers WHERE transfer_status = 'S') GROUP BY filename
),
b AS (
  SELECT coalesce(d.filename, s.filename) AS filename, d.n, d.total, s.transferred_rows, s.filename IS NOT NULL AS moved
  FROM d FULL OUTER JOIN s ON d.filename = s.filename
),
i AS (
  SELECT filename,
         CASE WHEN n IS NULL THEN 'no_control' WHEN NOT moved THEN 'not_transferred'
              WHEN n >= 2 THEN 'conflicting_totals' WHEN total <> transferred_rows THEN 'count_mismatch' END AS issue,
         CASE WHEN n = 1 THEN total END AS declared_total, transferred_rows
  FROM b
)
SELECT * FROM i WHERE issue IS NOT NULL
"""

_RELATIONSHIP = """
SELECT '{rel}' AS relationship,
  (SELECT count(DISTINCT {pk}) FROM {parent} WHERE {pk} IS NOT NULL) AS cnt_parent,
  (SELECT count(*) FROM {child}) AS cnt_child,
  (SELECT count(*) FROM {child} c
    WHERE c.{ck} IS NULL OR NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{ck})) AS cnt_orphaned_child,
  (SELECT count(*) FROM (SELECT DISTINCT {pk} AS k FROM {parent} WHERE {pk} IS NOT NULL) p
    WHERE NOT EXISTS (SELECT 1 FROM {child} c WHERE c.{ck} = p.k)) AS cnt_childless_parent,
  (SELECT max(n) FROM (SELECT c.{ck}, count(*) AS n FROM {child} c
                       WHERE c.{ck} IN (SELECT {pk} FROM {parent}) GROUP BY c.{ck})) AS max_children_per_parent,
  CAST(round(CAST((SELECT count(*) FROM {child} c WHERE c.{ck} IN (SELECT {pk} FROM {parent})) AS DECIMAL(20,0))
        / nullif((SELECT count(DISTINCT {pk}) FROM {parent} WHERE {pk} IS NOT NULL), 0), 1) AS DECIMAL(11,1))
    AS avg_children_per_parent
"""

RELATIONSHIP_STATS_SQL = " UNION ALL ".join(
    _RELATIONSHIP.format(rel=f"{child}.{ck} -> {parent}.{pk}", child=child, ck=ck, parent=parent, pk=pk)
    for child, ck, parent, pk in [
        ("etl_executions", "cidw_etlprocess_id", "etl_processes", "cidw_etlprocess_id"),
        ("etl_file_transfers", "cidw_etlload_id", "etl_executions", "cidw_etlload_id"),
        ("etl_control_files", "filename", "etl_file_transfers", "filename"),
    ]
)

_PIVOT_TYPES = ["video_view", "page_engagement", "post_engagement", "link_click", "like", "comment", "post",
                "post_reaction", "landing_page_view", "onsite_conversion.post_save"]
PIVOT_ACTIONS_SQL = "SELECT file_name, record_pos, " + ", ".join(
    f"list_filter({name}, lambda x: x.action_type = '{kind}')[-1].\"value\" AS {prefix}_{kind.replace('.', '_')}"
    for prefix, name in [("a", "actions"), ("u", "unique_actions")] for kind in _PIVOT_TYPES) + " FROM insight_records"

SELECT_REPORT_SQL = """
SELECT file_name, record_pos, account_id, ad_id, date_start, date_stop, age, gender, impressions, spend
FROM insight_records
WHERE account_id IN (SELECT account_id FROM ad_accounts WHERE account_status = 'ACTIVE')
  AND regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND regexp_full_match(date_stop, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(date_start AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  AND TRY_CAST(date_stop AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

RESTATED_INSIGHTS_SQL = """
WITH versions AS (
  SELECT account_id, ad_id, date_start, date_stop, age, gender,
         list({'at': landed_at, 'impressions': impressions, 'spend': spend}
              ORDER BY landed_at, file_name, record_pos) AS v
  FROM insight_records GROUP BY ALL
)
SELECT * EXCLUDE v, v[1].at AS first_landed_at, v[-1].at AS last_landed_at,
       v[1].impressions AS first_impressions, v[-1].impressions AS last_impressions,
       v[1].spend AS first_spend, v[-1].spend AS last_spend,
       CAST(floor(epoch(v[-1].at - v[1].at) / 86400) AS INT) AS lag_days
FROM versions
WHERE v[1].at <> v[-1].at
  AND (v[1].impressions IS DISTINCT FROM v[-1].impressions OR v[1].spend IS DISTINCT FROM v[-1].spend)
"""

_EVENTS_CTE = """
once AS (SELECT DISTINCT ON (event_id) *, lower(trim(event_type, ' ')) AS kind, CAST(event_ts AS DATE) AS event_day
         FROM ad_events)
"""

INSIGHTS_ROLLUP_FROM_EVENTS_SQL = f"""
WITH {_EVENTS_CTE},
counted AS (
  SELECT ad_id, event_day AS day, age, gender, min(account_id) AS account_id, min(campaign_id) AS campaign_id,
         min(adset_id) AS adset_id, count(*) FILTER (kind = 'impression') AS impressions,
         count(DISTINCT viewer_id) FILTER (kind = 'impression') AS reach,
         coalesce(sum(cost_micros) FILTER (kind = 'impression'), 0) AS micros,
         count(*) FILTER (kind = 'link_click') AS link_clicks,
         count(DISTINCT viewer_id) FILTER (kind = 'link_click') AS unique_link_clicks,
         count(*) FILTER (kind = 'video_view') AS video_views,
         {", ".join(f"count(*) FILTER (kind = 'video_view' AND watch_ms::BIGINT * 100 >= video_ms::BIGINT * {p}) AS video_p{p}"
                    for p in (25, 50, 75, 95, 100))}
  FROM once GROUP BY ALL
)
SELECT * EXCLUDE micros,
       CAST(CAST((micros + 5000) // 10000 AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS spend,
       CASE WHEN reach > 0 THEN
         CAST(CAST((impressions * 20000000 + reach) // (2 * reach) AS DECIMAL(18,0)) * 0.0000001 AS DECIMAL(18,7)) END AS frequency
FROM counted
"""

EVENT_ARRIVAL_LATENESS_SQL = f"""
WITH {_EVENTS_CTE},
delays AS (SELECT event_day, epoch_us(received_at) - epoch_us(event_ts) AS us FROM once)
SELECT event_day AS event_date, count(*) AS events, count(*) FILTER (us > 3600000000) AS late_1h,
       count(*) FILTER (us > 86400000000) AS late_1d, max(us) / 1000000.0::DOUBLE AS max_delay_seconds
FROM delays GROUP BY ALL
"""

SPEND_HIERARCHY_ROLLUP_SQL = f"""
WITH {_FACT_CTE},
quarter AS (SELECT * FROM day_fact WHERE report_start_dt BETWEEN '2024-01-01' AND '2024-03-31')
SELECT ['all', 'account', 'campaign', 'adset', 'ad'][5 - list_position([0, 1, 3, 7, 15],
         GROUPING(account_id, campaign_id, adset_id, ad_id)) + 1] AS level,
       account_id, campaign_id, adset_id, ad_id, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(spend) AS DECIMAL(28,2)) AS spend, count(DISTINCT ad_id) AS ads
FROM quarter GROUP BY ROLLUP (account_id, campaign_id, adset_id, ad_id)
"""

ACTION_TYPE_TOTALS_SQL = """
WITH newest AS (
  SELECT account_id, actions, date_start, date_stop,
         row_number() OVER (PARTITION BY account_id, ad_id, date_start, date_stop, age, gender
                            ORDER BY landed_at DESC, file_name DESC, record_pos DESC) AS rn
  FROM insight_records
),
numbered AS (SELECT row_number() OVER () AS id, account_id, actions FROM newest WHERE rn = 1 AND date_start = date_stop),
elements AS (SELECT id, account_id, unnest(actions) AS a, generate_subscripts(actions, 1) AS pos FROM numbered),
latest AS (SELECT id, account_id, a.action_type AS action_type, arg_max({'v': a."value"}, pos).v AS v FROM elements GROUP BY ALL)
SELECT account_id, action_type, count(*) AS records,
       CAST(coalesce(sum(TRY_CAST(v AS BIGINT)) FILTER (regexp_full_match(v, '[0-9]+')), 0) AS BIGINT) AS total,
       count(*) FILTER (NOT coalesce(regexp_full_match(v, '[0-9]+'), false)) AS bad_values
FROM latest GROUP BY ALL
"""

_CONSTRAINTS = [
    ("ad_id", "not_null", "ad_id IS NULL"),
    ("account_id", "not_null", "account_id IS NULL"),
    ("report_start_dt", "not_null", "report_start_dt IS NULL"),
    ("impressions", "not_null", "impressions IS NULL"),
    ("impressions", "non_negative", "impressions < 0"),
    ("spend", "non_negative", "spend < 0"),
    ("reach", "non_negative", "reach < 0"),
    ("reach", "not_above_impressions", "reach > impressions"),
    ("frequency", "matches_ratio", "reach > 0 AND NOT ((frequency - 0.00000005) * reach <= impressions "
     "AND impressions < (frequency + 0.00000005) * reach)"),
    ("report_end_dt", "not_before_start", "report_end_dt < report_start_dt"),
]
CHECK_QUALITY_SQL = f"WITH {_FACT_CTE}, counts AS (" + " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, '{rule}' AS constraint_name, count(*) FILTER ({broken}) AS cnt_rowsaffected FROM fact"
    for column, rule, broken in _CONSTRAINTS) + """
  UNION ALL SELECT 'natural_key', 'unique', 0  -- the load keeps one row per key
)
SELECT *, CASE WHEN cnt_rowsaffected = 0 THEN 'P' ELSE 'F' END AS status FROM counts
"""

_PROCESS_ATTRIBUTES = ["processcategory", "extractoverlap", "source", "filecount", "recsperfile", "workflow",
                       "etl_processor", "table_name"]
_REGISTRY_CTE = """
registry AS (
  SELECT cidw_etlprocess_id, processname, lastcompletiondttm, {attributes} FROM etl_processes
  UNION ALL
  SELECT (SELECT max(cidw_etlprocess_id) FROM etl_processes) + dense_rank() OVER (ORDER BY processname),
         processname, NULL, {attributes}
  FROM process_updates WHERE processname NOT IN (SELECT processname FROM etl_processes)
)
""".format(attributes=", ".join(_PROCESS_ATTRIBUTES))
INSERT_MISSING_PROCESSES_SQL = f"WITH {_REGISTRY_CTE} SELECT * FROM registry"
UPSERT_PROCESSES_SQL = f"WITH {_REGISTRY_CTE} SELECT r.cidw_etlprocess_id, r.processname, r.lastcompletiondttm, " + ", ".join(
    f"CASE WHEN u.processname IS NULL THEN r.{name} ELSE u.{name} END AS {name}" for name in _PROCESS_ATTRIBUTES) + """
FROM registry r LEFT JOIN process_updates u ON r.processname = u.processname
"""

REPLACE_PROCESS_PARAMS_SQL = """
SELECT * FROM etl_params WHERE processname NOT IN (SELECT processname FROM process_updates)
UNION ALL
SELECT (SELECT max(cidw_etlparam_id) FROM etl_params) + row_number() OVER (
         ORDER BY processname, context NULLS FIRST, param_name NULLS FIRST, param_value NULLS FIRST, cidw_etlparam_id),
       processname, param_name, context, param_value
FROM param_updates WHERE processname IN (SELECT processname FROM process_updates)
"""

NUMBER_PROCESS_ROWS_SQL = """
SELECT processcategory, row_number() OVER (PARTITION BY processcategory ORDER BY processname, context NULLS FIRST,
         param_name NULLS FIRST, cidw_etlparam_id) AS seq,
       cidw_etlparam_id, processname, param_name, context
FROM etl_params JOIN (SELECT DISTINCT processcategory, processname FROM etl_processes) USING (processname)
"""

PROCESS_MANIFEST_SQL = """
WITH owners AS (SELECT table_name, processname, min(processcategory) AS processcategory
                FROM etl_processes WHERE table_name IS NOT NULL GROUP BY ALL)
SELECT table_name, 1000 + row_number() OVER (PARTITION BY table_name
         ORDER BY processcategory, processname, cidw_etlprocess_id) AS seq,
       'process' AS kind, processname, processcategory, NULL AS param_name, NULL AS context, NULL AS param_value
FROM etl_processes WHERE table_name IS NOT NULL
UNION ALL
SELECT table_name, 7000 + row_number() OVER (PARTITION BY table_name ORDER BY processname, context NULLS FIRST,
         param_name NULLS FIRST, cidw_etlparam_id),
       'param', processname, processcategory, param_name, context, param_value
FROM etl_params JOIN owners USING (processname)
"""

PROCESS_NAME_PARTS_SQL = """
WITH parts AS (
  SELECT cidw_etlprocess_id, processname, length(processcategory) + instr(processname, processcategory) + 1 AS prefix,
         length(processname) AS total_len,
         CASE WHEN instr(processname, '_') > 0 THEN length(regexp_extract(processname, '^(.*)_', 1)) + 1
              ELSE length(processname) + 1 END AS postfix
  FROM etl_processes
)
SELECT *, postfix - prefix AS tablelen,
       CASE WHEN postfix > prefix THEN substring(processname, prefix, postfix - prefix) ELSE '' END AS segment
FROM parts
"""

REFRESH_PROCESS_WATERMARKS_SQL = """
WITH done AS (SELECT cidw_etlprocess_id, max(enddttm) AS last FROM etl_executions WHERE status = 'S' GROUP BY ALL)
SELECT p.* REPLACE (greatest(p.lastcompletiondttm, d.last) AS lastcompletiondttm)
FROM etl_processes p LEFT JOIN done d USING (cidw_etlprocess_id)
"""

LOAD_TRACKER_REPORT_SQL = """
SELECT cidw_etlload_id AS "load id", cidw_etlprocess_id AS "process id", cidw_load_dttm AS "utc time processed",
       source AS "data source", entity, cidw_extractfilename AS "filename in error",
       ifnull(noofprocessedrecs, 0) AS "records processed", ifnull(noofloadedrecs, 0) AS "records loaded",
       ifnull(nooferrorrecs, 0) AS "records in error", ifnull(noofuniquekeys, 0) AS "number of uniques",
       isbadfile AS "bad file?", ifnull(badfilereason, 'N/A') AS "bad file reason"
FROM load_tracker_log
"""

FEED_DELIVERY_GAPS_SQL = """
WITH deliveries AS (
  SELECT 'transfer' AS log, processname AS feed, CAST(cidw_load_dttm AS DATE) AS day
  FROM etl_file_transfers WHERE transfer_status = 'S'
  UNION
  SELECT 'tracker', source || '/' || entity, CAST(cidw_load_dttm AS DATE) FROM load_tracker_log
),
missing AS (  -- every day without a delivery, numbered so that neighbours share a group
  SELECT log, feed, day, day - CAST(row_number() OVER (PARTITION BY log, feed ORDER BY day) AS INT) AS stretch
  FROM (SELECT log, feed, CAST(unnest(generate_series(min(day), DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day
        FROM deliveries WHERE day < '2024-07-01' GROUP BY log, feed)
  ANTI JOIN deliveries USING (log, feed, day)
)
SELECT log, feed, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days,
       max(day) = '2024-06-30' AS is_open
FROM missing GROUP BY log, feed, stretch
"""

CAMPAIGN_AUDIENCE_OVERLAP_SQL = """
WITH seen AS (SELECT DISTINCT account_id, campaign_id, viewer_id FROM ad_events WHERE lower(trim(event_type, ' ')) = 'impression'),
sizes AS (SELECT account_id, campaign_id, count(*) AS n FROM seen GROUP BY ALL),
pairs AS (
  SELECT a.account_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_viewers
  FROM seen a JOIN seen b ON a.account_id = b.account_id AND a.viewer_id = b.viewer_id AND a.campaign_id < b.campaign_id
  GROUP BY ALL
)
SELECT p.*, a.n AS viewers_a, b.n AS viewers_b, shared_viewers::DOUBLE / least(a.n, b.n) AS overlap
FROM pairs p JOIN sizes a ON p.account_id = a.account_id AND campaign_a = a.campaign_id
JOIN sizes b ON p.account_id = b.account_id AND campaign_b = b.campaign_id
"""

AUDIT_CONTROL_TABLES_SQL = """
WITH found AS (
  SELECT 'etl_processes' AS table_name, 'processname' AS column_name, 'unique' AS constraint_name,
         (SELECT count(*) FROM etl_processes p WHERE (SELECT count(*) FROM etl_processes q WHERE q.processname = p.processname) > 1) AS n
  UNION ALL SELECT 'etl_params', 'processname', 'reference',
         (SELECT count(*) FROM etl_params WHERE processname IS NOT NULL AND processname NOT IN (
             SELECT processname FROM etl_processes WHERE processname IS NOT NULL))
  UNION ALL SELECT 'etl_params', 'param_name', 'not_null', (SELECT count(*) FROM etl_params WHERE param_name IS NULL)
  UNION ALL SELECT 'etl_executions', 'cidw_etlprocess_id', 'reference',
         (SELECT count(*) FROM etl_executions WHERE cidw_etlprocess_id IS NOT NULL AND cidw_etlprocess_id NOT IN (
             SELECT cidw_etlprocess_id FROM etl_processes WHERE cidw_etlprocess_id IS NOT NULL))
  UNION ALL SELECT 'etl_executions', 'startdttm', 'range',
         (SELECT count(*) FROM etl_executions WHERE startdttm < TIMESTAMP '2015-02-02 22:06:59')
  UNION ALL SELECT 'etl_executions', 'enddttm', 'not_null', (SELECT count(*) FROM etl_executions WHERE enddttm IS NULL)
  UNION ALL SELECT 'etl_file_transfers', 'source', 'pattern',
         (SELECT count(*) FROM etl_file_transfers WHERE NOT regexp_full_match(source, '.*/[0-9]{8}/[0-9]{2}/[^/]+'))
  UNION ALL SELECT 'etl_file_transfers', 'cidw_etlload_id', 'reference',
         (SELECT count(*) FROM etl_file_transfers WHERE cidw_etlload_id IS NOT NULL AND cidw_etlload_id NOT IN (
             SELECT cidw_etlload_id FROM etl_executions WHERE cidw_etlload_id IS NOT NULL))
  UNION ALL SELECT 'etl_file_transfers', 'rows_processed', 'range', (SELECT count(*) FROM etl_file_transfers WHERE rows_processed < 1)
  UNION ALL SELECT 'load_tracker_log', 'isbadfile', 'not_null', (SELECT count(*) FROM load_tracker_log WHERE isbadfile IS NULL)
)
SELECT table_name, column_name, constraint_name, n AS cnt_rowsaffected, CASE WHEN n = 0 THEN 'P' ELSE 'F' END AS status FROM found
"""

PROCESS_OUTAGES_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER w AS place FROM etl_executions WINDOW w AS (PARTITION BY cidw_etlprocess_id ORDER BY startdttm, cidw_etlload_id)
), failed AS (
  SELECT *, place - row_number() OVER (PARTITION BY cidw_etlprocess_id ORDER BY place) AS island FROM ordered WHERE status IS DISTINCT FROM 'S'
), outages AS (
  SELECT cidw_etlprocess_id, arg_min(cidw_etlload_id, place) AS first_failed_load, min(startdttm) AS outage_start, count(*) AS failures, max(place) AS last
  FROM failed GROUP BY cidw_etlprocess_id, island
)
SELECT o.cidw_etlprocess_id, p.processname, first_failed_load, outage_start, failures, n.cidw_etlload_id AS recovered_load,
       coalesce(n.enddttm, n.startdttm) AS recovered_at,
       date_diff('second', outage_start, coalesce(n.enddttm, n.startdttm)) AS outage_seconds, n.place IS NULL AS is_open
FROM outages o LEFT JOIN ordered n ON n.cidw_etlprocess_id = o.cidw_etlprocess_id AND n.place = o.last + 1
LEFT JOIN etl_processes p ON p.cidw_etlprocess_id = o.cidw_etlprocess_id
"""

# Every delivery event once, with its type in lower case and without spaces around it.
_EVENTS_CTE = """
once AS (SELECT *, lower(trim(event_type)) AS kind FROM ad_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
"""

RESPONSE_BY_EXPOSURE_SQL = "WITH " + _EVENTS_CTE + """, numbered AS (
  SELECT *, count(*) FILTER (kind = 'impression') OVER (
      PARTITION BY campaign_id, viewer_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS exposure
  FROM once WHERE kind IN ('impression', 'link_click')
), totals AS (
  SELECT campaign_id, CAST(exposure AS INTEGER) AS exposure, count(*) FILTER (kind = 'impression') AS viewers,
         count(*) FILTER (kind = 'link_click') AS link_clicks, coalesce(sum(cost_micros) FILTER (kind = 'impression'), 0) AS micros
  FROM numbered GROUP BY ALL
)
SELECT campaign_id, exposure, viewers, link_clicks, CASE WHEN viewers > 0 THEN link_clicks / viewers END AS click_rate,
       CAST(CAST((micros + 5000) // 10000 AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2)) AS spend
FROM totals
"""

CAMPAIGN_REACH_GROWTH_SQL = "WITH " + _EVENTS_CTE + """, seen AS (
  SELECT campaign_id, viewer_id, CAST(event_ts AS DATE) AS day, cost_micros FROM once WHERE kind = 'impression'
), days AS (
  SELECT campaign_id, day, count(DISTINCT viewer_id) AS viewers, coalesce(sum(cost_micros), 0) AS micros FROM seen GROUP BY ALL
), starts AS (
  SELECT campaign_id, day, count(*) AS new_viewers FROM (
      SELECT campaign_id, viewer_id, min(day) AS day FROM seen GROUP BY campaign_id, viewer_id) GROUP BY ALL
)
SELECT campaign_id, day, viewers, coalesce(new_viewers, 0) AS new_viewers,
       CAST(sum(coalesce(new_viewers, 0)) OVER (PARTITION BY campaign_id ORDER BY day) AS BIGINT) AS total_viewers,
       CAST(CAST((micros + 5000) // 10000 AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2)) AS spend
FROM days LEFT JOIN starts USING (campaign_id, day)
"""

INSIGHTS_EVENTS_RECONCILIATION_SQL = f"""
WITH {_FACT_CTE}, {_EVENTS_CTE}, reported AS (
  SELECT ad_id, CAST(report_start_dt AS DATE) AS day, CAST(sum(impressions) AS BIGINT) AS reported_impressions,
         CAST(sum(spend) AS DECIMAL(28, 2)) AS reported_spend, true AS was_reported
  FROM day_fact GROUP BY ALL
), delivered AS (
  SELECT ad_id, CAST(event_ts AS DATE) AS day, count(*) AS event_impressions,
         CAST(CAST(sum(cost_micros) AS DECIMAL(28, 0)) * 0.000001 AS DECIMAL(28, 6)) AS event_spend, true AS was_delivered
  FROM once WHERE kind = 'impression' GROUP BY ALL
)
SELECT coalesce(r.ad_id, d.ad_id) AS ad_id, coalesce(r.day, d.day) AS day, reported_impressions, event_impressions, reported_spend,
       event_spend, CASE WHEN was_reported IS NULL OR was_delivered IS NULL
           OR abs(reported_impressions - event_impressions) * 50 > greatest(reported_impressions, event_impressions) THEN 1 ELSE 0 END AS flag
FROM reported r FULL JOIN delivered d ON r.ad_id = d.ad_id AND r.day = d.day
"""
RECONCILE_STORED_DAYS_SQL = INSIGHTS_EVENTS_RECONCILIATION_SQL

# json_tree visits every value; those without members are the single ones.
REPORT_VALUES_SQL = """
WITH pages AS (
  SELECT page_file, any_value(body)::JSON AS body FROM report_pages WHERE json_valid(body) GROUP BY page_file
), records AS (
  SELECT page_file, unnest(json_extract(body, '$.data[*]')) AS record, generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS record_index
  FROM pages WHERE json_type(body, '$.data') = 'ARRAY'
)
SELECT page_file, CAST(record_index AS INTEGER) AS record_index, fullkey AS path,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
                 WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       CASE WHEN type IN ('OBJECT', 'ARRAY') THEN CAST(value AS VARCHAR) ELSE atom ->> '$' END AS value
FROM records, json_tree(record) WHERE type NOT IN ('OBJECT', 'ARRAY') OR CAST(value AS VARCHAR) IN ('{}', '[]')
"""
