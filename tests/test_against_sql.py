"""Compare each query that has a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

import pytest

from tallymill.plans.freight import duckdb_sql as freight_sql
from tallymill.plans.freight import queries as freight
from tallymill.plans.orders import duckdb_sql as orders_sql
from tallymill.plans.orders import queries as orders
from tallymill.plans.sessions import duckdb_sql as sessions_sql
from tallymill.plans.sessions import queries as sessions
from tallymill.plans.survey import duckdb_sql as survey_sql
from tallymill.plans.survey import queries as survey
from tallymill.plans.weather import duckdb_sql as weather_sql
from tallymill.plans.weather import queries as weather
from tallymill.streaming import duckdb_sql as streams_sql
from tallymill.streaming import queries as streams
from tests.support import assert_matches_sql

UNORDERED_QUERIES = {
    weather.weather_csv_load: weather_sql.PARSED_READINGS,
    weather.weather_csv_pick_fields: weather_sql.SELECTED_FIELDS,
    weather.station_readings: weather_sql.CSV_TMIN_READINGS,
    weather.station_min_temperature: weather_sql.CSV_STATION_MINIMUMS,
    weather.station_min_temperature_sql: weather_sql.CSV_STATION_MINIMUMS,
    weather.station_min_report: weather_sql.ARCHIVE_MINIMUMS_REPORT,
    weather.weather_archive_upsert: weather_sql.MERGED_ARCHIVE,
    weather.station_data_quality: weather_sql.DATA_QUALITY,
    weather.station_monthly_summary: weather_sql.MONTHLY_SUMMARY,
    weather.station_monthly_precipitation: weather_sql.MONTHLY_PRECIPITATION,
    weather.station_daily_range: weather_sql.DAILY_RANGE,
    weather.coldest_stations_per_month: weather_sql.COLDEST_STATIONS,
    weather.station_reporting_gaps: weather_sql.REPORTING_GAPS,
    weather.station_frost_spells: weather_sql.FROST_SPELLS,
    weather.station_temperature_spikes: weather_sql.TEMPERATURE_SPIKES,
    orders.customer_total_spend: orders_sql.CSV_SPEND_TOTALS,
    orders.customer_spend_stats: orders_sql.CSV_SPEND_STATS,
    orders.customer_spend_stats_sql: orders_sql.ARCHIVED_SPEND_STATS,
    orders.orders_csv_validate: orders_sql.LINE_VERDICTS,
    orders.customer_spend_refresh: orders_sql.REFRESHED_SPEND_STATS,
    orders.customer_spend_ranking: orders_sql.SPEND_RANKING,
    orders.customer_id_variants: orders_sql.ID_VARIANTS,
    orders.item_spend_stats: orders_sql.ITEM_STATS,
    orders.items_bought_together: orders_sql.BOUGHT_TOGETHER,
    freight.parse_transfer_costs: freight_sql.EXTRACTED_FIELDS,
    freight.transfer_output_read_back: freight_sql.OUTPUTS_READ_BACK,
    freight.transfer_quotes_validate: freight_sql.LINE_STATUSES,
    freight.lane_cost_stats: freight_sql.LANE_STATS,
    freight.freight_quote_outliers: freight_sql.OUTLIER_QUOTES,
    freight.cheapest_vendor_per_lane: freight_sql.CHEAPEST_VENDORS,
    freight.lane_weekly_cost_change: freight_sql.WEEKLY_CHANGE,
    freight.vendor_price_index: freight_sql.PRICE_INDEX,
    freight.freight_round_trips: freight_sql.CHEAPEST_RETURN_QUOTES,
    freight.lane_rate_history: freight_sql.PRICE_PERIODS,
    freight.lane_rate_undercuts: freight_sql.UNDERCUT_PERIODS,
    survey.survey_csv_load: survey_sql.CSV_RESPONSES,
    survey.language_mentions: survey_sql.MENTIONS,
    survey.language_used_vs_wanted: survey_sql.USED_VS_WANTED,
    survey.survey_wave_comparison: survey_sql.WAVE_COMPARISON,
    survey.language_pairs: survey_sql.USED_TOGETHER,
    survey.language_switch_flows: survey_sql.SWITCH_FLOWS,
    survey.top_languages_by_country: survey_sql.TOP_BY_COUNTRY,
    survey.language_use_by_role: survey_sql.USAGE_BY_ROLE,
    survey.frequent_language_stacks: survey_sql.FREQUENT_STACKS,
    sessions.session_join_inner: sessions_sql.INNER_JOIN,
    sessions.session_join_left: sessions_sql.LEFT_JOIN,
    sessions.session_join_right: sessions_sql.RIGHT_JOIN,
    sessions.session_join_full: sessions_sql.FULL_JOIN,
    sessions.session_join_semi: sessions_sql.SEMI_JOIN,
    sessions.session_join_anti: sessions_sql.ANTI_JOIN,
    sessions.session_key_audit: sessions_sql.KEY_AUDIT,
    sessions.session_log_export: sessions_sql.NUMBERED_LOG,
    sessions.database_session_log: sessions_sql.LOG_WITH_MONTHS,
    sessions.peak_concurrent_sessions: sessions_sql.DAILY_PEAKS,
    sessions.parallel_user_sessions: sessions_sql.CONCURRENT_SESSIONS,
    sessions.id_range: sessions_sql.ID_RANGE,
    sessions.daily_active_users: sessions_sql.DAILY_USERS,
    sessions.monthly_retention_cohorts: sessions_sql.RETENTION,
    sessions.monthly_user_growth: sessions_sql.GROWTH,
    sessions.monthly_channel_users: sessions_sql.MONTH_AND_CHANNEL_TOTALS,
    sessions.channel_attribution: sessions_sql.ATTRIBUTION,
    sessions.channel_transitions: sessions_sql.TRANSITIONS,
    sessions.channel_funnel: sessions_sql.FURTHEST_FUNNEL_STAGES,
    sessions.ad_follow_up_sessions: sessions_sql.AD_FOLLOW_UPS,
    sessions.channel_audience_overlap: sessions_sql.AUDIENCE_OVERLAP,
    sessions.session_duration_stats: sessions_sql.DURATION_STATS,
    sessions.linked_user_accounts: sessions_sql.LINKED_ACCOUNTS,
    sessions.monthly_active_households: sessions_sql.MONTHLY_HOUSEHOLDS,
    streams.stream_station_min_temperature: streams_sql.STATION_MINIMUMS,
    streams.stream_customer_spend_stats: streams_sql.CUSTOMER_SPEND,
    streams.stream_parse_transfer_costs: freight_sql.EXTRACTED_FIELDS,
    streams.stream_latest_lane_quote: streams_sql.RATE_CARD,
    streams.stream_top_languages: streams_sql.LANGUAGE_RANKINGS,
    streams.stream_monthly_active_users: streams_sql.MONTHLY_USERS,
    streams.stream_channel_hourly_sessions: streams_sql.HOURLY_SESSIONS,
    streams.stream_user_visits: streams_sql.USER_VISITS,
}


@pytest.mark.parametrize("query", UNORDERED_QUERIES)
def test_query_matches_duckdb(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), UNORDERED_QUERIES[query], data_dir)
