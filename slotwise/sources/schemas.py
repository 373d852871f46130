"""Schemas for the raw tables and the intermediate tables shared between jobs."""

RAW_SCHEMAS = {
    "ad_events": """
        dt string, event_timestamp string, event_type string, watch_event_type string,
        advertiser_is_test int, icao_airline string, tail_number string, campaign_id bigint,
        zone_id bigint, campaign_name string, zone_name string, campaign_revenue_type string,
        campaign_goal_type string, campaign_type string""",
    "campaigns": """
        id bigint, advertiser_id bigint, name string, created timestamp_ntz, start_date date,
        end_date date, airline_id bigint, revenue_type string, goal_type string,
        creative_type string, type string, workflow_status string""",
    "advertisers": "id bigint, name string, is_test int, dt string",
    "campaign_settings": """
        campaign_id bigint, planned_impression double, flight_impression_capping double""",
    "zones": """
        id bigint, name string, path string, type string, created timestamp_ntz, status string""",
    "adgroups": "id bigint, campaign_id bigint",
    "adgroup_include_zones": "adgroup_id bigint, zone_id bigint",
    "video_groups": "id bigint",
    "video_group_contents": "adgroup_id bigint, video_group_id bigint",
    "video_group_include_zones": "video_group_id bigint, zone_id bigint",
}

CURATED_SCHEMAS = {
    "campaigns_cleaned": """
        campaign_id bigint, campaign_creation timestamp_ntz, campaign_name string,
        start_date date, end_date date, airline_id bigint, revenue_type string, goal_type string,
        creative_type string, campaign_type string, planned_impression double,
        flight_impression_capping double, zone_id bigint, zone_name string, zone_path string,
        zone_type string, zone_created_date date, zone_status string, advertiser_id bigint,
        advertiser_name string, zone_category string, campaign_duration_days int,
        planned_daily_impressions double, zones_per_campaign bigint""",
    "zone_daily": """
        zone_id bigint, zone_name string, icao_airline string, event_date date,
        active_campaigns_in_zone bigint, total_impression_cnt bigint""",
    "campaign_delivery": """
        campaign_id bigint, campaign_name string, campaign_revenue_type string,
        campaign_goal_type string, campaign_type string, zone_id bigint, zone_name string,
        icao_airline string, event_date date, served_impressions bigint,
        clickable_impressions bigint, clicks bigint, video_impressions bigint, skip_cnt bigint,
        complete_cnt bigint""",
    "fleet_daily": """
        icao_airline string, event_date date, total_impression_cnt bigint,
        non_video_impression_cnt bigint, clickable_impression_cnt bigint, total_click_cnt bigint,
        video_impression_cnt bigint, total_skip_cnt bigint, total_complete_cnt bigint,
        active_tails bigint""",
    "fleet_metrics": """
        daily_avg_impressions double, daily_std_impressions double, ctr double,
        video_completion_rate double, trend_ratio double, trend string, total_impressions bigint,
        total_clicks bigint, total_days bigint""",
    "completed_labeled": """
        campaign_id bigint, campaign_name string, zones_per_campaign bigint,
        total_served_impressions bigint, planned_impression double, end_date date,
        revenue_type string, goal_type string, label int, delivery_pct double""",
}

# Deduplicated form of the cleaned catalog, stored with the curated tables for downstream jobs.
BOOKING_SCHEMAS = {
    "campaign_plans": """
        campaign_id bigint, campaign_name string, start_date date, end_date date,
        revenue_type string, goal_type string, zones_per_campaign bigint,
        planned_impression double, flight_impression_capping double""",
    "booked_zones": "campaign_id bigint, zone_name string",
}

HOLDOUT_SCHEMA = """
    zone_name string, event_date date, total_impression_cnt bigint,
    forecasted_imp_per_flight double, actual_imp_per_flight double"""


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema from this module, in order."""
    return [field.split()[0] for field in schema.split(",")]
