-- needs: distinct_campaigns fleet_daily campaign_daily
SELECT run.campaign_id, fleet.event_date,
       coalesce(sum(served_impressions), 0)::BIGINT AS served_to_date,
       greatest(end_date - fleet.event_date, 1)::INTEGER AS remaining_days,
       greatest((planned_impression - served_to_date) / remaining_days, 0) AS daily_demand
FROM distinct_campaigns AS run
JOIN fleet_daily AS fleet ON fleet.event_date BETWEEN start_date AND end_date
LEFT JOIN campaign_daily AS served
    ON served.campaign_id = run.campaign_id AND served.event_date <= fleet.event_date
GROUP BY run.campaign_id, fleet.event_date, end_date, planned_impression
