-- needs: completed_labeled distinct_campaigns campaign_daily
WITH cuts AS (
    SELECT campaign_id, tenth / 10 AS snapshot_frac,
           floor(campaign_duration_days * snapshot_frac)::INTEGER AS days_elapsed,
           start_date + days_elapsed AS snapshot_date,
           greatest(campaign_duration_days - days_elapsed, 1) AS remaining_days,
           delivery_pct / 100 AS target_raw
    FROM (SELECT campaign_id, delivery_pct, unnest(range(1, 10)) AS tenth FROM completed_labeled)
    JOIN distinct_campaigns USING (campaign_id)
    WHERE campaign_id IN (SELECT campaign_id FROM campaign_daily)
)
SELECT * EXCLUDE (target_raw),
       (SELECT coalesce(sum(served_impressions), 0)::BIGINT FROM campaign_daily AS served
        WHERE served.campaign_id = cuts.campaign_id AND event_date <= snapshot_date) AS delivered,
       target_raw, ln(1 + least(target_raw, 3)) AS target
FROM cuts
WHERE days_elapsed >= 1
