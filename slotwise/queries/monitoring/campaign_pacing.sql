-- needs: distinct_campaigns campaign_daily
SELECT campaign_id, campaign_name, revenue_type, planned_impression AS planned,
       coalesce(served, 0)::BIGINT AS delivered,
       (DATE '2025-05-01' - start_date)::INTEGER AS days_elapsed,
       planned * (days_elapsed / campaign_duration_days) AS expected,
       delivered / planned * 100 AS delivery_pct,
       coalesce(delivered / nullif(expected, 0), 1) AS pacing_ratio,
       CASE WHEN pacing_ratio > 1.1 THEN 'Over-Pacing' WHEN pacing_ratio < 0.9 THEN 'Under-Pacing'
            ELSE 'On-Track' END AS status
FROM distinct_campaigns
LEFT JOIN (
    SELECT campaign_id, sum(served_impressions) AS served FROM campaign_daily GROUP BY ALL
) USING (campaign_id)
WHERE is_monitored
