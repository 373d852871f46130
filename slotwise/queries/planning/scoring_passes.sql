-- Both priority queues: pass 1 without pacing feedback and pass 2 with it.
-- needs: distinct_campaigns campaign_supply campaign_pacing
WITH parts AS (
    SELECT pass, campaign_id, active.campaign_name, active.revenue_type, goal_type,
           planned_daily_impressions,
           CASE pass WHEN 2 THEN greatest(1 - coalesce(pacing_ratio, 1), 0) * 20 ELSE 0 END AS gap,
           1 / sqrt(campaign_duration_days) / max(1 / sqrt(campaign_duration_days)) OVER () * 20
               AS urgency,
           CASE WHEN planned_daily_impressions > 0
                THEN least(available_daily / planned_daily_impressions * 10, 20) ELSE 20 END AS fit,
           CASE active.revenue_type WHEN 'paid' THEN 3 WHEN 'partner' THEN 2 ELSE 1 END / 3 * 20
               AS revenue,
           CASE goal_type WHEN 'consideration' THEN 1.2::DOUBLE ELSE 1 END / 1.2::DOUBLE * 20
               AS goal
    FROM (SELECT *, unnest([1, 2]) AS pass FROM distinct_campaigns WHERE is_active) AS active
    JOIN campaign_supply USING (campaign_id)
    LEFT JOIN campaign_pacing USING (campaign_id)
)
SELECT * EXCLUDE (gap, urgency, fit, revenue, goal),
       round_even(gap * 100, 0) / 100 AS pacing_gap,
       round_even(urgency * 100, 0) / 100 AS time_urgency,
       round_even(fit * 100, 0) / 100 AS zone_fit,
       round_even(revenue * 100, 0) / 100 AS contract_weight,
       round_even(goal * 100, 0) / 100 AS goal_modifier,
       round_even((gap + urgency + fit + revenue + goal) * 100, 0) / 100 AS priority_score,
       row_number() OVER (PARTITION BY pass ORDER BY priority_score DESC, campaign_id)
           AS queue_position
FROM parts
