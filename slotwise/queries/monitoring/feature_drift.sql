-- needs: capacity_features capacity_time_split zone_serving_features
-- needs: completion_features live_completion_features
WITH capacity_rows AS (
    SELECT 'train' AS side, * FROM capacity_features JOIN capacity_time_split
        USING (zone_name, event_date) WHERE split = 'train'
    UNION ALL BY NAME SELECT 'serving' AS side, * FROM zone_serving_features
    UNION ALL BY NAME SELECT 'neither' AS side
), completion_rows AS (
    SELECT 'train' AS side, * FROM completion_features
    UNION ALL BY NAME SELECT 'serving' AS side, * FROM live_completion_features
    UNION ALL BY NAME SELECT 'neither' AS side
), inputs AS (
    SELECT 'capacity' AS model, feature, side, value::DOUBLE AS value
    FROM capacity_rows UNPIVOT INCLUDE NULLS (value FOR feature IN (
        active_campaigns_in_zone, days_since_last, lag_1d, lag_7d, rolling_mean_7d,
        rolling_mean_30d, rolling_std_7d, total_planned_daily_demand, paid_ratio, day_of_week,
        is_weekend, month))
    UNION ALL
    SELECT 'completion', feature, side, value
    FROM completion_rows UNPIVOT INCLUDE NULLS (value FOR feature IN (
        pacing_ratio, fraction_elapsed, zones_per_campaign, planned_daily_impressions,
        impressions_per_flight, needed_vs_runway, avg_zone_zpr, goal_type, revenue_type))
), levels AS (
    SELECT *, round_even(value * 1e6, 0) / 1e6 AS level,
           CASE WHEN side = 'train' THEN level END AS train,
           CASE WHEN side = 'serving' THEN level END AS serving
    FROM inputs
), compared AS (
    SELECT *, abs(count(train) OVER below / nullif(count(train) OVER whole, 0)
                  - count(serving) OVER below / nullif(count(serving) OVER whole, 0)) AS gap,
           serving NOT BETWEEN min(train) OVER whole AND max(train) OVER whole AS is_outside
    FROM levels
    WINDOW whole AS (PARTITION BY model, feature),
           below AS (PARTITION BY model, feature ORDER BY level)
)
SELECT model, feature, count(train) AS train_rows, count(serving) AS serving_rows,
       avg(value) FILTER (side = 'train') AS train_mean,
       avg(value) FILTER (side = 'serving') AS serving_mean,
       max(gap) AS distance, avg(is_outside::INTEGER) AS outside_share
FROM compared
GROUP BY model, feature
