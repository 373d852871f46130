-- needs: campaign_delivery fleet_metrics
WITH totals AS (
    SELECT campaign_id, sum(COLUMNS('_impressions$|^clicks$|_cnt$'))::BIGINT
    FROM campaign_delivery WHERE campaign_id IS NOT NULL GROUP BY campaign_id
), rates AS (
    SELECT *, coalesce(clicks / nullif(clickable_impressions, 0), 0) AS ctr,
           coalesce(complete_cnt / nullif(complete_cnt + skip_cnt, 0), 0) AS video_completion_rate
    FROM totals
)
SELECT *, ctr / (SELECT nullif(ctr, 0) FROM fleet_metrics) AS ctr_index,
       video_completion_rate / (SELECT nullif(video_completion_rate, 0) FROM fleet_metrics)
           AS completion_index
FROM rates
