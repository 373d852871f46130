-- needs: rescored_priorities campaign_alerts
SELECT * FROM (
    SELECT 'priority' AS section, queue_position::INTEGER AS place, campaign_id, campaign_name,
           priority_score AS score, NULL::VARCHAR AS severity
    FROM rescored_priorities
    UNION ALL
    SELECT 'alert', (row_number() OVER (ORDER BY pi, campaign_id))::INTEGER, campaign_id,
           campaign_name, pi, severity
    FROM campaign_alerts
)
WHERE place <= 5
