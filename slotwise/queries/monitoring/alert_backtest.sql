-- needs: completed_labeled severity_history
SELECT campaign_id, label, delivery_pct, count(as_of) AS monitored_days,
       count(*) FILTER (pi < 0.8) AS alert_days, count(*) FILTER (pi < 0.5) AS critical_days,
       min(as_of) FILTER (pi < 0.8) AS first_alert_date,
       (end_date - first_alert_date)::INTEGER AS lead_days,
       CASE WHEN monitored_days = 0 THEN 'unmonitored'
            WHEN label = 1 AND alert_days > 0 THEN 'caught'
            WHEN label = 1 THEN 'overlooked'
            WHEN alert_days > 0 THEN 'false_alarm' ELSE 'quiet' END AS outcome
FROM completed_labeled LEFT JOIN severity_history USING (campaign_id)
GROUP BY campaign_id, label, delivery_pct, end_date
