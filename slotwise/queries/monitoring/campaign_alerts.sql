-- needs: campaign_severity
SELECT campaign_id, campaign_name, severity,
       round_even(graded.pi * 10000, 0) / 10000 AS pi,
       round_even(graded.pacing_ratio * 10000, 0) / 10000 AS pacing_ratio,
       printf('Pacing at %.2f, zones at %.2f', round_even(graded.pacing_ratio * 100, 0) / 100,
              round_even(avg_zone_zpr * 100, 0) / 100) AS root_cause
FROM campaign_severity AS graded
WHERE severity IN ('CRITICAL', 'WARNING')
