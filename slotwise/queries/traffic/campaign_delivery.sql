-- needs: logged_delivery
SELECT * EXCLUDE (last_dt) REPLACE (lower(campaign_revenue_type) AS campaign_revenue_type)
FROM logged_delivery
