-- needs: campaign_placements zone_rates
WITH listed AS (SELECT DISTINCT campaign_id, goal_type, end_date FROM campaign_placements),
in_scope AS (SELECT * FROM listed WHERE lower(goal_type) IS DISTINCT FROM 'conversion'),
recent AS (SELECT * FROM in_scope WHERE end_date >= DATE '2024-01-01'),
finite AS (SELECT * FROM recent WHERE end_date <= DATE '2027-01-01'),
histories AS (
    SELECT count(DISTINCT event_date) AS days
    FROM zone_rates WHERE zone_name IS NOT NULL GROUP BY zone_name
), steps(step, rule, count_before, count_after) AS (
    SELECT 1, 'conversion_goal', (SELECT count(*) FROM listed), (SELECT count(*) FROM in_scope)
    UNION ALL
    SELECT 2, 'ended_too_early', (SELECT count(*) FROM in_scope), (SELECT count(*) FROM recent)
    UNION ALL
    SELECT 3, 'ends_too_late', (SELECT count(*) FROM recent), (SELECT count(*) FROM finite)
    UNION ALL
    SELECT 4, 'short_zone_history', count(*), count(*) FILTER (days >= 30) FROM histories
)
SELECT *, count_before - count_after AS dropped FROM steps
