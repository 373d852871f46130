-- The carrier's events with a believable date.
-- needs: scoped_events
SELECT * FROM scoped_events WHERE year(event_date) IN (2025, 2026)
