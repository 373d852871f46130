-- needs: carrier_fleet_metrics fleet_daily
SELECT * EXCLUDE (icao_airline) FROM carrier_fleet_metrics WHERE icao_airline = 'AAA'
UNION ALL
SELECT NULL, NULL, 0, 0, 1, 'STABLE', 0, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM fleet_daily)
