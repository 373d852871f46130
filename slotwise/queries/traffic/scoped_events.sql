-- needs: described_events
SELECT * FROM described_events
WHERE dt BETWEEN '20250101' AND '20250501' AND advertiser_is_test = 0 AND icao_airline = 'AAA'
