-- needs: carrier_daily
SELECT * FROM carrier_daily WHERE icao_airline = 'AAA'
