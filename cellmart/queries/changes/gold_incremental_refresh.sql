-- uses: hourly_kpis_by_state
SELECT * EXCLUDE (state) FROM hourly_kpis_by_state WHERE state = 'merged'
