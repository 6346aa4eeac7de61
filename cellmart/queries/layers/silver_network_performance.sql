-- uses: cleaned_deliveries
SELECT * EXCLUDE (nps_score, delivery) FROM cleaned_deliveries WHERE delivery = 1
