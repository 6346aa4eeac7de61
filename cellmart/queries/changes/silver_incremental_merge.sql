-- uses: cleaned_deliveries
SELECT * EXCLUDE (nps_score, delivery)
FROM cleaned_deliveries
QUALIFY delivery = max(delivery) OVER (PARTITION BY event_timestamp, location, device_model)
