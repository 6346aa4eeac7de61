-- uses: cleaned_deliveries
SELECT event_timestamp, location, device_model, event_date, network_type, carrier, download_mbps, latency_ms, nps_score
FROM cleaned_deliveries
QUALIFY delivery = min(delivery) OVER (PARTITION BY event_timestamp, location, device_model)
