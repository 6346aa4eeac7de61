SELECT event_timestamp, location, network_type, download_mbps, latency_ms, dropped_connection FROM network_events
