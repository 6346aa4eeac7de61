-- uses: stream_dedup_events
SELECT to_timestamp(half_hour * 1800) AS window_start, to_timestamp((half_hour + 2) * 1800) AS window_end, location,
    count(*) AS sessions, count(*) FILTER (dropped_connection) AS dropped_connections,
    100 * dropped_connections / sessions AS drop_rate_pct
FROM (SELECT *, floor(epoch(event_timestamp) / 1800) - unnest([0, 1]) AS half_hour FROM stream_dedup_events)
WHERE location IS NOT NULL AND received_at <= event_timestamp + INTERVAL 1 HOUR
GROUP BY half_hour, location
HAVING sessions >= 5 AND drop_rate_pct > 5
