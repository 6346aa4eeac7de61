SELECT *, 'live_network_events' AS _source FROM network_events
