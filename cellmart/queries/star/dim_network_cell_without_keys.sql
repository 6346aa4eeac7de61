-- uses: sessions_by_generation, silver_signal_metrics
WITH used AS (
    SELECT location, generation AS network_type, carrier, band FROM sessions_by_generation
    UNION SELECT locality, network_type_clean, NULL, NULL FROM silver_signal_metrics
), masts AS (
    SELECT DISTINCT ON (location, network_type, carrier, band) * FROM cell_sites ORDER BY cell_id
), places AS (
    SELECT DISTINCT ON (location) * FROM cell_sites ORDER BY cell_id
)
SELECT u.location, p.city, p.region, coalesce(p.country, 'USA') AS country, m.latitude, m.longitude,
    u.network_type, u.carrier, u.band, m.cell_id
FROM used u
LEFT JOIN places p ON p.location = u.location
LEFT JOIN masts m ON m.location = u.location AND m.network_type IS NOT DISTINCT FROM u.network_type
    AND m.carrier IS NOT DISTINCT FROM u.carrier AND m.band IS NOT DISTINCT FROM u.band
