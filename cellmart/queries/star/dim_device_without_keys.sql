-- uses: silver_network_performance
SELECT *
FROM (SELECT DISTINCT device_model FROM silver_network_performance WHERE device_model IS NOT NULL)
LEFT JOIN device_catalog USING (device_model)
