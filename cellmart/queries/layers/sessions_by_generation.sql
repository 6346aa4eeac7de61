-- uses: silver_network_performance
SELECT *,
    CASE WHEN lower(network_type) IN ('5g', '5g nsa', '5g sa') THEN '5G'
         WHEN lower(network_type) IN ('4g', 'lte') THEN '4G/LTE'
         WHEN lower(network_type) = '3g' THEN '3G' ELSE network_type END AS generation
FROM silver_network_performance
