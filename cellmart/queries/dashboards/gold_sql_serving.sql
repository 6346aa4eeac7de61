-- uses: gold_network_kpis, gold_incremental_refresh, gold_churn_analysis
WITH contents AS (
    SELECT ['cold', 'hot'] AS phases, 'gold_network_kpis' AS table_name, count(*) AS row_count,
        sum(total_sessions) AS total, 25 AS stats_columns
    FROM gold_network_kpis
    UNION ALL
    SELECT ['refreshed', 'released'], 'gold_network_kpis', count(*), sum(total_sessions), 25 FROM gold_incremental_refresh
    UNION ALL
    SELECT ['cold', 'hot', 'refreshed', 'released'], 'gold_churn_analysis', count(*), sum(total_customers), 15
    FROM gold_churn_analysis
)
SELECT phase, table_name, row_count, coalesce(total, 0) AS total, phase IN ('hot', 'refreshed') AS in_memory,
    row_count AS stats_row_count, stats_columns
FROM (SELECT *, unnest(phases) AS phase FROM contents)
