WITH signal_readings_counts AS (
    UNPIVOT (
        SELECT [count(*), count(*) - count(COLUMNS(*)), coalesce(sum(COLUMNS(*)::INT), 0)::BIGINT] AS "\0"
        FROM (SELECT typeof(COLUMNS(*)) || COLUMNS(*) IN ('DOUBLEnan', 'DOUBLE-nan') AS "\0" FROM signal_readings)
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts
), network_sessions_counts AS (
    UNPIVOT (
        SELECT [count(*), count(*) - count(COLUMNS(*)), coalesce(sum(COLUMNS(*)::INT), 0)::BIGINT] AS "\0"
        FROM (SELECT typeof(COLUMNS(*)) || COLUMNS(*) IN ('DOUBLEnan', 'DOUBLE-nan') AS "\0" FROM network_sessions)
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts
), subscribers_counts AS (
    UNPIVOT (
        SELECT [count(*), count(*) - count(COLUMNS(*)), coalesce(sum(COLUMNS(*)::INT), 0)::BIGINT] AS "\0"
        FROM (SELECT typeof(COLUMNS(*)) || COLUMNS(*) IN ('DOUBLEnan', 'DOUBLE-nan') AS "\0" FROM subscribers)
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts
)
SELECT table_name, column_name, counts[1] AS row_count, counts[2] AS null_count, counts[3] AS nan_count,
    100 * (null_count + nan_count) / nullif(row_count, 0) AS missing_pct
FROM (SELECT 'signal_readings' AS table_name, * FROM signal_readings_counts
      UNION ALL SELECT 'network_sessions', * FROM network_sessions_counts
      UNION ALL SELECT 'subscribers', * FROM subscribers_counts)
