WITH hours AS (
    SELECT date_trunc('hour', ingested_at) AS hour_start, count(*) AS row_count, count(*) - count(lag) AS untimed_rows,
           count(*) FILTER (lag < 0) AS early_rows, count(*) FILTER (lag > 3600000000) AS late_rows,
           list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
    FROM (SELECT *, epoch_us(ingested_at) - epoch_us(event_time) AS lag FROM streaming_orders)
    GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS p50_lag_us, lags[(95 * len(lags) + 99) // 100] AS p95_lag_us,
       lags[-1] AS max_lag_us
FROM hours
