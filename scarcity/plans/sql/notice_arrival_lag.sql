, arrival AS (
    SELECT coalesce(
               CASE WHEN regexp_full_match(update_date, '[0-9]{8}')
                    THEN CAST(try_strptime(update_date, '%Y%m%d') AS DATE) END,
               CASE WHEN regexp_full_match(update_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN CAST(try_strptime(update_date, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(update_date, '%m/%d/%Y') AS DATE) END) AS updated_on,
           CAST(timezone('UTC', received_at) AS DATE) AS received_on
    FROM (SELECT nullif(update_date, '') AS update_date, received_at FROM shortage_notices)
),
lags AS (
    SELECT strftime(updated_on, '%Y-%m') AS update_month, date_diff('day', updated_on, received_on) AS lag
    FROM arrival
)
SELECT update_month,
       CAST(count(*) AS BIGINT) AS notices,
       CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS late_notices,
       CASE WHEN count(lag) > 0
            THEN CAST(((count(*) FILTER (WHERE lag > 30)) * 200 * 100 + count(lag)) // (2 * count(lag)) AS DOUBLE) / 100.0::DOUBLE
       END AS late_share_pct,
       CAST(max(lag) AS BIGINT) AS max_lag_days
FROM lags
GROUP BY update_month
