SELECT CAST(count(d) AS BIGINT) AS count,
       CAST(sum(d) AS DOUBLE) / CAST(count(d) AS DOUBLE) AS mean,
       CASE WHEN count(d) >= 2 THEN sqrt(CAST(CAST(count(d) AS HUGEINT) * sum(d * d) - sum(d) * sum(d) AS DOUBLE)
                                       / CAST(count(d) * (count(d) - 1) AS DOUBLE)) END AS std,
       CAST(min(d) AS DOUBLE) AS min,
       quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.75) AS p75,
       CAST(max(d) AS DOUBLE) AS max
FROM (SELECT CAST(date_diff('day', posted_on, updated_on) AS BIGINT) AS d FROM e_plus
  WHERE posted_on IS NOT NULL AND updated_on IS NOT NULL)
