-- Battery statuses in five-minute windows that start at every minute.
SELECT make_timestamp((status_timestamp // 60 - back) * 60000000) AS window_start, battery_status,
    count(*) AS documents,
    100 * count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY window_start) AS share_pct
FROM (SELECT *, unnest(range(5)) AS back FROM index_documents)
WHERE battery_status IS NOT NULL AND status_timestamp BETWEEN 1 AND 4102444799
GROUP BY window_start, battery_status
