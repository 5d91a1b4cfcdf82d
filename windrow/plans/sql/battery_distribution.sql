-- The five most frequent battery statuses plus Other, with their shares.
WITH ranked AS (
    SELECT battery_status AS status, count(*) AS n,
        row_number() OVER (ORDER BY count(*) DESC, battery_status) > 5 AS is_other
    FROM index_documents
    WHERE battery_status IS NOT NULL
    GROUP BY battery_status
)
SELECT if(is_other, 'Other', status) AS battery_status, is_other, sum(n)::BIGINT AS documents,
    100 * sum(n)::DOUBLE / (SELECT sum(n) FROM ranked) AS share_pct
FROM ranked
GROUP BY 1, 2
