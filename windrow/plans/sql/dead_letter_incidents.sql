-- Bursts of dead letters with the same class of error.
WITH tails AS (
    SELECT *, regexp_extract(envelope, '(?s)^.*,"error":"(.*)$', 1) AS tail FROM dead_letters
),
marked AS (
    SELECT *,
        CASE WHEN contains(tail, '","attempts":') THEN regexp_replace(
            replace(regexp_extract(tail, '(?s)^(.*)","attempts":', 1), '\"', '"'),
            '[0-9]+', '#', 'g'
        ) ELSE 'unreadable' END AS error_class,
        epoch_us(arrived_at) - lag(epoch_us(arrived_at))
            OVER (PARTITION BY error_class ORDER BY arrived_at) AS pause_us
    FROM tails
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 300000000)
        OVER (PARTITION BY error_class ORDER BY arrived_at) AS incident
    FROM marked
)
SELECT error_class,
    make_timestamp(epoch_us(min(arrived_at))) AS first_at,
    make_timestamp(epoch_us(max(arrived_at))) AS last_at,
    count(*) AS letters, count(DISTINCT msg_key) AS key_count
FROM numbered
GROUP BY error_class, incident
