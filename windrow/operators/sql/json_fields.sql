-- The members of each leading JSON object and of the objects directly in it; the last key wins.
-- uses: json_documents
WITH roots AS (
    SELECT text, is_whole, name, arg_max(value, place) AS value
    FROM (
        SELECT text, is_whole,
            unnest(json_keys(document)) AS name,
            unnest(json_extract(document, '$.*')) AS value,
            generate_subscripts(json_keys(document), 1) AS place
        FROM json_documents
    )
    GROUP BY ALL
),
members AS (
    SELECT text, is_whole, NULL AS parent, name, value FROM roots
    UNION ALL
    SELECT text, is_whole, parent, inner_name, arg_max(inner_value, place)
    FROM (
        SELECT text, is_whole, name AS parent,
            unnest(json_keys(value)) AS inner_name,
            unnest(json_extract(value, '$.*')) AS inner_value,
            generate_subscripts(json_keys(value), 1) AS place
        FROM roots
    )
    GROUP BY ALL
)
SELECT
    text, is_whole, parent, name,
    CASE json_type(value)
        WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS kind,
    value ->> '$' AS content,
    CASE
        WHEN regexp_full_match(content, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN trim(content)
        WHEN kind = 'boolean' AND content = 'true' THEN '1'
        ELSE '0'
    END AS digits,
    CASE WHEN regexp_full_match(digits, '[+-]?\d+')
        THEN try_cast(digits AS BIGINT)
        ELSE try_cast(trunc(try_cast(digits AS DOUBLE)) AS BIGINT)
    END AS truncated,
    CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN truncated END AS strict_integer
FROM members
