-- Every text that is read as JSON, with the strict JSON value that it starts with, if any.
-- uses: letter_messages
WITH texts(text) AS (
    SELECT msg_value FROM status_messages
    UNION SELECT response_body FROM feed_responses
    UNION SELECT entry_value FROM state_entries
    UNION SELECT envelope FROM dead_letters
    UNION SELECT msg_value FROM letter_messages
),
candidates AS (
    SELECT text, regexp_extract(
        text,
        '^[ \t\r\n]*(?:"(?:[^"\\]|\\.)*"|(?:true|false|null)\b|[-0-9][^ \t\r\n]*|[{\[]'
            || repeat('(?:"(?:[^"\\]|\\.)*"|[^"{}\[\]]|[{\[]', 6)
            || repeat('[}\]])*', 6)
            || '[}\]])'
    ) AS head
    FROM texts
    WHERE text IS NOT NULL
)
SELECT
    text,
    CASE WHEN json_valid(head) AND NOT regexp_matches(
        regexp_replace(head, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'
    ) THEN head::JSON END AS document,
    regexp_full_match(text[length(head) + 1:], '[ \t\r\n]*') AS is_whole,
    regexp_full_match(text, '[ \t\r\n]*') AS is_blank
FROM candidates
