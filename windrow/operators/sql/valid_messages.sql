-- The valid rows of the topic.
-- uses: parsed_messages
SELECT * EXCLUDE (reason) FROM parsed_messages WHERE reason IS NULL
