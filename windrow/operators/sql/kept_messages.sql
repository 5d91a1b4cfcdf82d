-- The valid rows whose station and number were not kept in the 20 minutes before.
-- uses: valid_messages
WITH RECURSIVE chain AS (
    SELECT station_id, s_no, min(arrived_at) AS kept_at, min(arrival) AS arrival
    FROM valid_messages
    GROUP BY ALL
    UNION ALL
    SELECT station_id, s_no, min(later.arrived_at), min(later.arrival)
    FROM chain
    JOIN valid_messages AS later USING (station_id, s_no)
    WHERE epoch_us(later.arrived_at) - epoch_us(kept_at) > 1200000000
    GROUP BY ALL
)
SELECT * FROM valid_messages WHERE arrival IN (SELECT arrival FROM chain)
