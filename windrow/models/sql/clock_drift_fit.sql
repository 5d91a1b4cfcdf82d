-- The median of each station's hourly greatest leads, and of the slopes between them.
-- uses: valid_messages
WITH leads AS (
    SELECT station_id, floor(epoch(arrived_at) / 3600) AS hour_no,
        status_timestamp::HUGEINT - floor(epoch(arrived_at))::BIGINT AS lead_s
    FROM valid_messages
),
hours AS (
    SELECT station_id, hour_no, max(lead_s)::DOUBLE AS lead_s
    FROM leads
    WHERE lead_s BETWEEN -600 AND 600
    GROUP BY ALL
),
drifts AS (
    SELECT station_id, median(24 * (b.lead_s - a.lead_s) / (b.hour_no - a.hour_no)) AS drift
    FROM hours AS a JOIN hours AS b USING (station_id)
    WHERE a.hour_no < b.hour_no
    GROUP BY station_id
)
SELECT station_id, count(*) AS points, median(lead_s) AS offset_s, drift AS drift_s_per_day
FROM hours JOIN drifts USING (station_id)
GROUP BY ALL
