WITH used AS (FROM interactions WHERE end_time > start_time),
instants AS (
    SELECT start_time AS instant FROM used UNION SELECT date_trunc('day', start_time) FROM used
),
levels AS (
    SELECT CAST(instant AS DATE) AS utc_date, instant, count(*) AS in_flight
    FROM instants JOIN used ON start_time <= instant AND instant < end_time
    GROUP BY ALL
)
SELECT utc_date,
       started,
       max(in_flight) AS peak_requests,
       first(instant ORDER BY in_flight DESC, instant) AS peak_time
FROM (SELECT CAST(start_time AS DATE) AS utc_date, count(*) AS started FROM used GROUP BY ALL)
JOIN levels USING (utc_date)
GROUP BY ALL
