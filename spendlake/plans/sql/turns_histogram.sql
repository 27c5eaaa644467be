WITH $selected,
$session_turns,
counted AS (FROM session_turns SEMI JOIN selected USING (session_id)),
widths AS (
    SELECT CAST(unnest([1, 2, 5]) * 10 ** exponent AS BIGINT) AS width
    FROM range(15) AS _ (exponent)
),
binned AS (
    SELECT turns,
           (SELECT min(width) FROM widths
            WHERE width * 20 >= (SELECT max(turns) - min(turns) FROM counted)) AS bin_width
    FROM counted
)
SELECT turns // bin_width * bin_width AS bin_start, bin_width, count(*) AS sessions
FROM binned
GROUP BY ALL
