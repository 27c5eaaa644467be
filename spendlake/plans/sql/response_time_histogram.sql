WITH $selected,
widths AS (
    SELECT CAST(unnest([1, 2, 5]) || 'e' || exponent AS DOUBLE) AS width
    FROM range(-30, 30) AS _ (exponent)
),
span AS (SELECT nullif(max(duration_s) - min(duration_s), 0) FROM selected),
binned AS (
    SELECT duration_s, cache_hit,
           coalesce((SELECT min(width) FROM widths WHERE width >= (FROM span) / 20), 1) AS bin_width
    FROM selected
    WHERE duration_s IS NOT NULL
)
SELECT CAST(floor(duration_s / bin_width) AS BIGINT) AS bin_index,
       cache_hit,
       bin_index * bin_width AS bin_start,
       bin_width,
       count(*) AS requests
FROM binned
GROUP BY ALL
