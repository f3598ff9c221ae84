WITH counts AS (
    SELECT lab, n_index, CASE WHEN isnan(sph + cyl) THEN '0' ELSE index_bands.band END AS band, count(*) AS count
    FROM master_rows
    LEFT JOIN index_bands ON meridian > above AND meridian <= up_to
    WHERE lab IS NOT NULL AND n_index IS NOT NULL AND sph IS NOT NULL AND cyl IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_index = band AS agrees, count / sum(count) OVER (PARTITION BY lab) AS share FROM counts
