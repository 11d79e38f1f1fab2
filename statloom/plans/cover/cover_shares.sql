SELECT cover_type, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total,
       ((20000 * n + total) // (2 * total)) / 10000 AS share
FROM forest_cells
GROUP BY cover_type
