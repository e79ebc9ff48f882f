-- plant_capacity: expected rows stated in DuckDB SQL over the input tables as views.
WITH strings AS (SELECT DISTINCT * FROM plant_strings),
prepared AS (
    SELECT string_id, plant_id, site_id, string_name, module_count, module_kwp,
           round(module_count * module_kwp, 4) AS kwp,
           CASE WHEN tilt IS NULL THEN NULL ELSE (
    SELECT CAST(g AS INT) FROM range(0, 91, 5) r(g) ORDER BY abs(g - tilt), g LIMIT 1) END AS tilt_grid,
           CASE WHEN azimuth IS NULL THEN NULL ELSE (
    SELECT CAST(g AS INT) FROM range(-180, 181, 10) r(g) ORDER BY abs(g - azimuth), g LIMIT 1) END AS azimuth_grid,
           tilt, azimuth
    FROM strings
),
plants AS (
    SELECT plant_id, ANY_VALUE(site_id) AS site_id, COUNT(DISTINCT string_id) AS n_strings,
           CASE WHEN COUNT(kwp) = COUNT(*) THEN SUM(kwp) END AS kwp_total
    FROM prepared GROUP BY plant_id
)
SELECT plant_id, site_id, n_strings, kwp_total FROM plants
