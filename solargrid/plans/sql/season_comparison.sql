-- season_comparison: expected rows stated in DuckDB SQL over the input tables as views.
WITH pay_parsed AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.outputs.totals.fixed.E_y') END AS ey_json,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.outputs.monthly.fixed') END AS months_json
    FROM yield_payloads
),
typed AS (
    SELECT *,
           CASE WHEN json_type(ey_json) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(ey_json AS DOUBLE) END AS E_y,
           CASE WHEN json_type(months_json) = 'ARRAY' THEN json_array_length(months_json) END AS n_months,
           CASE WHEN json_type(months_json) = 'ARRAY' THEN
               list_transform(range(CAST(json_array_length(months_json) AS BIGINT)),
                              lambda i: CASE WHEN json_type(json_extract(months_json, '$[' || i || '].E_m')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                        THEN CAST(json_extract(months_json, '$[' || i || '].E_m') AS DOUBLE) END)
           END AS E_m
    FROM pay_parsed
),
graded AS (
    SELECT *, (http_status = 200 AND E_y IS NOT NULL AND n_months = 12
               AND list_count(E_m) = 12) AS good
    FROM typed
),
summary AS (
    SELECT run_id, site_id, year, tilt, azimuth, E_y, E_m FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, tilt, azimuth ORDER BY requested_at DESC, request_id) AS rn
        FROM graded WHERE good
    ) WHERE rn = 1
),
runs AS (
    SELECT run_id, site_id, year, MIN(requested_at) AS run_ts, COUNT(*) AS n_payloads FROM yield_payloads GROUP BY ALL
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY year DESC, run_ts DESC, run_id DESC) AS rn FROM runs
    ) WHERE rn = 1
),
surfaces AS (
    SELECT s.site_id, 'E_y' AS metric, s.tilt, s.azimuth, s.E_y AS value FROM summary s JOIN latest l USING (site_id, run_id)
    UNION ALL
    SELECT s.site_id, 'E_m' || lpad(CAST(m AS VARCHAR), 2, '0'), s.tilt, s.azimuth, s.E_m[m]
    FROM summary s JOIN latest l USING (site_id, run_id), range(1, 13) r(m)
),
outcomes AS (
    SELECT run_id, tilt, azimuth, COUNT(*) AS n_attempts, bool_or(good) AS has_good,
           bool_or(http_status = 200) AS has_ok, MAX(requested_at) AS last_requested_at
    FROM graded GROUP BY ALL
), sa AS (SELECT site_id, tilt, azimuth, value AS value_a FROM surfaces WHERE metric = 'E_m01'),
sb AS (SELECT site_id, tilt, azimuth, value AS value_b FROM surfaces WHERE metric = 'E_m06'),
both_sites AS (SELECT DISTINCT site_id FROM sa INTERSECT SELECT DISTINCT site_id FROM sb),
cells AS (
    SELECT COALESCE(sa.site_id, sb.site_id) AS site_id, COALESCE(sa.tilt, sb.tilt) AS tilt,
           COALESCE(sa.azimuth, sb.azimuth) AS azimuth, value_a, value_b
    FROM sa FULL OUTER JOIN sb ON sa.site_id = sb.site_id AND sa.tilt = sb.tilt AND sa.azimuth = sb.azimuth
    WHERE COALESCE(sa.site_id, sb.site_id) IN (SELECT site_id FROM both_sites)
),
opt_a AS (SELECT site_id, arg_max(tilt, (value_a, tilt, -azimuth)) AS tilt, arg_max(azimuth, (value_a, tilt, -azimuth)) AS azimuth
          FROM cells WHERE value_a IS NOT NULL AND NOT isnan(value_a) GROUP BY site_id),
opt_b AS (SELECT site_id, arg_max(tilt, (value_b, tilt, -azimuth)) AS tilt, arg_max(azimuth, (value_b, tilt, -azimuth)) AS azimuth
          FROM cells WHERE value_b IS NOT NULL AND NOT isnan(value_b) GROUP BY site_id)
SELECT c.site_id, c.tilt, c.azimuth, value_a, value_b,
       COALESCE(a.site_id IS NOT NULL, false) AS is_optimum_a, COALESCE(b.site_id IS NOT NULL, false) AS is_optimum_b
FROM cells c LEFT JOIN opt_a a ON a.site_id = c.site_id AND a.tilt = c.tilt AND a.azimuth = c.azimuth
LEFT JOIN opt_b b ON b.site_id = c.site_id AND b.tilt = c.tilt AND b.azimuth = c.azimuth
