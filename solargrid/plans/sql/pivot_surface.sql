-- pivot_surface: expected rows stated in DuckDB SQL over the input tables as views.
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
)
SELECT site_id, metric, tilt, MAX(value) FILTER (WHERE azimuth = -180) AS a_m180, MAX(value) FILTER (WHERE azimuth = -170) AS a_m170, MAX(value) FILTER (WHERE azimuth = -160) AS a_m160, MAX(value) FILTER (WHERE azimuth = -150) AS a_m150, MAX(value) FILTER (WHERE azimuth = -140) AS a_m140, MAX(value) FILTER (WHERE azimuth = -130) AS a_m130, MAX(value) FILTER (WHERE azimuth = -120) AS a_m120, MAX(value) FILTER (WHERE azimuth = -110) AS a_m110, MAX(value) FILTER (WHERE azimuth = -100) AS a_m100, MAX(value) FILTER (WHERE azimuth = -90) AS a_m90, MAX(value) FILTER (WHERE azimuth = -80) AS a_m80, MAX(value) FILTER (WHERE azimuth = -70) AS a_m70, MAX(value) FILTER (WHERE azimuth = -60) AS a_m60, MAX(value) FILTER (WHERE azimuth = -50) AS a_m50, MAX(value) FILTER (WHERE azimuth = -40) AS a_m40, MAX(value) FILTER (WHERE azimuth = -30) AS a_m30, MAX(value) FILTER (WHERE azimuth = -20) AS a_m20, MAX(value) FILTER (WHERE azimuth = -10) AS a_m10, MAX(value) FILTER (WHERE azimuth = 0) AS a_0, MAX(value) FILTER (WHERE azimuth = 10) AS a_p10, MAX(value) FILTER (WHERE azimuth = 20) AS a_p20, MAX(value) FILTER (WHERE azimuth = 30) AS a_p30, MAX(value) FILTER (WHERE azimuth = 40) AS a_p40, MAX(value) FILTER (WHERE azimuth = 50) AS a_p50, MAX(value) FILTER (WHERE azimuth = 60) AS a_p60, MAX(value) FILTER (WHERE azimuth = 70) AS a_p70, MAX(value) FILTER (WHERE azimuth = 80) AS a_p80, MAX(value) FILTER (WHERE azimuth = 90) AS a_p90, MAX(value) FILTER (WHERE azimuth = 100) AS a_p100, MAX(value) FILTER (WHERE azimuth = 110) AS a_p110, MAX(value) FILTER (WHERE azimuth = 120) AS a_p120, MAX(value) FILTER (WHERE azimuth = 130) AS a_p130, MAX(value) FILTER (WHERE azimuth = 140) AS a_p140, MAX(value) FILTER (WHERE azimuth = 150) AS a_p150, MAX(value) FILTER (WHERE azimuth = 160) AS a_p160, MAX(value) FILTER (WHERE azimuth = 170) AS a_p170, MAX(value) FILTER (WHERE azimuth = 180) AS a_p180
FROM surfaces GROUP BY ALL
