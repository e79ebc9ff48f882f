-- near_optimum_cells: expected rows stated in DuckDB SQL over the input tables as views.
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
),
ey AS (SELECT * FROM surfaces WHERE metric = 'E_y' AND value IS NOT NULL AND NOT isnan(value)),
best AS (SELECT site_id, MAX(value) AS best FROM ey GROUP BY site_id HAVING MAX(value) > 0)
SELECT e.site_id, e.tilt, e.azimuth, e.value, (b.best - e.value) / b.best * 100 AS loss_pct
FROM ey e JOIN best b USING (site_id) WHERE e.value >= b.best * (1 - 5 / 100.0)
