-- annotate_surface: expected rows stated in DuckDB SQL over the input tables as views.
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
), opt AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id, metric ORDER BY value DESC, tilt DESC, azimuth) AS rn
        FROM surfaces WHERE value IS NOT NULL AND NOT isnan(value)
    ) WHERE rn = 1
),
ranges AS (
    SELECT site_id, metric, MIN(value) FILTER (WHERE NOT isnan(value)) AS min_value,
           MAX(value) FILTER (WHERE NOT isnan(value)) AS max_value
    FROM surfaces GROUP BY ALL
),
digits AS (
    SELECT s.*, CASE WHEN value IS NULL OR isnan(value) OR value = 0 THEN NULL
                     ELSE GREATEST(0, 2 - CAST(floor(log10(abs(value))) AS INT)) END AS d
    FROM surfaces s
)
SELECT s.site_id, s.metric, s.tilt, s.azimuth, s.value, r.min_value, r.max_value,
       (o.site_id IS NOT NULL) AS is_optimum,
       CASE WHEN d IS NULL THEN '0' ELSE CASE d
            WHEN 0 THEN format('{:.0f}', s.value)
            WHEN 1 THEN format('{:.1f}', s.value)
            WHEN 2 THEN format('{:.2f}', s.value)
            WHEN 3 THEN format('{:.3f}', s.value)
            WHEN 4 THEN format('{:.4f}', s.value)
            WHEN 5 THEN format('{:.5f}', s.value)
            WHEN 6 THEN format('{:.6f}', s.value)
            WHEN 7 THEN format('{:.7f}', s.value)
            WHEN 8 THEN format('{:.8f}', s.value)
            WHEN 9 THEN format('{:.9f}', s.value)
            WHEN 10 THEN format('{:.10f}', s.value)
            WHEN 11 THEN format('{:.11f}', s.value)
            WHEN 12 THEN format('{:.12f}', s.value)
            WHEN 13 THEN format('{:.13f}', s.value)
            WHEN 14 THEN format('{:.14f}', s.value)
            WHEN 15 THEN format('{:.15f}', s.value)
       END END AS label
FROM digits s JOIN ranges r USING (site_id, metric)
LEFT JOIN opt o ON o.site_id = s.site_id AND o.metric = s.metric AND o.tilt = s.tilt AND o.azimuth = s.azimuth
