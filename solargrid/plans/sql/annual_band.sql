-- annual_band: expected rows stated in DuckDB SQL over the input tables as views.
WITH parsed AS (
    SELECT site_id, dataset_id, tilt, azimuth,
           CASE WHEN regexp_full_match(time, '[0-9]{8}:[0-9]{4}')
                THEN try_strptime(time, '%Y%m%d:%H%M') END AS ts,
           P, Gb_i, Gd_i, Gr_i, H_sun, T2m, WS10m, loaded_at
    FROM pv_hourly
),
facts AS (
    SELECT site_id, dataset_id, tilt, azimuth, ts AS time, P, Gb_i, Gd_i, Gr_i, H_sun, T2m, WS10m, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset_id, tilt, azimuth, ts ORDER BY loaded_at DESC) AS rn
        FROM parsed WHERE ts IS NOT NULL
    ) WHERE rn = 1
),
yearly AS (
    SELECT site_id, dataset_id, tilt, azimuth, CAST(year(time) AS INT) AS year, SUM(P) / 1000.0 AS E_y, COUNT(*) AS n_facts
    FROM facts GROUP BY ALL
),
monthly AS (
    SELECT site_id, dataset_id, tilt, azimuth, CAST(year(time) AS INT) AS year, CAST(month(time) AS INT) AS month, SUM(P) / 1000.0 AS E_m
    FROM facts GROUP BY ALL
),
daily AS (
    SELECT site_id, dataset_id, tilt, azimuth, CAST(year(time) AS INT) AS year, CAST(dayofyear(time) AS INT) AS day_of_year, SUM(P) / 1000.0 AS E_d
    FROM facts GROUP BY ALL
),
annual_stats AS (
    SELECT site_id, dataset_id, tilt, azimuth, COUNT(*) AS n_years, AVG(E_y) AS E_y_mean, COALESCE(STDDEV_SAMP(E_y), 0) AS E_y_std
    FROM yearly WHERE E_y IS NOT NULL GROUP BY ALL
),
monthly_stats AS (
    SELECT site_id, dataset_id, tilt, azimuth, month, COUNT(*) AS n_years, AVG(E_m) AS E_m_mean, COALESCE(STDDEV_SAMP(E_m), 0) AS E_m_std
    FROM monthly WHERE E_m IS NOT NULL GROUP BY ALL
),
daily_stats AS (
    SELECT site_id, dataset_id, tilt, azimuth, day_of_year, COUNT(*) AS n_years, AVG(E_d) AS E_d_mean, COALESCE(STDDEV_SAMP(E_d), 0) AS E_d_std
    FROM daily WHERE E_d IS NOT NULL AND day_of_year <= 365 GROUP BY ALL
),
diurnal_profile AS (
    SELECT site_id, dataset_id, tilt, azimuth, CAST(hour(time) AS INT) AS hour, AVG(P) AS P_mean, COALESCE(STDDEV_SAMP(P), 0) AS P_std,
           MIN(P) AS P_min, MAX(P) AS P_max
    FROM facts WHERE P IS NOT NULL GROUP BY ALL
),
diurnal_by_month AS (
    SELECT site_id, dataset_id, tilt, azimuth, CAST(month(time) AS INT) AS month, CAST(hour(time) AS INT) AS hour, AVG(P) AS P_mean,
           COALESCE(STDDEV_SAMP(P), 0) AS P_std, MIN(P) AS P_min, MAX(P) AS P_max
    FROM facts WHERE P IS NOT NULL GROUP BY ALL
),
dataset_rows AS (
    SELECT site_id, dataset_id, COUNT(*) AS n_rows FROM facts GROUP BY ALL
),
mcd AS (
    SELECT site_id, dataset_id, n_rows FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY n_rows DESC, dataset_id) AS rn FROM dataset_rows
    ) WHERE rn = 1
),
annual_mcd AS (SELECT a.* FROM annual_stats a JOIN mcd USING (site_id, dataset_id)),
best AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY E_y_mean DESC, tilt, azimuth) AS rn
        FROM annual_mcd WHERE E_y_mean IS NOT NULL AND NOT isnan(E_y_mean)
    ) WHERE rn = 1
),
reference AS (
    SELECT s.site_id, s.dataset_id,
           CASE WHEN o.tilt IS NOT NULL AND o.azimuth IS NOT NULL THEN o.tilt ELSE b.tilt END AS tilt,
           CASE WHEN o.tilt IS NOT NULL AND o.azimuth IS NOT NULL THEN o.azimuth ELSE b.azimuth END AS azimuth,
           CASE WHEN o.tilt IS NOT NULL AND o.azimuth IS NOT NULL THEN 'override' ELSE 'optimum' END AS source
    FROM (SELECT DISTINCT site_id, dataset_id FROM annual_mcd) s
    LEFT JOIN reference_overrides o ON o.site_id = s.site_id
    LEFT JOIN best b ON b.site_id = s.site_id
)
SELECT site_id, dataset_id, tilt, azimuth, E_y_mean, CASE WHEN E_y_mean - E_y_std < 0 THEN 0.0 ELSE E_y_mean - E_y_std END AS lower,
       E_y_mean + E_y_std AS upper FROM annual_stats
