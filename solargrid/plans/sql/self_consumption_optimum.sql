-- self_consumption_optimum: expected rows stated in DuckDB SQL over the input tables as views.
WITH parsed AS (
    SELECT site_id, dataset_id, tilt, azimuth,
           CASE WHEN regexp_full_match(time, '[0-9]{8}:[0-9]{4}')
                THEN try_strptime(time, '%Y%m%d:%H%M') END AS ts,
           P, loaded_at
    FROM pv_hourly
),
facts AS (
    SELECT site_id, dataset_id, tilt, azimuth, ts AS time, P
    FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset_id, tilt, azimuth, ts ORDER BY loaded_at DESC) AS rn
        FROM parsed WHERE ts IS NOT NULL
    ) WHERE rn = 1
),
-- Measured load: of the readings with a value the one sent last, as a mean per month and hour.
readings AS (
    SELECT plant_id, hour_start, load_kwh FROM (
        SELECT *, row_number() OVER (PARTITION BY plant_id, hour_start ORDER BY sent_at DESC, load_kwh DESC) AS rn
        FROM household_load WHERE load_kwh IS NOT NULL AND NOT isnan(load_kwh)
    ) WHERE rn = 1
),
load_profile AS (
    SELECT plant_id, month(hour_start) AS month, hour(hour_start) AS hour, AVG(load_kwh) AS load_kwh
    FROM readings GROUP BY ALL
),
plants AS (
    SELECT plant_id, ANY_VALUE(site_id) AS site_id,
           CASE WHEN COUNT(module_count * module_kwp) = COUNT(*) THEN SUM(round(module_count * module_kwp, 4)) END AS kwp_total
    FROM (SELECT DISTINCT * FROM plant_strings) GROUP BY plant_id
),
hours AS (
    SELECT p.plant_id, f.site_id, f.dataset_id, f.tilt, f.azimuth, year(f.time) AS year, l.load_kwh AS load,
           f.P / 1000.0 / d.peakpower * p.kwp_total AS output
    FROM facts f
    JOIN pv_datasets d ON d.dataset_id = f.dataset_id AND d.peakpower <> 0
    JOIN plants p ON p.site_id = f.site_id AND p.kwp_total IS NOT NULL
    JOIN load_profile l ON l.plant_id = p.plant_id AND l.month = month(f.time) AND l.hour = hour(f.time)
    WHERE f.P IS NOT NULL AND NOT isnan(f.P)
),
yearly AS (
    SELECT plant_id, site_id, dataset_id, tilt, azimuth, year, SUM(output) AS produced_kwh,
           SUM(least(output, load)) AS self_kwh, SUM(load) AS load_kwh
    FROM hours GROUP BY ALL
),
scores AS (
    SELECT plant_id, site_id, dataset_id, tilt, azimuth, COUNT(*) AS n_years, AVG(self_kwh) AS self_kwh_mean,
           COALESCE(STDDEV_SAMP(self_kwh), 0) AS self_kwh_std, AVG(produced_kwh) AS produced_kwh_mean,
           AVG(load_kwh) AS load_kwh_mean
    FROM yearly GROUP BY ALL
),
-- Each site's most complete dataset: most facts, a tie to the smaller id.
dataset_rows AS (
    SELECT site_id, dataset_id, COUNT(*) AS n_rows FROM facts GROUP BY ALL
),
mcd AS (
    SELECT site_id, dataset_id FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY n_rows DESC, dataset_id) AS rn FROM dataset_rows
    ) WHERE rn = 1
),
best AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY round(self_kwh_mean, 9) DESC, tilt, azimuth) AS rn
        FROM scores JOIN mcd USING (site_id, dataset_id)
    ) WHERE rn = 1
)
SELECT plant_id, site_id, tilt, azimuth, produced_kwh_mean AS output_kwh, self_kwh_mean AS used_kwh,
       CASE WHEN produced_kwh_mean <> 0 THEN self_kwh_mean / produced_kwh_mean * 100.0 END AS self_consumption_pct
FROM best
