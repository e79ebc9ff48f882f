-- hourly_rejects: expected rows stated in DuckDB SQL over the input tables as views.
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
)
SELECT site_id, dataset_id, tilt, azimuth, time AS raw_time, loaded_at FROM pv_hourly
WHERE NOT regexp_full_match(COALESCE(time, ''), '[0-9]{8}:[0-9]{4}') OR try_strptime(time, '%Y%m%d:%H%M') IS NULL
