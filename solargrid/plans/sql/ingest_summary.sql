-- ingest_summary: expected rows stated in DuckDB SQL over the input tables as views.
WITH requests AS (SELECT d.site_id, d.dataset_id, g.tilt, g.azimuth, d.start_year, d.end_year FROM pv_datasets d, (SELECT CAST(t AS INT) AS tilt, CAST(a AS INT) AS azimuth FROM range(0, 91, 5) r1(t), range(-180, 181, 10) r2(a)) g), parsed AS (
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
marked AS (
    SELECT r.*,
           EXISTS (SELECT 1 FROM fetch_log l WHERE l.dataset_id = r.dataset_id AND l.tilt = r.tilt AND l.azimuth = r.azimuth) AS logged,
           EXISTS (SELECT 1 FROM parsed p WHERE p.ts IS NOT NULL AND p.dataset_id = r.dataset_id AND p.tilt = r.tilt AND p.azimuth = r.azimuth) AS loaded
    FROM requests r
)
SELECT site_id, dataset_id, COUNT(*) AS n_requests, COUNT(*) FILTER (WHERE logged) AS n_logged,
       COUNT(*) FILTER (WHERE NOT logged AND loaded) AS n_loaded_unlogged,
       COUNT(*) FILTER (WHERE NOT logged AND NOT loaded) AS n_missing
FROM marked GROUP BY ALL
