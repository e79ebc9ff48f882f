-- loaded_requests: expected rows stated in DuckDB SQL over the input tables as views.
WITH requests AS (SELECT d.site_id, d.dataset_id, g.tilt, g.azimuth, d.start_year, d.end_year FROM pv_datasets d, (SELECT CAST(t AS INT) AS tilt, CAST(a AS INT) AS azimuth FROM range(0, 91, 5) r1(t), range(-180, 181, 10) r2(a)) g)
SELECT r.site_id, r.dataset_id, r.tilt, r.azimuth, MAX(l.fetched_at) AS fetched_at
FROM requests r JOIN fetch_log l ON l.dataset_id = r.dataset_id AND l.tilt = r.tilt AND l.azimuth = r.azimuth
GROUP BY ALL
