-- latest_fetch_log: expected rows stated in DuckDB SQL over the input tables as views.
SELECT site_id, dataset_id, tilt, azimuth, MAX(fetched_at) AS fetched_at FROM fetch_log GROUP BY ALL
