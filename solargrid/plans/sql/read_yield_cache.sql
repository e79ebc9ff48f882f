-- read_yield_cache: expected rows stated in DuckDB SQL over the input tables as views.
SELECT cache_id, site_id, meta.year AS year,
       CAST(regexp_extract(e.key, '^tilt_(-?[0-9]+)_azi_(-?[0-9]+)$', 1) AS INT) AS tilt,
       CAST(regexp_extract(e.key, '^tilt_(-?[0-9]+)_azi_(-?[0-9]+)$', 2) AS INT) AS azimuth,
       e.value.E_y AS E_y, e.value.E_m AS E_m
FROM (SELECT cache_id, site_id, meta, unnest(map_entries(data)) AS e FROM yield_cache)
