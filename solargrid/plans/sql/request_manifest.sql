-- request_manifest: expected rows stated in DuckDB SQL over the input tables as views.
SELECT s.site_id, g.tilt, g.azimuth, s.lat, s.lon, s.peakpower, s.loss,
       CAST(2005 AS INT) AS startyear, CAST(2020 AS INT) AS endyear
FROM pv_sites s, (SELECT CAST(t AS INT) AS tilt, CAST(a AS INT) AS azimuth FROM range(0, 91, 5) r1(t), range(-180, 181, 10) r2(a)) g
