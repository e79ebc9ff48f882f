-- most_even_output: expected rows stated in DuckDB SQL over the input tables as views.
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

-- Hour-of-day profile on the local clock (UTC + 1) and its energy-weighted moments.
profile AS (
    SELECT site_id, dataset_id, tilt, azimuth, CAST((hour(time) + 1) % 24 AS DOUBLE) AS h, AVG(P) AS w
    FROM facts WHERE P IS NOT NULL GROUP BY site_id, dataset_id, tilt, azimuth, hour(time)
),
moments AS (
    SELECT site_id, dataset_id, tilt, azimuth, SUM(w) AS s0, SUM(w * h) AS s1, SUM(w * h * h) AS s2, MAX(w) AS peak
    FROM profile GROUP BY ALL
),
timing AS (
    SELECT site_id, dataset_id, tilt, azimuth,
           CASE WHEN s0 > 0 THEN s1 / s0 END AS centroid_hour,
           sqrt(CASE WHEN s0 > 0 THEN greatest(s2 / s0 - (s1 / s0) * (s1 / s0), 0.0) END) AS spread_hours,
           CASE WHEN s0 > 0 THEN peak / s0 END AS peak_hour_share,
           s0 / 1000.0 AS daily_kwh
    FROM moments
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
rows AS (SELECT t.* FROM timing t JOIN mcd USING (site_id, dataset_id)),
best AS (
    SELECT site_id, dataset_id, MAX(daily_kwh) FILTER (WHERE NOT isnan(daily_kwh)) AS best_daily_kwh FROM rows GROUP BY ALL
),
even AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY spread_hours DESC, tilt, azimuth) AS rn
        FROM rows WHERE spread_hours IS NOT NULL AND NOT isnan(spread_hours)
    ) WHERE rn = 1
)
SELECT e.site_id, e.dataset_id, e.tilt, e.azimuth, e.centroid_hour, e.spread_hours, e.peak_hour_share, e.daily_kwh,
       b.best_daily_kwh,
       100.0 - CASE WHEN b.best_daily_kwh <> 0 THEN e.daily_kwh / b.best_daily_kwh * 100.0 END AS yield_loss_pct
FROM even e JOIN best b USING (site_id, dataset_id)
