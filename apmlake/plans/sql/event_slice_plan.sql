-- 1,440 minutes before as_of in 240-minute slices per application, newest first.
SELECT app_id, k::INTEGER AS slice_no,
       1773532800000 - (k * 240 + least(240, 1440 - k * 240)) * 60000 AS start_ms,
       1773532800000 - k * 240 * 60000 AS end_ms,
       least(240, 1440 - k * 240)::INTEGER AS width_min
FROM (SELECT DISTINCT id AS app_id FROM applications), range(0, 6) r(k)
