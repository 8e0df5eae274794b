SELECT DISTINCT ON (order_id) order_id, stage AS bottleneck_stage,
       micros / 3.6e9 AS stage_hours, norm / 3.6e9 AS norm_hours
FROM (SELECT *, median(CAST(micros AS DOUBLE)) OVER (PARTITION BY stage) AS norm FROM stage_durations)
WHERE is_overdue
ORDER BY micros - norm DESC, stage
