SELECT purchase_month, stage, count(*) AS order_count, avg(micros) / 3.6e9 AS mean_hours,
       quantile_cont(micros / 3.6e9, 0.5) AS p50_hours, quantile_cont(micros / 3.6e9, 0.9) AS p90_hours,
       sum(micros) / nullif(sum(sum(micros)) OVER (PARTITION BY purchase_month), 0) AS time_share
FROM stage_durations
GROUP BY purchase_month, stage
