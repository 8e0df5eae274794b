SELECT *, mean_score - lag(mean_score) OVER (ORDER BY delay_bucket) AS score_change
FROM (SELECT least(greatest(delay_days, -15), 15) AS delay_bucket, count(*) AS order_count, avg(score) AS mean_score,
             count(*) FILTER (score <= 2) / count(*) AS low_score_share
      FROM scored_deliveries
      GROUP BY ALL)
