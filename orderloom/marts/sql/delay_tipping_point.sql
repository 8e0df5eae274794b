WITH thresholds AS (SELECT DISTINCT delay_days AS threshold_days FROM scored_deliveries),
early AS (
    SELECT threshold_days, count(*) AS orders_within, avg(score) AS score_within
    FROM thresholds JOIN scored_deliveries ON delay_days <= threshold_days
    GROUP BY ALL
), late AS (
    SELECT threshold_days, count(*) AS orders_beyond, avg(score) AS score_beyond
    FROM thresholds JOIN scored_deliveries ON delay_days > threshold_days
    GROUP BY ALL
), splits AS (SELECT * FROM early JOIN late USING (threshold_days))
SELECT threshold_days, orders_within, orders_beyond, score_within, score_beyond,
       threshold_days IS NOT DISTINCT FROM (
           SELECT threshold_days FROM splits WHERE score_beyond < score_within
           ORDER BY orders_within * orders_beyond * pow(score_within - score_beyond, 2) DESC, threshold_days LIMIT 1
       ) AS is_tipping_point
FROM splits
