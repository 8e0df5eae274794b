SELECT table_name, CAST(loaded_at AS DATE) AS batch_date, count(*) AS row_count, count(reason) AS dropped_rows,
       count(reason) / count(*) AS drop_rate,
       count(*) FILTER (reason = 'CHRONOLOGY_VIOLATION') / count(*) AS clock_drop_rate,
       count(*) FILTER (reason = 'OUT_OF_BOUNDS') / count(*) AS coordinate_drop_rate
FROM gate_outcomes
GROUP BY ALL
