SELECT table_name, count(loaded_at) AS raw_rows,
       count(*) FILTER (reason = 'NULL_KEY') AS null_key,
       count(*) FILTER (reason = 'KEY_CAST_FAILURE') AS key_cast_failure,
       count(*) FILTER (reason = 'OUT_OF_BOUNDS') AS out_of_bounds,
       count(*) FILTER (reason = 'CHRONOLOGY_VIOLATION') AS chronology_violation,
       count(*) FILTER (reason = 'CAST_FAILURE') AS cast_failure,
       count(loaded_at) - count(reason) - count(DISTINCT clean_key) FILTER (reason IS NULL) AS duplicate_key,
       count(DISTINCT clean_key) FILTER (reason IS NULL) AS staged_rows
FROM entity_names
LEFT JOIN gate_outcomes USING (table_name)
GROUP BY ALL
