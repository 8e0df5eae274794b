SELECT table_name, reason, key_1, key_2, loaded_at, source_file FROM gate_outcomes WHERE reason IS NOT NULL
