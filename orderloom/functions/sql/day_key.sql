coalesce(CAST(strftime($1, '%Y%m%d') AS INTEGER), 19000101)
