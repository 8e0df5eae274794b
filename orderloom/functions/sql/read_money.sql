CASE WHEN regexp_full_match($1, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
     THEN TRY_CAST(round(TRY_CAST(trim($1, ' ') AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) END
