CASE WHEN regexp_full_match($1, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
     THEN TRY_CAST(TRY_CAST(trim($1, ' ') AS DECIMAL(38, 20)) AS INTEGER) END
