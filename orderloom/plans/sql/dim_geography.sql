SELECT md5(zip_code_prefix) AS geography_key, *
FROM (SELECT * FROM stage_geolocation WHERE zip_code_prefix <> 'UNKNOWN'
      UNION ALL VALUES ('UNKNOWN', 0, 0, 'UNKNOWN', 'UNKNOWN'))
