WITH $weather
SELECT coalesce(nullif(lower(trim(wx_phrase, ' ')), ''), 'unknown') AS classification, count(*) AS observations,
    count(*) FILTER (precip_hrly > 0) AS wet, count(*) FILTER (precip_hrly <= 0) AS dry,
    count(*) - count(precip_hrly) AS unmeasured, avg((precip_hrly > 0)::INT) AS wet_share,
    max(precip_hrly) AS max_precipitation
FROM observations
GROUP BY ALL
