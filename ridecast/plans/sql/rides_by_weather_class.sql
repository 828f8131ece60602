WITH $matched
SELECT lower(trim(classification, ' ')) AS classification, $rate, count(*) / sum(count(*)) OVER () AS share
FROM matched
GROUP BY 1
