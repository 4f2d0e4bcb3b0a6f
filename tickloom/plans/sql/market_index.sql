-- uses: shared/returns
SELECT starttime, count(*) AS members, count(*) FILTER (ratio > 1) AS advancers,
    count(*) FILTER (ratio < 1) AS decliners, avg(ratio) AS mean_ratio,
    100 * product(avg(ratio)) OVER (ORDER BY starttime) AS index_level
FROM returns
GROUP BY starttime
