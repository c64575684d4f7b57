-- Gap-free position by src_line and the reward tier.
SELECT src_line, position,
       CASE WHEN position % 3 = 0 THEN 'Gold' WHEN position % 5 = 0 THEN 'Platinum' ELSE 'Silver' END AS rewardstatus
FROM (SELECT src_line, row_number() OVER (ORDER BY src_line) - 1 AS position FROM company_records)
