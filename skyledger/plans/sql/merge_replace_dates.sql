-- uses: dated_raw
FROM dated_raw
UNION ALL
FROM merged_observations AS stored ANTI JOIN dated_raw ON stored.date IS NOT DISTINCT FROM dated_raw.date
