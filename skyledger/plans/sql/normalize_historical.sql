-- uses: response_records
SELECT response_id, wrapped, record.*
FROM response_records
WHERE feed = 'history' AND reason IS NULL
    AND wrapped = (json_type(doc, '$.data') IS NOT DISTINCT FROM 'ARRAY')
