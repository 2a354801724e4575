-- Distinct POS transaction date values and their strict calendar reading.
SELECT DISTINCT TRANSACTIONDATE AS raw, CASE WHEN CAST(TRANSACTIONDATE AS VARCHAR) SIMILAR TO '[0-9]{8}' THEN try_strptime(CAST(TRANSACTIONDATE AS VARCHAR), '%Y%m%d')::DATE END AS date FROM pos_lines
