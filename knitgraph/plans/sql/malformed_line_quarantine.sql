SELECT line_id, file, line_no, line,
  CASE WHEN t2 = '' THEN 'one_token'
       WHEN regexp_full_match(t1, '-?[0-9]+') AND regexp_full_match(t2, '-?[0-9]+') THEN 'out_of_range'
       ELSE 'not_integer' END AS reason
FROM classified WHERE kind = 'malformed'
