SELECT row_number() OVER (ORDER BY avg_availability NULLS LAST, client_id NULLS LAST) AS rank_no,
       client_id, avg_availability
FROM {{client_summary}}
