SELECT * FROM {{client_summary}}
