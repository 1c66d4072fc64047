SELECT *, TIMESTAMPTZ '2025-03-18 11:30:00+00' AS computed_at FROM {{client_summary}}
