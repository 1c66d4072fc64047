SELECT * EXCLUDE (payload, is_object) FROM {{parsed_messages}}
