SELECT line_id, form, message, repaired FROM {{landed_records}}
