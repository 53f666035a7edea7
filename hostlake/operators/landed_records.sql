-- The valid journal lines.
SELECT * FROM {{decoded_lines reject_reason IS NULL}}
