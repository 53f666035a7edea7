-- The checked lines that meet a condition, with message and fields.
-- Byte messages are cut, as hex, into valid UTF-8 sequences and single bad bytes.
WITH valid AS (
    SELECT *,
           '[0-7].|(?:c[2-9a-f]|d.)[89ab].|(?:e0[ab]|ed[89]|e[1-9a-cef][89ab]).[89ab].'
               || '|(?:f0[9ab]|f[1-3][89ab]|f48).[89ab].[89ab].' AS utf8,
           CASE WHEN regexp_full_match(members['MESSAGE'], '\[[-+0-9.,eE]*\]') THEN array_to_string(
               [printf('%02x', (trunc(n)::BIGINT % 256 + 256) % 256) FOR n IN members['MESSAGE']::DOUBLE[]], ''
           ) END AS hex,
           [entry FOR entry IN map_entries(members) IF entry.key NOT IN (
               '__CURSOR', '__MONOTONIC_TIMESTAMP', '__REALTIME_TIMESTAMP', '__SEQNUM', '__SEQNUM_ID',
               'MESSAGE', 'PRIORITY', 'SYSLOG_FACILITY', 'SYSLOG_IDENTIFIER', '_SYSTEMD_UNIT',
               '_PID', '_UID', '_COMM', '_BOOT_ID', '_TRANSPORT'
           )] AS residue
    FROM {{checked_lines}}
    WHERE $1
), marked AS (
    SELECT *,
           array_to_string(
               [CASE WHEN regexp_full_match(piece, utf8) THEN piece ELSE '!' END
                FOR piece IN regexp_extract_all(hex, utf8 || '|..')], ''
           ) AS marked_hex,
           json_normalize(to_json(map_from_entries(residue)))::VARCHAR AS sorted_json
    FROM valid
)
SELECT * EXCLUDE (utf8, hex, residue, marked_hex, sorted_json),
       CASE WHEN json_type(members['MESSAGE']) = 'VARCHAR' THEN 'text'
            WHEN hex IS NOT NULL THEN 'bytes' ELSE 'none' END AS form,
       coalesce(
           {{json_string members['MESSAGE']}}, decode(unhex(regexp_replace(marked_hex, '!+', 'efbfbd', 'g')))
       ) AS message,
       coalesce(contains(marked_hex, '!'), false) AS repaired,
       len(residue) AS key_count,
       array_to_string(
           [CASE WHEN regexp_full_match(piece, '[<>&\x{2028}\x{2029}]') THEN printf('\u%04x', unicode(piece))
                 WHEN starts_with(piece, '\u') THEN lower(piece) ELSE piece END
            FOR piece IN regexp_extract_all(sorted_json, '\\u....|\\.|[^\\<>&\x{2028}\x{2029}]+|.')], ''
       ) AS fields
FROM marked
