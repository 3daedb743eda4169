-- The verdict on column `text` of a relation `texts`. `fields` and `types` map each top-level name to its last value.
WITH shaped AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, which strict JSON does not.
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
              THEN text END AS doc
    FROM texts
),
listed AS (
    SELECT *, json_keys(doc) AS names,
           list_filter(range(1, len(names) + 1), lambda i: NOT list_contains(names[i + 1:], names[i])) AS last_ones
    FROM shaped
),
mapped AS (
    SELECT * EXCLUDE (names, last_ones),
           map(list_select(names, last_ones), list_select(json_extract_string(doc, '$.*'), last_ones)) AS fields,
           map(list_select(names, last_ones), list_select(json_type(doc, '$.*'), last_ones)) AS types
    FROM listed
),
timed AS (
    SELECT *,
           regexp_extract(
               fields['timestamp'],
               '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
                   || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['ymd', 'h', 'm', 's', 'fraction', 'sign', 'offset_h', 'offset_m']) AS piece,
           if(piece['ymd'] LIKE '0000%', NULL, try_cast(piece['ymd'] AS DATE)) AS written_date,
           CASE WHEN text IS NULL THEN 'undecodable'
                WHEN doc IS NULL THEN 'not_object'
                WHEN list_bool_or(list_transform(['timestamp', 'event_type'], lambda name:
                    coalesce(fields[name], '') = ''
                    OR (types[name] != 'VARCHAR' AND fields[name] IN ('false', '0', '0.0', '-0.0', '[]', '{}'))))
                    THEN 'missing_field'
                WHEN written_date IS NULL THEN 'bad_timestamp'
                ELSE 'accepted' END AS verdict
    FROM mapped
)
SELECT * EXCLUDE (piece, written_date),
       if(verdict = 'accepted', fields['event_type'], NULL) AS event_type,
       if(verdict = 'accepted', coalesce(fields['event_id'], 'unknown'), NULL) AS event_id,
       if(verdict = 'accepted', written_date, NULL) AS folder_date,
       folder_date + to_hours(('0' || piece['h'])::INT) + to_minutes(('0' || piece['m'])::INT)
           + to_seconds(('0' || piece['s'])::INT) + to_microseconds(rpad(piece['fraction'], 6, '0')::INT)
           + to_minutes((('0' || piece['offset_h'])::INT * 60 + ('0' || piece['offset_m'])::INT) * if(piece['sign'] = '-', 1, -1))
           AS occurred_at,
       if(types['price'] IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(fields['price'] AS DOUBLE), NULL) AS price
FROM timed
