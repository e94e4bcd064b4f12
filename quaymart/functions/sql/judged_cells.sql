-- Each row of `cells` (place, field, cell) with its clean value as text, and its fault.
SELECT
    place,
    field,
    trim(cell, ' ') AS bare,
    cell IS NULL OR lower(bare) IN ('', 'none', 'nan', 'nat') AS is_missing,
    regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
    if(field = 'imo', regexp_replace(cell, '^(\d+)\.0$', '\1'), cell) AS whole_text,
    CASE
        WHEN is_missing THEN NULL
        WHEN kind = 'TEXT' AND length(whole_text) <= max_length THEN whole_text
        WHEN kind = 'FLAG' AND lower(bare) IN ('true', 't', 'yes', 'y', '1') THEN 'true'
        WHEN kind = 'FLAG' AND lower(bare) IN ('false', 'f', 'no', 'n', '0') THEN 'false'
        WHEN kind = 'TIME' AND regexp_full_match(
            bare, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?'
        ) THEN try_cast(regexp_replace(bare, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)::VARCHAR
        WHEN NOT is_number THEN NULL
        WHEN kind = 'KEY' THEN try_cast(trunc(try_cast(bare AS DECIMAL(38, 18))) AS BIGINT)::VARCHAR
        WHEN kind = 'COUNT' THEN try_cast(trunc(try_cast(bare AS DECIMAL(38, 18))) AS INTEGER)::VARCHAR
        WHEN field = 'delay_weight' THEN try_cast(bare AS DECIMAL(10, 4))::VARCHAR
        WHEN kind = 'MEASURE' THEN try_cast(bare AS DECIMAL(10, 2))::VARCHAR
    END AS clean,
    CASE
        WHEN is_missing THEN if(field = 'call_key', 'null_call_key', NULL)
        WHEN clean IS NOT NULL OR NOT can_refuse THEN NULL
        WHEN kind = 'TEXT' THEN 'varchar_overflow'
        WHEN kind = 'MEASURE' AND is_number THEN 'decimal_overflow'
        ELSE 'bad_type'
    END AS fault
FROM cells
JOIN (VALUES {{field_traits}}) AS traits (field, kind, max_length, can_refuse) USING (field)
