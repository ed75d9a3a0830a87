-- Prepared SMS export: phone key, card digits and operation time read from the text.
WITH sms AS (
    SELECT source_file, row_no, right(phone, 10) AS phone, text,
           nullif(regexp_extract(text, '[0-9]+'), '') AS card_fragment,
           coalesce(
               try_strptime(substr(f, 7, 4) || '-' || substr(f, 4, 2) || '-' || substr(f, 1, 2) || ' ' || substr(f, 12, 8), '%Y-%m-%d %H:%M:%S'),
               try_strptime('2023-' || substr(s, 4, 2) || '-' || substr(s, 1, 2) || ' ' || substr(s, 7, 8), '%Y-%m-%d %H:%M:%S')
           ) AS sent_at
    FROM (
        SELECT *, nullif(regexp_extract(text, '([0-9]{2}\.[0-9]{2}\.[0-9]{4}[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][0-9]{2}:[0-9]{2}:[0-9]{2})|([0-9]{2}\.[0-9]{2}[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][0-9]{2}:[0-9]{2}:[0-9]{2})', 1), '') AS f,
                  nullif(regexp_extract(text, '([0-9]{2}\.[0-9]{2}\.[0-9]{4}[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][0-9]{2}:[0-9]{2}:[0-9]{2})|([0-9]{2}\.[0-9]{2}[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][0-9]{2}:[0-9]{2}:[0-9]{2})', 2), '') AS s
        FROM sms_log
    )
)
SELECT * FROM sms
