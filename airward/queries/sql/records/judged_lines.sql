SELECT
    *,
    string_split(line_text, ',') AS fields,
    CASE
        WHEN NOT regexp_matches(line_text, '^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12},') THEN 'no_id'
        WHEN len(fields) < 17 THEN 'too_few'
        WHEN len(fields) > 17 THEN 'too_many'
        ELSE 'accepted'
    END AS verdict,
    regexp_extract(fields[17], ' ([A-Za-z .''-]+) ([A-Z]{2}) ([0-9]{5}) US$', ['city', 'state', 'zip']) AS loose,
    regexp_extract(
        fields[17],
        '(?s)^.+? ((?:(?:New|North|South|East|West|Fall|Great) )?[A-Z][a-z]+) MA ([0-9]{5}) US$',
        ['city', 'zip']
    ) AS tight
FROM patient_lines
