-- Every delivered line with its fields, still quoted, and what becomes of it.
SELECT
    *,
    list_transform(
        string_split(line_text, ','),
        lambda name: replace(lower(trim(translate(name, '"' || chr(65279), ''), ' ')), ' ', '_')
    ) AS names,
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
    CASE WHEN line_text = '' THEN 'skipped'
         WHEN names[1] = 'dr_no' AND contains(split_part(line_text, ',', 1), '_') THEN 'skipped'
         WHEN len(fields) <> 20 OR array_to_string(fields, ',') <> line_text THEN 'malformed'
         WHEN fields[1] IN ('', '""') THEN 'no_dr_no'
         ELSE 'loaded' END AS outcome
FROM extract_lines
