-- Word counts over all lines of the station notes.
WITH words AS (
  SELECT file_name, unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> '')
SELECT word, count(*) AS count FROM words GROUP BY word
