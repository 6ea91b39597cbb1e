-- Word counts per notes file.
WITH words AS (
  SELECT file_name, unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> '')
SELECT file_name, word, count(*) AS count FROM words GROUP BY file_name, word
