-- One 'word: count' line per distinct word.
WITH words AS (
  SELECT file_name, unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> '')
SELECT word || ': ' || CAST(count(*) AS VARCHAR) AS value FROM words GROUP BY word
