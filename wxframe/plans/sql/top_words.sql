-- Twenty most frequent words, ties at the cut included.
WITH words AS (
  SELECT file_name, unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> ''),
c AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT word, count, rank FROM (
  SELECT word, count, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 20
