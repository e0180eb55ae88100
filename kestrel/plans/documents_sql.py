"""Reference SQL for the text jobs, in DuckDB's dialect over a ``documents`` view."""

COUNT_LINES_CONTAINING_SQL = """WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
SELECT CAST(count(*) FILTER (WHERE contains(line, 'a')) AS BIGINT) AS lines_with_a,
       CAST(count(*) FILTER (WHERE contains(line, 'b')) AS BIGINT) AS lines_with_b FROM lines"""
