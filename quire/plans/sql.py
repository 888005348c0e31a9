"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a query over the input tables registered as views under
their own names.  The test suite runs them in DuckDB and compares the
results with the Spark jobs; they are written for clarity, not speed, and
assemble whole documents where the Spark jobs never do.
"""

# Unicode White_Space as an RE2 character class.
_WS = r"[\t\n\v\f\r\x{85}\p{Z}]"

_TRIM = rf"^{_WS}+|{_WS}+$"

_REGISTER = f"""
SELECT doc_id,
       nullif(regexp_replace(lower(regexp_replace(corpus, '{_TRIM}', '', 'g')), '{_WS}+', '_', 'g'), '') AS party,
       lower(regexp_replace(lang, '{_TRIM}', '', 'g')) AS lang,
       election_year, declared_pages
FROM manifestos
"""

NORMALISED_REGISTER_SQL = f"""
WITH n AS ({_REGISTER})
SELECT doc_id, party, lang, election_year, declared_pages,
       party IS NOT NULL AS usable,
       CASE WHEN party IS NULL THEN 'missing_party' END AS reason
FROM n
"""

CURRENT_LINES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id, line_no ORDER BY ingested_at DESC, line_id DESC) AS rn
  FROM manifesto_lines
), cur AS (
  SELECT doc_id, line_no, line_id, split_part(text, chr(9), 1) AS text, ingested_at
  FROM ranked WHERE rn = 1
)
SELECT c.doc_id, c.line_no, c.line_id, c.text, c.ingested_at
FROM cur c SEMI JOIN manifestos m ON c.doc_id = m.doc_id
WHERE c.text IS NOT NULL AND NOT regexp_full_match(c.text, '{_WS}*')
"""

LATEST_USABLE_LINES_SQL = f"""
WITH usable AS (
  SELECT l.doc_id, l.line_no, l.line_id, split_part(l.text, chr(9), 1) AS text, l.ingested_at
  FROM manifesto_lines l SEMI JOIN manifestos m ON l.doc_id = m.doc_id
  WHERE l.text IS NOT NULL AND NOT regexp_full_match(split_part(l.text, chr(9), 1), '{_WS}*')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id, line_no ORDER BY ingested_at DESC, line_id DESC) AS rn
  FROM usable
)
SELECT doc_id, line_no, line_id, text, ingested_at FROM ranked WHERE rn = 1
"""

TRUSTED_VECTORS_SQL = """
WITH s AS (SELECT word, count(*) AS n FROM word_vectors GROUP BY word)
SELECT v.word, v.vector, CAST(len(v.vector) AS INTEGER) AS dim
FROM word_vectors v JOIN s USING (word)
WHERE s.n = 1 AND v.vector IS NOT NULL AND len(v.vector) = 200 AND list_count(v.vector) = 200
"""

CLEAN_DICTIONARY_SQL = f"""
SELECT DISTINCT dictionary, topic, p AS pattern,
       regexp_matches(p, '[*?]') AS is_glob, contains(p, '_') AS is_phrase
FROM (SELECT dictionary, topic, lower(regexp_replace(pattern, '{_TRIM}', '', 'g')) AS p FROM topic_terms)
WHERE p <> ''
"""

STOP_LEXICON_SQL = f"""
SELECT DISTINCT lexicon, corpus AS party, w AS word
FROM (SELECT lexicon, corpus, lower(regexp_replace(word, '{_TRIM}', '', 'g')) AS w FROM stop_lists)
WHERE w <> ''
"""

ASSEMBLED_DOCUMENTS_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}), reg AS ({_REGISTER})
SELECT c.doc_id, r.party, count(*) AS n_lines, string_agg(c.text, ' ' ORDER BY c.line_no) AS text
FROM cur c JOIN reg r USING (doc_id)
GROUP BY c.doc_id, r.party
"""

PAGES_SQL = f"""
WITH docs AS ({ASSEMBLED_DOCUMENTS_SQL}),
pieces AS (
  SELECT doc_id, party, list_filter(string_split(text, '<pb'), lambda x: x <> '') AS p FROM docs
)
SELECT doc_id, CAST(generate_subscripts(p, 1) AS BIGINT) AS page_no, party, lower(unnest(p)) AS text
FROM pieces
"""

SENTENCES_SQL = f"""
WITH docs AS ({ASSEMBLED_DOCUMENTS_SQL}),
marked AS (
  SELECT doc_id, party,
    regexp_replace(
      regexp_replace(regexp_replace(text, '[\\t\\n\\f\\r\\p{{Z}}]', ' ', 'g'), '([!?][.!?]*) +', '\\1' || chr(10), 'g'),
      '(\\.) +(\\p{{Lu}})', '\\1' || chr(10) || '\\2', 'g') AS t
  FROM docs
), pieces AS (
  SELECT doc_id, party, list_filter(string_split(t, chr(10)), lambda x: NOT regexp_full_match(x, ' *')) AS p
  FROM marked
)
SELECT doc_id, CAST(generate_subscripts(p, 1) AS BIGINT) AS sentence_no, party, lower(unnest(p)) AS text
FROM pieces
"""

CLEANED_PAGES_SQL = f"""
WITH pages AS ({PAGES_SQL})
SELECT doc_id, page_no, party, regexp_replace(text, '[^\\P{{P}}-]|[0-9]| -', '', 'g') AS text FROM pages
"""

PAGE_COUNT_RECONCILIATION_SQL = f"""
WITH docs AS ({ASSEMBLED_DOCUMENTS_SQL}),
found AS (
  SELECT doc_id,
         CAST(len(list_filter(string_split(text, '<pb'), lambda x: x <> '')) AS BIGINT) AS found_pages,
         CAST((length(text) - length(replace(text, '<pb', ''))) / 3 AS BIGINT) AS markers
  FROM docs
), n AS (
  SELECT m.doc_id, m.declared_pages, coalesce(f.found_pages, 0) AS found_pages, coalesce(f.markers, 0) AS markers
  FROM manifestos m LEFT JOIN found f USING (doc_id)
)
SELECT doc_id, declared_pages, found_pages, markers,
       CASE WHEN found_pages = 0 THEN 'no_text'
            WHEN declared_pages IS NULL THEN 'undeclared'
            WHEN declared_pages = found_pages THEN 'match'
            ELSE 'mismatch' END AS status
FROM n
"""

DUPLICATE_LINE_REPORT_SQL = """
WITH r AS (
  SELECT doc_id, line_no, line_id, count(*) AS copies, max(ingested_at) AS ingested_at,
         bool_or(text IS NULL) AS null_text
  FROM manifesto_lines GROUP BY doc_id, line_no, line_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id, line_no ORDER BY ingested_at DESC, line_id DESC) AS rn FROM r
)
SELECT doc_id,
       CAST(sum(copies) AS BIGINT) AS raw_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE rn > 1) AS versions_superseded,
       count(*) FILTER (WHERE rn = 1) AS lines,
       count(*) FILTER (WHERE rn = 1 AND null_text) AS null_text_lines
FROM ranked GROUP BY doc_id
"""
