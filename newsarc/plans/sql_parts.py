"""DuckDB SQL fragments for the SQL restatements that the tests compare the analyses with.

Each fragment is a template over ``{x}``, the column it reads, and restates one of
the archive's readings in DuckDB's dialect.
"""

# Month of the lenient date-time reading, in UTC.
LENIENT_MONTH = r"""(CASE
  WHEN regexp_full_match(trim({x}), '\d{{4}}(-\d{{1,2}}(-\d{{1,2}})?)?([T ]\d{{1,2}}:\d{{1,2}}(:\d{{1,2}}(\.\d+)?)?)?')
  THEN month(try_strptime(
         regexp_extract(trim({x}), '^(\d{{4}})', 1) || '-' ||
         coalesce(nullif(regexp_extract(trim({x}), '^\d{{4}}-(\d{{1,2}})', 1), ''), '1') || '-' ||
         coalesce(nullif(regexp_extract(trim({x}), '^\d{{4}}-\d{{1,2}}-(\d{{1,2}})', 1), ''), '1'),
         '%Y-%m-%d'))
  WHEN regexp_full_match(trim({x}), '\d{{4}}-\d{{1,2}}-\d{{1,2}}[T ]\d{{1,2}}:\d{{1,2}}:\d{{1,2}}[+-]\d{{2}}:\d{{2}}')
  THEN month(timezone('UTC', try_strptime(replace(trim({x}), ' ', 'T'), '%Y-%m-%dT%H:%M:%S%z')))
END)"""

# Strict date: exactly yyyy-MM-dd and a real date.
STRICT_DATE = r"""(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}')
  THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"""

# Repaired date: exactly yyyy-M-d (one- or two-digit month and day) and a real date.
REPAIRED_DATE = r"""(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}')
  THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"""

# Byline first name: cut before the first space, trimmed, lower-cased.
FIRST_NAME = "lower(trim(split_part({x}, ' ', 1)))"

# Trailing run of ASCII letters of a host name.
SUFFIX = "regexp_extract({x}, '([a-zA-Z]+)$', 1)"

# The name lexicon reduced to one label per normalised name.
NAME_LEXICON_CTE = """lex_votes AS (
  SELECT lower(trim(name)) AS name, gender, count(*) AS votes FROM name_genders GROUP BY ALL),
lex AS (
  SELECT name, gender, rows FROM (
    SELECT name, gender, sum(votes) OVER (PARTITION BY name) AS rows,
           row_number() OVER (PARTITION BY name ORDER BY votes DESC, gender ASC NULLS LAST) AS rn
    FROM lex_votes) WHERE rn = 1)"""

# Male/female ratio rounded half-up to two decimals, NULL without female rows.
RATIO = "CAST((200 * {m} + {f}) // (2 * nullif({f}, 0)) AS DOUBLE) / 100.0"

# Topic terms: lower-cased code and term, blank terms dropped.
TERMS_CTE = r"""terms AS (
  SELECT DISTINCT lower(country_code) AS language, lower(translation) AS term
  FROM term_lexicon WHERE regexp_replace(translation, '\s', '', 'g') <> '')"""


def fill(template: str, **cols: str) -> str:
    return template.format(**cols)
