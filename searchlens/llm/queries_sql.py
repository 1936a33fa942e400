"""DuckDB reference queries for the corpus jobs, where expressible in SQL. They read views named after the input tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_WORDS_SQL = _WORDS_SQL.format(_ASCII_LOWER_SQL.format("text"))

NEAR_DUPLICATES = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
        FROM (SELECT doc_id, {_LOWER_WORDS_SQL} AS w FROM documents) WHERE len(w) > 0
    ), sizes AS (
        SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
    ), links AS (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
              FROM shingles a JOIN shingles b USING (s) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n + b.n - shared)
    ), reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
    )
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

# The ``language_model_scores`` columns that do not depend on learned weights. Requires ``folds`` (doc_id, held_out).
UNIGRAM_BASE_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS_SQL}, ' ')) AS token
        FROM documents JOIN folds USING (doc_id)
    ), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
    totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n"""

# The ``repetition_verdicts`` columns that can be computed without a suffix array.
REPETITION_COUNTS = f"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS w,
               [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF len({_WORDS_SQL.format("l")}) > 0] AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, unnest(range(1, len(w) - 3)) AS i, unnest([w[i:i + 4] FOR i IN range(1, len(w) - 3)]) AS five
        FROM texts
    ), covered AS (
        SELECT doc_id, count(DISTINCT i + step) AS n
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) steps(step) GROUP BY ALL
    )
    SELECT doc_id, len(w) AS n_words, coalesce(list_sum([length(x) FOR x IN w]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)"""

ARCHIVE_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
               CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END
                   AS refers_to
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
           refers_to, true AS digest_ok
    FROM payloads"""

# The most specific ``url_verdicts`` rule that matches each page, and its action.
MATCHING_URL_RULES = f"""
    WITH rules(action, domain, prefix) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
               ('allow', 'org', '/fr/')
    ), urls AS (
        SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
           arg_max(action, length(domain || prefix)) AS action
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix) GROUP BY ALL"""

WORD_OCCURRENCES = f"""
    SELECT doc_id, unnest(regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, '[a-z\u00c0-\u00ff]+')) AS word
    FROM documents"""


def build_variant_groups_sql(occurrences_sql: str) -> str:
    """Build the reference query for ``group_variants``. Words are neighbours if they match after masking or deleting one letter."""
    return f"""
        WITH RECURSIVE words AS (
            SELECT word, count(*) AS n FROM ({occurrences_sql}) WHERE length(word) >= 7 GROUP BY ALL HAVING n >= 2
        ), cuts AS (
            SELECT word, n, word[:i - 1] AS head, word[i + 1:] AS tail
            FROM (SELECT *, unnest(range(1, length(word) + 1)) AS i FROM words)
        ), shortened AS (
            SELECT a.word, a.n, b.word AS other, b.n AS other_n FROM cuts a JOIN words b ON b.word = head || tail
        ), near AS (
            SELECT a.word, b.word AS other, b.n AS other_n
            FROM cuts a JOIN cuts b USING (head, tail) WHERE a.word <> b.word
            UNION SELECT word, other, other_n FROM shortened UNION SELECT other, word, n FROM shortened
        ), forms AS (
            SELECT word, n, count(other) AS n_near, max(other_n) FILTER (other_n >= 10 * n) AS form_n,
                   first(other ORDER BY other_n DESC, other) FILTER (other_n >= 10 * n) AS form
            FROM words LEFT JOIN near USING (word) GROUP BY ALL
        ), chains AS (
            SELECT word, word AS root, form FROM forms
            UNION ALL SELECT c.word, f.word, f.form FROM chains c JOIN forms f ON f.word = c.form
        )
        SELECT word, forms.form, root, n, n_near, form_n
        FROM forms JOIN chains USING (word) WHERE chains.form IS NULL"""


SPELLING_VARIANTS = build_variant_groups_sql(WORD_OCCURRENCES)

# Expected output of ``nearest_embeddings`` with a relaxation factor of 1.
EXACT_NEAREST_EMBEDDINGS = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v) AS score
          FROM usable q JOIN usable c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
    QUALIFY rank <= 20"""
