"""Reference SQL for the review-table jobs, in DuckDB's dialect.

Each constant states, over tables registered as views under their own names
(``reviews``, ``stop_words``), what one job in :mod:`termsift.plans.reviews`
returns. The tests run them in DuckDB and compare with Spark. They are written
independently of the DataFrame code: documents get a row number, terms are
unnested and deduplicated per document, and counts are plain GROUP BYs.

DuckDB lower-cases two letters differently from Spark (and Python): the
capital dotted I (Spark gives "i" plus a combining dot) and a word-final
capital sigma (Spark gives the final form). The SQL rewrites both before
calling ``lower`` so the two engines agree.
"""

from __future__ import annotations

# Delimiter classes of the tokenizer profiles, as RE2 patterns inside SQL
# string literals (the single quote is doubled).
_STANDARD = r"""[()\[\]{}.!?,;:+=\-_"''`~#@&*%€$§/\\0-9\t-\r\x1c-\x1f\x85\p{Z}]+"""
_SPACE_TAB = r"""[()\[\]{}.!?,;:+=\-_"''`~#@&*%€$§/\\ \t\p{Nd}]+"""
_EDGE_SPACE = r"""^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$"""


def _lower(x: str) -> str:
    """Full Unicode lower-casing as Spark does it, for the two letters where DuckDB differs."""
    step1 = f"regexp_replace({x}, 'İ', 'i̇', 'g')"
    step2 = rf"regexp_replace({step1}, 'Σ([.''’:]*\p{{L}})', 'σ\1', 'g')"
    step3 = rf"regexp_replace({step2}, '(\p{{L}})Σ', '\1ς', 'g')"
    return f"lower({step3})"


_STOP = f"""stop AS (
  SELECT DISTINCT {_lower(f"regexp_replace(word, '{_EDGE_SPACE}', '', 'g')")} AS word FROM stop_words
)"""


def _docs(label: str = "category", text: str = "review_text", keep_empty: bool = False, extra: str = "") -> str:
    empty = "" if keep_empty else f" AND {text} <> '' AND CAST({label} AS VARCHAR) <> ''"
    return f"""docs AS (
  SELECT row_number() OVER () AS doc, {label} AS label, {text} AS text{extra}
  FROM reviews WHERE {label} IS NOT NULL AND {text} IS NOT NULL{empty}
)"""


def _pieces_standard(extra: str = "") -> str:
    return f"""pieces AS (
  SELECT doc, label{extra}, unnest(regexp_split_to_array(text, '{_STANDARD}')) AS piece FROM docs
),
toks AS (
  SELECT doc, label{extra}, {_lower("piece")} AS term FROM pieces WHERE length(piece) >= 2
)"""


def _pieces_space_tab() -> str:
    return f"""toks AS (
  SELECT doc, label, term FROM (
    SELECT doc, label, unnest(regexp_split_to_array({_lower("text")}, '{_SPACE_TAB}')) AS term FROM docs
  ) WHERE term <> ''
)"""


def _chain(
    docs: str, profile: str = "standard", stop: bool = True, d_formula: str = "textbook", doc_terms: str | None = None
) -> str:
    pieces = _pieces_standard() if profile == "standard" else _pieces_space_tab()
    stop_filter = "WHERE term NOT IN (SELECT word FROM stop WHERE word <> '')" if stop else ""
    doc_terms = doc_terms or f"doc_terms AS (SELECT DISTINCT doc, label, term FROM toks {stop_filter})"
    d = "n - a - b - c" if d_formula == "textbook" else "n - (a - b - c)"
    return f"""WITH {_STOP},
{docs},
{pieces},
{doc_terms},
pairs AS (SELECT term, label, count(*) AS a FROM doc_terms GROUP BY term, label),
per_term AS (SELECT term, sum(a) AS n_term FROM pairs GROUP BY term),
per_label AS (SELECT label, count(*) AS n_category FROM docs GROUP BY label),
total AS (SELECT count(*) AS n FROM docs),
cells AS (
  SELECT p.term, p.label, t.n AS n, pt.n_term, pl.n_category, p.a,
         pt.n_term - p.a AS b, pl.n_category - p.a AS c
  FROM pairs p JOIN per_term pt USING (term) JOIN per_label pl USING (label), total t
),
cont AS (SELECT *, {d} AS d FROM cells),
scores AS (
  SELECT term, label, a, b, c, d,
    CASE WHEN (a + b)::DOUBLE * (a + c)::DOUBLE * (b + d)::DOUBLE * (c + d)::DOUBLE <> 0 THEN
      n::DOUBLE * (a::HUGEINT * d - b::HUGEINT * c)::DOUBLE * (a::HUGEINT * d - b::HUGEINT * c)::DOUBLE
      / ((a + b)::DOUBLE * (a + c)::DOUBLE * (b + d)::DOUBLE * (c + d)::DOUBLE)
    END AS chi2
  FROM cont
),
ranked AS (
  SELECT label, row_number() OVER (PARTITION BY label ORDER BY chi2 DESC, term ASC) AS rank, term, chi2
  FROM scores WHERE chi2 IS NOT NULL
),
top AS (SELECT label, rank, term, chi2 FROM ranked WHERE rank <= 75)"""


_BASE = _chain(_docs())


def _top(chain: str, label: str = "category") -> str:
    return f"{chain}\nSELECT label AS {label}, rank::BIGINT AS rank, term, chi2 FROM top"


TOP_TERMS_PER_CATEGORY = _top(_BASE)
TOP_TERMS_AS_WRITTEN = _top(_chain(_docs(), d_formula="as_written"))
TOP_TERMS_KEEP_EMPTY = _top(_chain(_docs(keep_empty=True)))
TOP_TERMS_SPACE_TAB = _top(_chain(_docs(), profile="space_tab"))
TOP_TERMS_WITHOUT_STOP_LIST = _top(_chain(_docs(), stop=False))
SUMMARY_TOP_TERMS = _top(_chain(_docs(text="summary")))
TOP_TERMS_BY_RATING = _top(_chain(_docs(label="rating")), label="rating")
TOP_TERMS_BY_PRODUCT = _top(_chain(_docs(label="product_id")), label="product_id")

TOP_TERMS_DEDUPLICATED = _top(
    _chain(
        """docs AS (
  SELECT row_number() OVER () AS doc, category AS label, review_text AS text
  FROM (SELECT DISTINCT review_id, category, review_text FROM reviews)
  WHERE category IS NOT NULL AND review_text IS NOT NULL AND category <> '' AND review_text <> ''
)"""
    )
)

TOP_POSITIVE_TERMS = (
    _BASE
    + """,
pos AS (
  SELECT label, row_number() OVER (PARTITION BY label ORDER BY chi2 DESC, term ASC) AS rank, term, chi2
  FROM scores WHERE chi2 IS NOT NULL AND a::HUGEINT * d > b::HUGEINT * c
)
SELECT label AS category, rank::BIGINT AS rank, term, chi2 FROM pos WHERE rank <= 75"""
)

REVIEW_DOCUMENTS = """SELECT review_id, category, review_text FROM reviews
WHERE category IS NOT NULL AND review_text IS NOT NULL AND category <> '' AND review_text <> ''"""

CATEGORY_DOC_COUNT = (
    _BASE + "\nSELECT label AS category, n_category::BIGINT AS n_category FROM per_label"
)
TOTAL_DOC_COUNT = _BASE + "\nSELECT n::BIGINT AS n FROM total"
CATEGORY_DOC_FREQUENCY = _BASE + "\nSELECT term, label AS category, a::BIGINT AS a FROM pairs"
TERM_DOC_FREQUENCY = _BASE + "\nSELECT term, n_term::BIGINT AS n_term FROM per_term"

COUNT_TABLE = (
    _BASE
    + """
SELECT 'pair' AS kind, term, label AS category, a::BIGINT AS count FROM pairs
UNION ALL SELECT 'term', term, NULL, n_term::BIGINT FROM per_term
UNION ALL SELECT 'category', NULL, label, n_category::BIGINT FROM per_label
UNION ALL SELECT 'total', NULL, NULL, n::BIGINT FROM total"""
)

CONTINGENCY_TABLE = (
    _BASE
    + """
SELECT term, label AS category, n::BIGINT AS n, n_term::BIGINT AS n_term, n_category::BIGINT AS n_category,
       a::BIGINT AS a, b::BIGINT AS b, c::BIGINT AS c, d::BIGINT AS d FROM cont"""
)

CHI_SQUARE_SCORES = _BASE + "\nSELECT term, label AS category, chi2 FROM scores"
CHI_SQUARE_SCORES_AS_WRITTEN = (
    _chain(_docs(), d_formula="as_written") + "\nSELECT term, label AS category, chi2 FROM scores"
)

TERM_FREQUENCY = (
    _BASE
    + """
SELECT label AS category, term, count(*)::BIGINT AS tf
FROM toks WHERE term NOT IN (SELECT word FROM stop WHERE word <> '')
GROUP BY label, term"""
)

REVIEW_TERMS = """WITH """ + _STOP + """,
docs AS (
  SELECT review_id AS doc, category AS label, review_text AS text FROM reviews
  WHERE category IS NOT NULL AND review_text IS NOT NULL AND category <> '' AND review_text <> ''
),
""" + _pieces_standard() + """
SELECT DISTINCT doc AS review_id, term FROM toks WHERE term NOT IN (SELECT word FROM stop WHERE word <> '')"""

REVIEW_TOKENS_SPACE_TAB = f"""WITH one AS (SELECT DISTINCT review_id, review_text FROM reviews WHERE review_text IS NOT NULL),
pieces AS (
  SELECT review_id, unnest(regexp_split_to_array({_lower("review_text")}, '{_SPACE_TAB}')) AS token,
         generate_subscripts(regexp_split_to_array({_lower("review_text")}, '{_SPACE_TAB}'), 1) AS i
  FROM one
)
SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY i)::BIGINT AS pos, token
FROM pieces WHERE token <> ''"""

_FMT = "printf('%.6f', floor(chi2 * 1000000.0 + 0.5) / 1000000.0)"

CATEGORY_LINES = (
    _BASE
    + f"""
SELECT label AS category,
       label || ' ' || string_agg(term || ':' || {_FMT}, ' ' ORDER BY rank) AS line
FROM top GROUP BY label"""
)

MERGED_DICTIONARY = (
    _BASE
    + """
SELECT coalesce(string_agg(term, ' ' ORDER BY term), '') AS dictionary, count(term)::BIGINT AS n_terms FROM top"""
)

MERGED_DICTIONARY_DISTINCT = (
    _BASE
    + """
SELECT coalesce(string_agg(term, ' ' ORDER BY term), '') AS dictionary, count(term)::BIGINT AS n_terms
FROM (SELECT DISTINCT term FROM top)"""
)

REPORT_LINES = (
    _BASE
    + f""",
lines AS (
  SELECT label, label || ' ' || string_agg(term || ':' || {_FMT}, ' ' ORDER BY rank) AS line
  FROM top GROUP BY label
)
SELECT row_number() OVER (ORDER BY label)::BIGINT AS line_no, line FROM lines
UNION ALL
SELECT (SELECT count(*) FROM lines)::BIGINT + 1, coalesce(string_agg(term, ' ' ORDER BY term), '') FROM top"""
)

REVIEW_FEATURE_VECTORS = (
    _BASE
    + f""",
dictionary AS (SELECT term, row_number() OVER (ORDER BY term) AS number FROM (SELECT DISTINCT term FROM top)),
own AS (
  SELECT DISTINCT review_id, category AS label, unnest(regexp_split_to_array(review_text, '{_STANDARD}')) AS piece
  FROM reviews WHERE category <> '' AND review_text <> ''
),
used AS (
  SELECT DISTINCT review_id, number FROM (SELECT review_id, {_lower("piece")} AS term FROM own WHERE length(piece) >= 2)
  JOIN dictionary USING (term)
)
SELECT r.review_id, r.category, coalesce(string_agg(number::VARCHAR, ' ' ORDER BY number), '') AS features
FROM (SELECT DISTINCT review_id, category FROM reviews WHERE category <> '' AND review_text <> '') r
LEFT JOIN used USING (review_id) GROUP BY r.review_id, r.category"""
)

SHARED_SELECTED_TERMS = (
    _BASE
    + """
SELECT term, count(*)::BIGINT AS n_categories FROM top GROUP BY term HAVING count(*) >= 2"""
)

CATEGORY_OVERLAP = (
    _BASE
    + """,
sizes AS (SELECT label, count(*) AS size FROM top GROUP BY label),
shared AS (
  SELECT x.label AS c1, y.label AS c2, count(*) AS shared
  FROM top x JOIN top y ON x.term = y.term AND x.label < y.label GROUP BY x.label, y.label
)
SELECT c1 AS category_1, c2 AS category_2, shared::BIGINT AS shared,
       shared::DOUBLE / (s1.size + s2.size - shared) AS jaccard
FROM shared JOIN sizes s1 ON s1.label = c1 JOIN sizes s2 ON s2.label = c2"""
)

TERM_BEST_CATEGORY = (
    _BASE
    + """,
best AS (
  SELECT term, label, chi2, row_number() OVER (PARTITION BY term ORDER BY chi2 DESC, label ASC) AS r
  FROM scores WHERE chi2 IS NOT NULL
)
SELECT b.term, b.label AS best_category, b.chi2, pt.n_term::BIGINT AS n_term
FROM best b JOIN per_term pt USING (term) WHERE r = 1"""
)

CORPUS_PROFILE = (
    _BASE
    + """,
kept AS (SELECT doc, label, term FROM toks WHERE term NOT IN (SELECT word FROM stop WHERE word <> '')),
per_doc AS (
  SELECT d.doc, d.label, count(k.term) AS occ FROM docs d LEFT JOIN kept k USING (doc) GROUP BY d.doc, d.label
)
SELECT pd.label AS category, count(*)::BIGINT AS documents, count(*) FILTER (WHERE occ = 0)::BIGINT AS empty_documents,
       (SELECT count(*) FROM pairs p WHERE p.label = pd.label)::BIGINT AS distinct_terms,
       sum(occ)::BIGINT AS occurrences
FROM per_doc pd GROUP BY pd.label"""
)


def _per_period(unit: str) -> str:
    """All ranks within each calendar month or quarter."""
    return (
        "WITH "
        + _STOP
        + f""",
docs AS (
  SELECT row_number() OVER () AS doc, category AS label, review_text AS text,
         date_trunc('{unit}', CAST(timezone('UTC', review_time) AS DATE)) AS period
  FROM reviews WHERE category IS NOT NULL AND review_text IS NOT NULL AND category <> '' AND review_text <> ''
),
{_pieces_standard(", period")},
doc_terms AS (SELECT DISTINCT doc, period, label, term FROM toks WHERE term NOT IN (SELECT word FROM stop WHERE word <> '')),
pairs AS (SELECT period, term, label, count(*) AS a FROM doc_terms GROUP BY ALL),
per_term AS (SELECT period, term, sum(a) AS n_term FROM pairs GROUP BY ALL),
per_label AS (SELECT period, label, count(*) AS n_category FROM docs GROUP BY ALL),
total AS (SELECT period, count(*) AS n FROM docs GROUP BY ALL),
cont AS (
  SELECT p.period, p.term, p.label, t.n, p.a, pt.n_term - p.a AS b, pl.n_category - p.a AS c,
         t.n - p.a - (pt.n_term - p.a) - (pl.n_category - p.a) AS d
  FROM pairs p JOIN per_term pt USING (period, term) JOIN per_label pl USING (period, label) JOIN total t USING (period)
),
scores AS (
  SELECT period, term, label,
    CASE WHEN (a + b)::DOUBLE * (a + c)::DOUBLE * (b + d)::DOUBLE * (c + d)::DOUBLE <> 0 THEN
      n::DOUBLE * (a::HUGEINT * d - b::HUGEINT * c)::DOUBLE * (a::HUGEINT * d - b::HUGEINT * c)::DOUBLE
      / ((a + b)::DOUBLE * (a + c)::DOUBLE * (b + d)::DOUBLE * (c + d)::DOUBLE)
    END AS chi2
  FROM cont
),
ranked AS (
  SELECT period, label, row_number() OVER (PARTITION BY period, label ORDER BY chi2 DESC, term) AS rank, term, chi2
  FROM scores WHERE chi2 IS NOT NULL
)"""
    )


TOP_TERMS_PER_MONTH = (
    _per_period("month")
    + """
SELECT CAST(period AS DATE) AS month, label AS category, rank::BIGINT AS rank, term, chi2 FROM ranked WHERE rank <= 75"""
)

TERM_CATEGORY_TREND = (
    _per_period("quarter")
    + """,
rises AS (
  SELECT l.period, l.label, l.term, e.rank AS previous_rank, l.rank, e.rank - l.rank AS rise
  FROM ranked l JOIN ranked e ON e.label = l.label AND e.term = l.term AND e.period + INTERVAL 3 MONTH = l.period
  WHERE e.rank > l.rank
),
placed AS (SELECT *, row_number() OVER (PARTITION BY period, label ORDER BY rise DESC, term) AS position FROM rises)
SELECT CAST(period AS DATE) AS quarter, label AS category, position::BIGINT AS position, term,
       previous_rank::BIGINT AS previous_rank, rank::BIGINT AS rank, rise::BIGINT AS rise
FROM placed WHERE position <= 75"""
)

LOAD_STOP_LIST = "WITH " + _STOP + "\nSELECT word FROM stop WHERE word <> ''"

LABEL_VARIANTS = (
    f"""WITH per_label AS (
  SELECT category AS label, count(*) AS documents FROM reviews
  WHERE category IS NOT NULL AND review_text IS NOT NULL AND category <> '' AND review_text <> ''
  GROUP BY category
),
keyed AS (
  SELECT {_lower(f"regexp_replace(label, '{_EDGE_SPACE}', '', 'g')")} AS label_key, label, documents FROM per_label
)
SELECT label_key, label, documents::BIGINT AS documents, variants::BIGINT AS variants
FROM (SELECT *, count(*) OVER (PARTITION BY label_key) AS variants FROM keyed) WHERE variants > 1"""
)

# Words in text order without stop words, then every two and three neighbours.
_WORDS = f"""split AS (SELECT doc, label, regexp_split_to_array(text, '{_STANDARD}') AS parts FROM docs),
ordered AS (SELECT doc, label, unnest(parts) AS piece, generate_subscripts(parts, 1) AS pos FROM split),
placed AS (
  SELECT doc, label, term, row_number() OVER (PARTITION BY doc ORDER BY pos) AS i
  FROM (SELECT doc, label, pos, {_lower("piece")} AS term FROM ordered WHERE length(piece) >= 2)
  WHERE term NOT IN (SELECT word FROM stop WHERE word <> '')
)"""

TOP_PHRASES_PER_CATEGORY = (
    _chain(
        _docs(),
        doc_terms=_WORDS
        + """,
doc_terms AS (
  SELECT a.doc, a.label, a.term || ' ' || b.term AS term FROM placed a JOIN placed b ON b.doc = a.doc AND b.i = a.i + 1
  UNION
  SELECT a.doc, a.label, a.term || ' ' || b.term || ' ' || c.term
  FROM placed a JOIN placed b ON b.doc = a.doc AND b.i = a.i + 1 JOIN placed c ON c.doc = a.doc AND c.i = a.i + 2
)""",
    )
    + "\nSELECT label AS category, rank::BIGINT AS rank, term AS phrase, chi2 FROM top"
)

SIMILAR_REVIEWS = (
    "WITH "
    + _STOP
    + """,
docs AS (
  SELECT DISTINCT review_id AS doc, category AS label, review_text AS text
  FROM reviews WHERE category <> '' AND review_text <> ''
),
"""
    + _WORDS
    + """,
counted AS (SELECT doc, term, count(*) AS tf FROM placed GROUP BY doc, term),
rarity AS (SELECT term, ln((SELECT count(*) FROM docs)::DOUBLE / count(*)) AS idf FROM counted GROUP BY term),
weighted AS (SELECT doc, term, tf * idf AS w FROM counted JOIN rarity USING (term) WHERE idf > 0),
norms AS (SELECT doc, sqrt(sum(w * w)) AS norm FROM weighted GROUP BY doc)
SELECT a.doc AS review_id_1, b.doc AS review_id_2, sum(a.w * b.w) / any_value(x.norm * y.norm) AS similarity
FROM weighted a JOIN weighted b ON a.term = b.term AND a.doc < b.doc
JOIN norms x ON x.doc = a.doc JOIN norms y ON y.doc = b.doc
GROUP BY a.doc, b.doc HAVING sum(a.w * b.w) / any_value(x.norm * y.norm) >= 0.8"""
)

TERM_COUNT_CUBE = (
    "WITH "
    + _STOP
    + ",\n"
    + _docs(extra=", rating, date_trunc('month', CAST(timezone('UTC', review_time) AS DATE)) AS month")
    + ",\n"
    + _pieces_standard(", rating, month")
    + """,
used AS (
  SELECT DISTINCT doc, label AS category, rating, CAST(month AS DATE) AS month, term
  FROM toks WHERE term NOT IN (SELECT word FROM stop WHERE word <> '')
)
SELECT term,
  concat_ws(',',
    CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(rating) = 0 THEN 'rating' END,
    CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
  category, rating, month, count(*)::BIGINT AS documents
FROM used GROUP BY GROUPING SETS ((term), (term, category), (term, rating), (term, month), (term, category, rating),
  (term, category, month), (term, rating, month), (term, category, rating, month))
HAVING count(*) >= 10"""
)

PRECEDING_REVIEW = """WITH r AS (SELECT DISTINCT review_id, product_id, rating, review_time, ingested_at FROM reviews),
earlier AS (
  SELECT r.review_id, p.review_id AS preceding_id, p.rating AS preceding_rating,
         row_number() OVER (PARTITION BY r.review_id ORDER BY p.ingested_at DESC, p.review_id) AS place
  FROM r JOIN r p ON p.product_id = r.product_id AND p.review_id <> r.review_id AND p.ingested_at <= r.review_time
)
SELECT r.review_id, r.product_id, r.rating, preceding_id, preceding_rating
FROM r LEFT JOIN earlier e ON e.review_id = r.review_id AND place = 1"""


def _bursts(name: str, key: str) -> str:
    return f"""{name}_runs AS (
  SELECT review_id, {key}, written, sum(new) OVER (PARTITION BY {key} ORDER BY written, review_id) AS run FROM (
    SELECT *, CASE WHEN written - lag(written) OVER (PARTITION BY {key} ORDER BY written, review_id) <= INTERVAL 14 DAY THEN 0 ELSE 1 END AS new FROM r
  )
),
{name} AS (
  SELECT * FROM (
    SELECT review_id, {key}, min(written) OVER w AS {name}_from, max(written) OVER w AS {name}_to, count(*) OVER w AS n
    FROM {name}_runs WINDOW w AS (PARTITION BY {key}, run)
  ) WHERE n >= 3
)"""


REVIEW_BURSTS = f"""WITH r AS (
  SELECT DISTINCT review_id, product_id, reviewer_id, CAST(timezone('UTC', review_time) AS TIMESTAMP) AS written FROM reviews
),
{_bursts("product", "product_id")},
{_bursts("reviewer", "reviewer_id")}
SELECT product_id, product_from, product_to, reviewer_id, reviewer_from, reviewer_to, count(*)::BIGINT AS common_reviews
FROM product JOIN reviewer USING (review_id) GROUP BY ALL"""

RELATED_TERMS = (
    _BASE
    + """,
used AS (SELECT doc, term FROM doc_terms WHERE term IN (SELECT term FROM top)),
frequency AS (SELECT term, count(*) AS n_term FROM used GROUP BY term),
met AS (
  SELECT x.term AS t1, y.term AS t2, count(*) AS a
  FROM used x JOIN used y ON x.doc = y.doc AND x.term < y.term GROUP BY x.term, y.term
),
together AS (
  SELECT t1, t2, n, a, f.n_term - a AS b, g.n_term - a AS c, n - f.n_term - g.n_term + a AS d
  FROM met JOIN frequency f ON f.term = t1 JOIN frequency g ON g.term = t2, total
),
likely AS (
  SELECT t1, t2, a, n::DOUBLE * (a::HUGEINT * d - b::HUGEINT * c)::DOUBLE * (a::HUGEINT * d - b::HUGEINT * c)::DOUBLE
    / ((a + b)::DOUBLE * (a + c)::DOUBLE * (b + d)::DOUBLE * (c + d)::DOUBLE) AS chi2
  FROM together WHERE a::HUGEINT * d > b::HUGEINT * c
),
both_ways AS (SELECT t1 AS term, t2 AS other, a, chi2 FROM likely UNION ALL SELECT t2, t1, a, chi2 FROM likely),
placed AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY chi2 DESC, other) AS place FROM both_ways)
SELECT term, place::BIGINT AS rank, other AS related_term, a::BIGINT AS together, chi2 FROM placed WHERE place <= 10"""
)
