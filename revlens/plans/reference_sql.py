"""Reference SQL for the jobs whose result SQL can state exactly.

Each constant is a complete DuckDB query over the exported tables,
registered as views under their own names (``reviews``, ``businesses``,
``cuisine_keywords``, ``stop_words``). The tests compare every Spark job with
its reference query on the sample tables. The token rules are the same
regular expressions as ``revlens.functions.text``, written for RE2.
"""

from __future__ import annotations

# ---------------------------------------------------------------- fragments

_SEPARATOR = r'[.]{2,}|--|[;@#$%&?!*()\[\]{}<>"`“”‘’«»„]'
_COMMA = r"[,:]+([^0-9]|$)"
_FUSED = r"(?i)\b(?:(can)(not)|(gon|wan)(na)|(got)(ta)|(gim|lem)(me))\b"
_SPACE = r"[\t\n\x0B\f\r\x85\p{Z}]+"
_STEM = r"(?i)^(.*?)(?:n't|'s|'m|'d|'ll|'re|'ve)?'?[.]?'?$"
_STARS = r"^ *([+-]?[0-9]+)([.][0-9]*)? *$"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _stems(x: str) -> str:
    sep = f"regexp_replace({x}, {_q(_SEPARATOR)}, ' ', 'g')"
    com = f"regexp_replace({sep}, {_q(_COMMA)}, ' \\1', 'g')"
    fus = f"regexp_replace({com}, {_q(_FUSED)}, ' \\1\\3\\5\\7 \\2\\4\\6\\8 ', 'g')"
    return (f"list_transform(regexp_split_to_array({fus}, {_q(_SPACE)}), "
            f"lambda p: regexp_extract(p, {_q(_STEM)}, 1))")


def _words(x: str, stops: str) -> str:
    """Report words of ``x``: all-letter stems not in the list ``stops``."""
    return (f"list_filter({_stems(x)}, lambda w: regexp_full_match(w, '\\p{{L}}+') "
            f"AND NOT list_contains({stops}, w))")


def _stars(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_q(_STARS)}) "
            f"THEN TRY_CAST(regexp_extract({x}, {_q(_STARS)}, 1) AS INTEGER) END")


def _stops(profile: str) -> str:
    """A one-row relation ``(stops)`` holding the profile's stop list."""
    return (f"(SELECT coalesce(list(DISTINCT word), []) AS stops FROM stop_words "
            f"WHERE profile IN ('base', '{profile}'))")


def _keywords(profile: str) -> str:
    return (f"(SELECT DISTINCT cuisine, keyword, position, top_k, label_id "
            f"FROM cuisine_keywords WHERE profile = '{profile}')")


_POLARITY = ("CASE WHEN stars >= 4 THEN 'Positive' WHEN stars <= 2 THEN 'Negative' END")
_LABEL = ("CASE WHEN stars >= 4 THEN 'Positive review' WHEN stars = 3 THEN 'Somewhat Positive' "
          "WHEN stars IS NOT NULL THEN 'Negative review' END")


def _joined(cols: str = "r.*, b.name, b.categories") -> str:
    return (f"(SELECT {cols} FROM reviews r JOIN businesses b "
            f"ON r.business_id = b.business_id)")


def _tagged_rows(profile: str, source: str) -> str:
    """Rows of ``source`` (with raw stars, text, categories) per matching cuisine."""
    return f"""(
  SELECT s.*, k.cuisine, k.top_k, k.label_id, k.position
  FROM (SELECT src.*, {_words('categories', 'sw.stops')} AS cat_tokens
        FROM {source} src, {_stops(profile)} sw) s
  JOIN {_keywords(profile)} k
    ON len(list_filter(s.cat_tokens, lambda t: contains(t, k.keyword))) > 0
)"""


def _polar_rows(profile: str, source: str) -> str:
    """Tagged rows of ``source`` with ``polarity`` and the report ``words`` of their text."""
    return f"""(
  SELECT * FROM (
    SELECT t.* EXCLUDE (cat_tokens), {_POLARITY} AS polarity, {_words('lower(t.text)', 'sw.stops')} AS words
    FROM (SELECT *, {_stars('raw_stars')} AS stars FROM
          (SELECT * EXCLUDE (stars), stars AS raw_stars FROM {_tagged_rows(profile, source)})) t,
         {_stops(profile)} sw
  ) WHERE polarity IS NOT NULL
)"""


def _cuisine_word_counts(profile: str, source: str) -> str:
    return f"""(
  SELECT cuisine, polarity, word, count(*) AS n
  FROM (SELECT cuisine, polarity, unnest(words) AS word FROM {_polar_rows(profile, source)})
  GROUP BY ALL
)"""


def _top_words(profile: str, source: str) -> str:
    return f"""(
  SELECT c.cuisine, c.polarity, c.rank, c.word, c.n FROM (
    SELECT *, row_number() OVER (PARTITION BY cuisine, polarity ORDER BY n DESC, word) AS rank
    FROM {_cuisine_word_counts(profile, source)}
  ) c JOIN {_keywords(profile)} k ON c.cuisine = k.cuisine
  WHERE c.rank <= k.top_k
)"""


def _report_sections(profile: str, source: str) -> str:
    return f"""(
  SELECT (g.rk - 1) * 2 + g.po AS position, g.cuisine || ' ' || g.polarity AS review_type,
         coalesce('[' || string_agg('(''' || t.word || ''', ' || t.n || ')', ', ' ORDER BY t.rank)
                  FILTER (WHERE t.word IS NOT NULL) || ']', '[]') AS top_words
  FROM (SELECT k.cuisine, dense_rank() OVER (ORDER BY k.position, k.cuisine) AS rk, p.polarity, p.po
        FROM {_keywords(profile)} k,
             (VALUES ('Positive', 1), ('Negative', 2)) p(polarity, po)) g
  LEFT JOIN {_top_words(profile, source)} t
    ON t.cuisine = g.cuisine AND t.polarity = g.polarity
  GROUP BY ALL
)"""


def _report_lines(profile: str, source: str) -> str:
    return f"""
SELECT position * 2 - 1 AS line_no, review_type || ':' AS line FROM {_report_sections(profile, source)}
UNION ALL
SELECT position * 2 AS line_no, top_words AS line FROM {_report_sections(profile, source)}
"""


_FULL_JOINED = _joined("r.stars, r.text, b.categories")
_SAMPLE_JOINED = (f"(SELECT r.stars, r.text, b.categories FROM reviews r JOIN businesses b "
                  f"ON r.business_id = b.business_id "
                  f"ORDER BY r.review_id, r.ingested_at, b.categories NULLS FIRST LIMIT 1500)")

# ------------------------------------------------------------------ reports

FULL_TOP_WORDS = f"SELECT * FROM {_top_words('full', _FULL_JOINED)}"

CUISINE_WORD_COUNTS = f"SELECT * FROM {_cuisine_word_counts('full', _FULL_JOINED)}"

FULL_REPORT_LINES = _report_lines("full", _FULL_JOINED)

WORD_COUNTS_TEXT_SINK = (
    "SELECT '(''' || word || ''', ' || n || ')' AS line FROM "
    + _cuisine_word_counts("full", _FULL_JOINED))

REPORT_TABLE = f"SELECT * FROM {_report_sections('full', _FULL_JOINED)}"

SAMPLE_TOP_WORDS = f"SELECT * FROM {_top_words('sample', _SAMPLE_JOINED)}"

SAMPLE_REPORT_LINES = _report_lines("sample", _SAMPLE_JOINED)

# ------------------------------------------------------- prepared and profiles

_WRITTEN_DT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_WRITTEN_D = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_WRITTEN_US = r"[0-9]{2}/[0-9]{2}/[0-9]{4}"


def _written(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, {_q(_WRITTEN_DT)}) THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({x}, {_q(_WRITTEN_D)}) THEN try_strptime({x}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({x}, {_q(_WRITTEN_US)}) THEN try_strptime({x}, '%m/%d/%Y') END")


def _bracketed(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE '[' || array_to_string({x}, ', ') || ']' END"


_REVIEW_COLS = "review_id, user_id, business_id, stars, date, text, useful, funny, cool, ingested_at"
_BUSINESS_COLS = ("business_id, name, neighborhood, address, city, state, postal_code, latitude, "
                  "longitude, stars, review_count, is_open, categories")

REVIEW_BUSINESS_JOIN = """
SELECT r.business_id, r.review_id, r.user_id, r.stars, r.date, r.text, r.ingested_at, b.name, b.categories
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
"""

_RATED = f"""(
  SELECT review_id, ingested_at, stars, text, categories, {_LABEL} AS rating_label FROM (
    SELECT r.review_id, r.ingested_at, {_stars('r.stars')} AS stars, lower(r.text) AS text,
           {_bracketed(_words('b.categories', 'sw.stops'))} AS categories
    FROM reviews r JOIN businesses b ON r.business_id = b.business_id, {_stops('full')} sw)
)"""

RATED_REVIEWS = f"SELECT * FROM {_RATED}"

PARSE_STAR_RATINGS = f"SELECT review_id, ingested_at, stars AS stars_raw, {_stars('stars')} AS stars FROM reviews"

NORMALIZE_BUSINESS_CATEGORIES = f"""
SELECT business_id, categories AS categories_raw, tok AS tokens, {_bracketed('tok')} AS categories
FROM (SELECT b.business_id, b.categories, {_words('b.categories', 'sw.stops')} AS tok
      FROM businesses b, {_stops('full')} sw)
"""

_REVIEW_WORD_TOKENS = f"""(
  SELECT review_id, ingested_at, {_words('lower(text)', 'sw.stops')} AS words
  FROM reviews, {_stops('full')} sw
)"""

REVIEW_WORD_TOKENS = f"SELECT * FROM {_REVIEW_WORD_TOKENS}"

REVIEW_WORDS = f"""
SELECT review_id, ingested_at, generate_subscripts(words, 1) AS pos, unnest(words) AS word
FROM {_REVIEW_WORD_TOKENS}
"""

_JAVA_SPACE = r"[ \t\n\x0B\f\r]"

ML_REVIEW_TOKENS = f"""
SELECT review_id, ingested_at,
       CASE WHEN trimmed = '' AND low <> '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(trimmed, {_q(_JAVA_SPACE)}) END AS tokens
FROM (SELECT review_id, ingested_at, lower(text) AS low,
             regexp_replace(lower(text), {_q(_JAVA_SPACE + '+$')}, '') AS trimmed
      FROM reviews WHERE text IS NOT NULL)
"""

CATEGORY_TOKEN_COUNTS = f"""
WITH bt AS (SELECT b.business_id, unnest(list_distinct({_words('b.categories', 'sw.stops')})) AS token
            FROM businesses b, {_stops('full')} sw),
     rc AS (SELECT business_id, count(*) AS c FROM reviews WHERE business_id IS NOT NULL GROUP BY 1)
SELECT token, count(*) AS n, coalesce(sum(rc.c), 0) AS reviews
FROM bt LEFT JOIN rc ON bt.business_id = rc.business_id GROUP BY token
"""

JOINED_NULL_COUNTS = f"""
SELECT count_if({_stars('r.stars')} IS NULL) AS stars, count_if(r.text IS NULL) AS text,
       count_if(b.categories IS NULL) AS categories
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
"""

REVIEW_STARS_HISTOGRAM = f"""
SELECT {_stars('r.stars')} AS stars, count(*) AS n
FROM reviews r JOIN businesses b ON r.business_id = b.business_id GROUP BY 1
"""

RAW_CATEGORIES_HISTOGRAM = """
SELECT b.categories, count(*) AS n
FROM reviews r JOIN businesses b ON r.business_id = b.business_id GROUP BY 1
"""

REVIEW_NULL_COUNTS = "SELECT " + ", ".join(
    f"count_if({c} IS NULL) AS {c}" for c in _REVIEW_COLS.split(", ")) + " FROM reviews"

BUSINESS_NULL_COUNTS = "SELECT " + ", ".join(
    f"count_if({c} IS NULL) AS {c}" for c in _BUSINESS_COLS.split(", ")) + " FROM businesses"

DESCRIBE_JOINED_COLUMNS = f"""
WITH rated AS {_RATED}
SELECT 'stars' AS "column", count(stars) AS count, avg(stars) AS mean, stddev_samp(stars) AS stddev,
       CAST(min(stars) AS VARCHAR) AS min, CAST(max(stars) AS VARCHAR) AS max FROM rated
UNION ALL
SELECT 'text', count(text), NULL, NULL, min(text), max(text) FROM rated
UNION ALL
SELECT 'categories', count(categories), NULL, NULL, min(categories), max(categories) FROM rated
"""

_DECIMAL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _float(x: str) -> str:
    t = f"regexp_replace({x}, {_q('^' + _JAVA_SPACE + '+|' + _JAVA_SPACE + '+$')}, '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, {_q(_DECIMAL)}) THEN TRY_CAST({t} AS FLOAT) END"


CAST_ALL_FLOAT = f"""
SELECT review_id, ingested_at, CAST(stars AS FLOAT) AS stars, {_float('text')} AS text,
       {_float('categories')} AS categories
FROM {_RATED}
"""

DROP_NULL_ANY = f"""
SELECT * FROM {_RATED} WHERE stars IS NOT NULL AND text IS NOT NULL AND categories IS NOT NULL
"""

DROP_NULL_ALL = f"""
SELECT * FROM {_RATED} WHERE stars IS NOT NULL OR text IS NOT NULL OR categories IS NOT NULL
"""

DISTINCT_TEXT_CATEGORIES = f"SELECT DISTINCT text, categories FROM {_RATED}"

# ---------------------------------------------------------------- analytics

_FULL_JOINED_WIDE = ("(SELECT r.review_id, r.ingested_at, r.business_id, r.stars, r.date, r.text, "
                     "b.categories, b.city, b.state FROM reviews r JOIN businesses b "
                     "ON r.business_id = b.business_id)")

CUISINE_SENTIMENT_COUNTS = f"""
SELECT cuisine, {_LABEL} AS rating_label, count(*) AS n
FROM (SELECT cuisine, {_stars('stars')} AS stars FROM {_tagged_rows('full', _FULL_JOINED_WIDE)})
GROUP BY ALL
"""

CUISINE_COVERAGE = f"""
WITH kw AS {_keywords('full')},
bt AS (SELECT b.business_id, {_words('b.categories', 'sw.stops')} AS toks
       FROM businesses b, {_stops('full')} sw),
bm AS (SELECT kw.cuisine, count(DISTINCT bt.business_id) AS businesses
       FROM bt JOIN kw ON len(list_filter(bt.toks, lambda t: contains(t, kw.keyword))) > 0 GROUP BY 1),
jr AS (SELECT cuisine, count(*) AS reviews, count(*) FILTER (WHERE s >= 4) AS positive, count(*) FILTER (WHERE s <= 2) AS negative
       FROM (SELECT cuisine, {_stars('stars')} AS s FROM {_tagged_rows('full', _FULL_JOINED_WIDE)})
       GROUP BY 1)
SELECT kw.cuisine, coalesce(bm.businesses, 0) AS businesses, coalesce(jr.reviews, 0) AS reviews,
       coalesce(jr.positive, 0) AS positive, coalesce(jr.negative, 0) AS negative
FROM kw LEFT JOIN bm ON kw.cuisine = bm.cuisine LEFT JOIN jr ON kw.cuisine = jr.cuisine
"""

CUISINE_MONTHLY_POLARITY = f"""
SELECT strftime(w, '%Y-%m') AS month, cuisine, polarity, count(*) AS n
FROM (SELECT cuisine, polarity, {_written('date')} AS w FROM {_polar_rows('full', _FULL_JOINED_WIDE)})
WHERE w IS NOT NULL GROUP BY ALL
"""

YEARLY_CUISINE_RATINGS = f"""
SELECT CAST(year(w) AS INTEGER) AS year, cuisine, count(*) AS reviews, avg(s) AS mean_rating
FROM (SELECT cuisine, {_stars('stars')} AS s, {_written('date')} AS w
      FROM {_tagged_rows('full', _FULL_JOINED_WIDE)})
WHERE w IS NOT NULL AND s BETWEEN 1 AND 5 GROUP BY ALL
"""

BUSINESS_RATING_DRIFT = f"""
WITH r AS (SELECT business_id, count(*) AS reviews, avg(s) AS review_mean
           FROM (SELECT business_id, {_stars('stars')} AS s FROM reviews)
           WHERE business_id IS NOT NULL AND s BETWEEN 1 AND 5 GROUP BY 1),
     b AS (SELECT business_id, max(stars) AS listed_stars FROM businesses GROUP BY 1)
SELECT r.business_id, b.listed_stars, r.reviews, r.review_mean, r.review_mean - b.listed_stars AS drift
FROM r JOIN b ON r.business_id = b.business_id
"""

CUISINE_WORD_REVIEW_COUNTS = f"""
SELECT cuisine, polarity, word, count(*) AS n
FROM (SELECT cuisine, polarity, unnest(list_distinct(words)) AS word
      FROM {_polar_rows('full', _FULL_JOINED_WIDE)})
GROUP BY ALL
"""

REVIEW_LENGTH_STATS = f"""
SELECT cuisine, polarity, count(*) AS reviews, sum(len) AS words, sum(len) / count(*) AS mean_words,
       max(len) AS max_words
FROM (SELECT cuisine, polarity, coalesce(len(words), 0) AS len FROM {_polar_rows('full', _FULL_JOINED_WIDE)})
GROUP BY ALL
"""

CUISINE_DISTINCTIVE_WORDS = f"""
WITH c AS {_cuisine_word_counts('full', _FULL_JOINED_WIDE)},
pw AS (SELECT cuisine, word, sum(CASE WHEN polarity = 'Positive' THEN n ELSE 0 END) AS p,
              sum(CASE WHEN polarity = 'Negative' THEN n ELSE 0 END) AS q FROM c GROUP BY ALL),
tot AS (SELECT cuisine, sum(p) AS pt, sum(q) AS qt, count(*) AS v FROM pw GROUP BY 1),
sc AS (SELECT pw.cuisine, word, ln(((p + 1) / (q + 1)) * ((qt + v) / (pt + v))) AS score
       FROM pw JOIN tot ON pw.cuisine = tot.cuisine WHERE p + q >= 5)
SELECT cuisine, 'Positive' AS polarity, rank, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY cuisine ORDER BY score DESC, word) AS rank FROM sc)
WHERE rank <= 15
UNION ALL
SELECT cuisine, 'Negative' AS polarity, rank, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY cuisine ORDER BY score ASC, word) AS rank FROM sc)
WHERE rank <= 15
"""

CUISINE_BIGRAM_TOP = f"""
SELECT cuisine, polarity, rank, bigram, n FROM (
  SELECT *, row_number() OVER (PARTITION BY cuisine, polarity ORDER BY n DESC, bigram) AS rank FROM (
    SELECT cuisine, polarity, bigram, count(*) AS n FROM (
      SELECT cuisine, polarity,
             unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS bigram
      FROM {_polar_rows('full', _FULL_JOINED_WIDE)})
    GROUP BY ALL))
WHERE rank <= 15
"""

CITY_CUISINE_TOP_WORDS = f"""
SELECT city, state, cuisine, polarity, rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY city, state, cuisine, polarity ORDER BY n DESC, word) AS rank
  FROM (SELECT city, state, cuisine, polarity, word, count(*) AS n
        FROM (SELECT city, state, cuisine, polarity, unnest(words) AS word
              FROM {_polar_rows('full', _FULL_JOINED_WIDE)})
        GROUP BY ALL))
WHERE rank <= 10
"""


def _review_words_by(key: str, where: str) -> str:
    return f"""(
  SELECT {key}, word, count(*) AS n FROM (
    SELECT {key}, unnest({_words('lower(text)', 'sw.stops')}) AS word
    FROM (SELECT *, {_POLARITY} AS polarity FROM
          (SELECT business_id, text, {_stars('stars')} AS stars FROM reviews)), {_stops('full')} sw
    WHERE {where})
  GROUP BY ALL
)"""


BUSINESS_TOP_WORDS = f"""
SELECT business_id, polarity, rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id, polarity ORDER BY n DESC, word) AS rank
  FROM {_review_words_by('business_id, polarity', 'business_id IS NOT NULL AND polarity IS NOT NULL')})
WHERE rank <= 10
"""

TOP_WORDS_PER_STAR = f"""
SELECT CAST(stars AS INTEGER) AS stars, rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY stars ORDER BY n DESC, word) AS rank
  FROM {_review_words_by('stars', 'stars BETWEEN 1 AND 5')})
WHERE rank <= 20
"""

PER_CUISINE_REVIEW_SAMPLE = f"""
SELECT cuisine, review_id, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY cuisine ORDER BY md5('42:' || review_id), review_id, ingested_at) AS rn
  FROM (SELECT DISTINCT cuisine, review_id, ingested_at FROM {_tagged_rows('full', _FULL_JOINED_WIDE)}))
WHERE rn <= 100
"""

KEYWORD_NEAR_MISSES = f"""
SELECT DISTINCT b.business_id, b.categories, k.cuisine
FROM (SELECT DISTINCT business_id, categories FROM businesses) b, {_keywords('full')} k, {_stops('full')} sw
WHERE contains(lower(b.categories), lower(k.keyword))
  AND NOT coalesce(len(list_filter({_words('b.categories', 'sw.stops')},
                                   lambda t: contains(t, k.keyword))) > 0, false)
"""

# --------------------------------------------------------------------- feed

HOT_KEY_REPORT = """
WITH n AS (SELECT count(*) AS total FROM reviews)
SELECT 'business' AS kind, rank, value, rows, rows / total AS share FROM (
  SELECT business_id AS value, count(*) AS rows,
         row_number() OVER (ORDER BY count(*) DESC, business_id) AS rank
  FROM reviews WHERE business_id IS NOT NULL GROUP BY 1), n
WHERE rank <= 20
UNION ALL
SELECT 'user' AS kind, rank, value, rows, rows / total AS share FROM (
  SELECT user_id AS value, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
  FROM reviews WHERE user_id IS NOT NULL GROUP BY 1), n
WHERE rank <= 20
"""

ORPHAN_REVIEWS = """
SELECT business_id, count(*) AS reviews FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
GROUP BY 1
"""

BUSINESSES_WITHOUT_REVIEWS = """
SELECT DISTINCT business_id FROM businesses b
WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.business_id = b.business_id)
"""

DUPLICATE_REVIEW_ROWS = f"""
SELECT review_id, ingested_at, count(*) AS copies FROM reviews
GROUP BY {_REVIEW_COLS} HAVING count(*) >= 2
"""

LATEST_REVIEW_VERSIONS = f"""
SELECT {_REVIEW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews)
WHERE rn = 1
"""

LATE_REVIEWS = f"""
SELECT review_id, ingested_at, w AS written_at, (epoch_us(ingested_at) - epoch_us(w)) // 86400000000 AS delay_days
FROM (SELECT DISTINCT review_id, ingested_at, {_written('date')} AS w FROM reviews)
WHERE w IS NOT NULL AND epoch_us(ingested_at) - epoch_us(w) > 30 * 86400000000
"""

REVIEWERS_PER_BUSINESS = """
SELECT business_id, count(DISTINCT user_id) AS reviewers, count(*) AS reviews
FROM reviews WHERE business_id IS NOT NULL GROUP BY 1
"""

_CHECKED = f"""(
  SELECT *, CASE
      WHEN NOT coalesce(regexp_full_match(review_id, '[A-Za-z0-9_-]{{22}}'), false) THEN 'bad_review_id'
      WHEN business_id IS NULL THEN 'missing_business'
      WHEN NOT coalesce(s BETWEEN 1 AND 5, false) THEN 'bad_stars'
      WHEN w IS NULL THEN 'bad_date'
      WHEN text IS NULL THEN 'missing_text' END AS reason
  FROM (SELECT *, {_stars('stars')} AS s, {_written('date')} AS w FROM (SELECT DISTINCT * FROM reviews))
)"""

INGEST_REVIEWS = f"""
SELECT review_id, user_id, business_id, s AS stars, w AS written_at, text, useful, funny, cool, ingested_at
FROM {_CHECKED} WHERE reason IS NULL
"""

REVIEW_QUARANTINE = f"SELECT review_id, ingested_at, reason FROM {_CHECKED} WHERE reason IS NOT NULL"

_TRIM_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"

INGEST_BUSINESSES = f"""
WITH d AS (SELECT DISTINCT * FROM businesses),
one AS (SELECT business_id FROM d GROUP BY 1 HAVING count(*) = 1),
parts AS (SELECT d.*, list_filter(list_transform(regexp_split_to_array(categories, '[;,]'),
                                                 lambda x: regexp_replace(x, {_q(_TRIM_SPACE)}, '', 'g')),
                                  lambda x: x <> '') AS cl
          FROM d WHERE business_id IN (SELECT business_id FROM one))
SELECT business_id, name, neighborhood, address, city, state, postal_code,
       CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
       stars, review_count, is_open,
       list_filter(cl, lambda x, i: list_position(cl, x) = i) AS categories
FROM parts
"""

BUSINESS_QUARANTINE = """
SELECT business_id, 'conflicting_rows' AS reason FROM (SELECT DISTINCT * FROM businesses)
GROUP BY business_id HAVING count(*) > 1
"""

# --------------------------------------------------------------- classifier


def _ml_tokens(x: str) -> str:
    """``pyspark.ml.feature.Tokenizer`` tokens of ``x``: lower-cased, split at each white-space char."""
    trimmed = f"regexp_replace(lower({x}), {_q(_JAVA_SPACE + '+$')}, '')"
    return (f"CASE WHEN {trimmed} = '' AND lower({x}) <> '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({trimmed}, {_q(_JAVA_SPACE)}) END")


_CLASSIFIER_SOURCE = ("(SELECT r.review_id, r.ingested_at, r.text, r.stars, b.categories FROM reviews r "
                      "JOIN businesses b ON r.business_id = b.business_id)")

_EXAMPLES = f"""(
  SELECT review_id, ingested_at, lower(text) AS text, cuisine AS label_cat, CAST(label_id AS INTEGER) AS label
  FROM {_tagged_rows('classifier', _CLASSIFIER_SOURCE)}
)"""

_TRAIN = "(CAST(('0x' || substr(md5('42:' || review_id), 1, 8)) AS UBIGINT) % 100 < 60)"

CLASSIFIER_TRAINING_SET = f"SELECT * FROM {_EXAMPLES}"

CUISINE_LABEL_COUNTS = f"SELECT label_cat, count(*) AS n FROM {_EXAMPLES} GROUP BY 1"

CLASSIFIER_SPLIT = f"""
SELECT review_id, ingested_at, label_cat, CASE WHEN {_TRAIN} THEN 'train' ELSE 'test' END AS split
FROM {_EXAMPLES}
"""

SHUFFLE_EXAMPLES = f"""
SELECT row_number() OVER (ORDER BY md5('42:' || review_id), review_id, ingested_at, label_cat) AS position,
       review_id, ingested_at, label_cat
FROM {_EXAMPLES}
"""

_TRAIN_TOKENS = f"""(
  SELECT label_cat, {_ml_tokens('text')} AS tokens FROM {_EXAMPLES} WHERE text IS NOT NULL AND {_TRAIN}
)"""

_VOCABULARY = f"""(
  SELECT term, count(*) AS df,
         ln(((SELECT count(*) FROM {_TRAIN_TOKENS}) + 1) / (count(*) + 1)) AS idf
  FROM (SELECT unnest(list_distinct(tokens)) AS term FROM {_TRAIN_TOKENS}) GROUP BY term
)"""

VOCABULARY_DOCUMENT_FREQUENCY = f"SELECT * FROM {_VOCABULARY}"

TFIDF_TOP_TERMS_PER_CUISINE = f"""
SELECT label_cat, rank, term, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY label_cat ORDER BY weight DESC, term) AS rank FROM (
    SELECT t.label_cat, t.term, t.tf * v.idf AS weight
    FROM (SELECT label_cat, term, count(*) AS tf
          FROM (SELECT label_cat, unnest(tokens) AS term FROM {_TRAIN_TOKENS}) GROUP BY ALL) t
    JOIN {_VOCABULARY} v ON t.term = v.term))
WHERE rank <= 20
"""

REVIEW_TERM_COUNTS = f"""
SELECT review_id, ingested_at, term, count(*) AS n FROM (
  SELECT review_id, ingested_at, unnest({_ml_tokens('text')}) AS term
  FROM (SELECT DISTINCT review_id, ingested_at, text FROM reviews WHERE text IS NOT NULL))
GROUP BY ALL
"""

# ---------------------------------------------------------------- streaming

_DISTINCT_JOINED = ("(SELECT r.review_id, r.ingested_at, r.business_id, r.stars, r.date, r.text, "
                    "b.categories FROM (SELECT DISTINCT * FROM reviews) r JOIN businesses b "
                    "ON r.business_id = b.business_id)")

STREAMING_TOP_WORDS = f"SELECT * FROM {_top_words('full', _DISTINCT_JOINED)}"

STREAMING_DAILY_POLARITY_COUNTS = f"""
SELECT CAST(w AS DATE) AS day, cuisine, polarity, count(*) AS n
FROM (SELECT cuisine, polarity, {_written('date')} AS w FROM {_polar_rows('full', _DISTINCT_JOINED)})
WHERE w IS NOT NULL GROUP BY ALL
"""

STREAMING_BUSINESS_SENTIMENT = f"""
SELECT business_id, count(*) AS reviews, count(*) FILTER (WHERE s >= 4) AS positive, count(*) FILTER (WHERE s <= 2) AS negative,
       count(*) FILTER (WHERE s BETWEEN 1 AND 5) AS rated, avg(CASE WHEN s BETWEEN 1 AND 5 THEN s END) AS mean_rating
FROM (SELECT business_id, {_stars('stars')} AS s FROM (SELECT DISTINCT * FROM reviews))
WHERE business_id IS NOT NULL GROUP BY 1
"""

STREAMING_REVIEW_INGEST = INGEST_REVIEWS

STREAMING_LATEST_REVIEWS = LATEST_REVIEW_VERSIONS

MERGE_REVIEW_BATCHES = LATEST_REVIEW_VERSIONS

# ------------------------------------------------------------ added queries

REVIEWER_RATING_BIAS = f"""
WITH r AS (SELECT user_id, business_id, {_stars('stars')} AS s FROM (SELECT DISTINCT * FROM reviews)),
     b AS (SELECT business_id, max(stars) AS listed FROM businesses GROUP BY 1)
SELECT user_id, count(*) AS reviews, avg(s) AS mean_rating, avg(listed) AS mean_listed,
       avg(s) - avg(listed) AS bias
FROM r JOIN b ON r.business_id = b.business_id
WHERE user_id IS NOT NULL AND s BETWEEN 1 AND 5 AND listed IS NOT NULL
GROUP BY user_id HAVING count(*) >= 20
"""

CUISINE_KEYWORD_SUGGESTIONS = f"""
WITH rows AS (
  SELECT list_distinct({_words('categories', 'sw.stops')}) AS tokens
  FROM (SELECT DISTINCT business_id, categories FROM businesses), {_stops('full')} sw
  WHERE categories IS NOT NULL),
kw AS {_keywords('full')},
tagged AS (SELECT r.tokens, k.cuisine, k.keyword FROM rows r JOIN kw k
           ON len(list_filter(r.tokens, lambda t: contains(t, k.keyword))) > 0),
tok AS (SELECT token, count(*) AS token_rows FROM (SELECT unnest(tokens) AS token FROM rows) GROUP BY 1),
cui AS (SELECT cuisine, count(*) AS cuisine_rows FROM tagged GROUP BY 1),
both_ AS (SELECT cuisine, keyword, token, count(*) AS support
          FROM (SELECT cuisine, keyword, unnest(tokens) AS token FROM tagged) GROUP BY ALL),
scored AS (SELECT b.cuisine, b.token, b.support,
                  (b.support / c.cuisine_rows) / (t.token_rows / (SELECT count(*) FROM rows)) AS lift
           FROM both_ b JOIN cui c ON b.cuisine = c.cuisine JOIN tok t ON b.token = t.token
           WHERE b.support >= 3 AND b.token <> b.keyword)
SELECT cuisine, rank, token, support, lift FROM (
  SELECT *, row_number() OVER (PARTITION BY cuisine ORDER BY lift DESC, token) AS rank FROM scored)
WHERE rank <= 10
"""
