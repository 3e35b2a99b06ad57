"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result over views named after the tables
(``articles``, ``lexicon``, ``word_vectors``, ``embeddings``). The tests run
them with DuckDB and compare with the Spark jobs. Every value is written out
independently of the Spark code, so the two engines check each other.
"""

# Sentences of a body: line feeds deleted, trailing marks dropped, split at marks.
SENTENCES = r"""
WITH b AS (
  SELECT id, replace(body, chr(10), '') AS j FROM articles WHERE body IS NOT NULL
), s AS (
  SELECT id, j, regexp_replace(j, '[.?!]+\z', '') AS st FROM b
), p AS (
  SELECT id,
         CASE WHEN length(j) > 0 AND length(st) = 0 THEN []::VARCHAR[]
              ELSE string_split_regex(st, '[.?!]') END AS pieces
  FROM s
), n AS (
  SELECT id, pieces, unnest(generate_series(1, len(pieces))) AS pos FROM p
)
SELECT id, CAST(pos - 1 AS INTEGER) AS sentence_no, pieces[pos] AS line FROM n
"""

SENTENCE_LENGTH_FILTER = f"SELECT * FROM ({SENTENCES}) WHERE length(line) >= 5"

ARTICLE_SENTENCE_COUNTS = r"""
WITH b AS (
  SELECT id, replace(body, chr(10), '') AS j FROM articles WHERE body IS NOT NULL
), s AS (
  SELECT id, j, regexp_replace(j, '[.?!]+\z', '') AS st FROM b
)
SELECT id,
       CAST(CASE WHEN length(j) > 0 AND length(st) = 0 THEN 0
                 ELSE len(string_split_regex(st, '[.?!]')) END AS BIGINT) AS sentences
FROM s
"""

# Tokens: lower-cased maximal letter runs, tagged from the lexicon.
TOKENS = r"""
WITH r AS (
  SELECT id, regexp_extract_all(lower(body), '(\p{L}+)', 1) AS runs
  FROM articles WHERE body IS NOT NULL
), t AS (
  SELECT id, runs, unnest(generate_series(1, len(runs))) AS pos FROM r
)
SELECT t.id, CAST(t.pos - 1 AS INTEGER) AS token_no, t.runs[t.pos] AS surface,
       coalesce(l.lemma, t.runs[t.pos]) AS lemma, coalesce(l.pos, 'Noun') AS pos
FROM t LEFT JOIN lexicon l ON l.surface = t.runs[t.pos]
"""

CONTENT_TOKENS = f"""
SELECT * FROM ({TOKENS}) WHERE pos IN ('Noun', 'ProperNoun') AND length(surface) > 1
"""

DOC_WORDS = f"SELECT id, token_no, lemma AS word FROM ({CONTENT_TOKENS})"

TERM_FREQUENCY = f"""
SELECT id, word, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY id) AS tf
FROM ({DOC_WORDS}) GROUP BY id, word
"""

TERM_LOOKUP = f"""
WITH tf AS ({TERM_FREQUENCY}),
w AS (SELECT word FROM tf GROUP BY word ORDER BY count(*) DESC, word ASC LIMIT 1)
SELECT tf.id, tf.word, tf.occurrences, tf.tf FROM tf JOIN w ON tf.word = w.word
"""

WORD_POSTINGS = f"""
SELECT word, list(id ORDER BY id) AS ids, CAST(count(*) AS BIGINT) AS occurrences
FROM ({DOC_WORDS}) GROUP BY word
"""

# Training rows: sentences of at least 5 code points with at least 2 content words.
SENTENCE_WORDS = rf"""
WITH s AS (SELECT * FROM ({SENTENCES}) WHERE length(line) >= 5),
r AS (SELECT id, sentence_no, regexp_extract_all(lower(line), '(\p{{L}}+)', 1) AS runs FROM s),
t AS (SELECT id, sentence_no, runs, unnest(generate_series(1, len(runs))) AS pos FROM r),
g AS (
  SELECT t.id, t.sentence_no, t.pos, t.runs[t.pos] AS surface,
         coalesce(l.lemma, t.runs[t.pos]) AS lemma, coalesce(l.pos, 'Noun') AS tag
  FROM t LEFT JOIN lexicon l ON l.surface = t.runs[t.pos]
)
SELECT id, sentence_no, list(lemma ORDER BY pos) AS words
FROM g WHERE tag IN ('Noun', 'ProperNoun') AND length(surface) > 1
GROUP BY id, sentence_no
"""

TRAINING_CORPUS = f"SELECT * FROM ({SENTENCE_WORDS}) WHERE len(words) >= 2"

TRAINING_VOCABULARY = f"""
SELECT word, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest(words) AS word FROM ({TRAINING_CORPUS}))
GROUP BY word HAVING count(*) >= 3
"""

PAGE_COLUMNS = "id, url, urlhash, date, title, body, paragraph"

PAGE_SCAN = f"SELECT {PAGE_COLUMNS} FROM articles"
PAGE_PROJECT = "SELECT id, url, date, title, body FROM articles"
PAGE_ID_FILTER = f"SELECT {PAGE_COLUMNS} FROM articles WHERE id < 5000020000"
SAMPLE_PROJECT = "SELECT id, url, date, title, body, CAST(0 AS INTEGER) AS type FROM articles"
EARLIEST_N = f"SELECT {PAGE_COLUMNS} FROM articles ORDER BY date, id LIMIT 5000"
RENUMBER = "SELECT id, CAST(row_number() OVER (ORDER BY date, id) AS BIGINT) AS rank FROM articles"

# The working set: 5,000 earliest by date then id, renumbered from 1.
BUILD_SAMPLE = """
SELECT CAST(row_number() OVER (ORDER BY date, id) AS BIGINT) AS id, id AS source_id,
       url, date, title, body, CAST(0 AS INTEGER) AS type
FROM (SELECT * FROM articles ORDER BY date, id LIMIT 5000)
"""

SAMPLE_TABLE_ROUNDTRIP = f"SELECT id, url, date, title, body, type FROM ({BUILD_SAMPLE})"

PAGE_SCHEMA_CHECK = """
SELECT id, list_filter([
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN url IS NULL THEN 'url' END,
    CASE WHEN urlhash IS NULL THEN 'urlhash' END, CASE WHEN date IS NULL THEN 'date' END,
    CASE WHEN title IS NULL THEN 'title' END, CASE WHEN body IS NULL THEN 'body' END,
    CASE WHEN paragraph IS NULL THEN 'paragraph' END], lambda x: x IS NOT NULL) AS null_columns
FROM articles
WHERE id IS NULL OR url IS NULL OR urlhash IS NULL OR date IS NULL
   OR title IS NULL OR body IS NULL OR paragraph IS NULL
"""

LOAD_WORD_VECTORS = """
SELECT word, vector."values" AS vector FROM word_vectors
WHERE vector."values" IS NOT NULL AND len(vector."values") = 200
"""

VECTORS_JSON_ROUNDTRIP = 'SELECT word, vector."values" AS vector FROM word_vectors'

TOKEN_VECTOR_JOIN = f"""
SELECT d.id, d.token_no, d.word, m.vector
FROM ({DOC_WORDS}) d JOIN ({LOAD_WORD_VECTORS}) m ON d.word = m.word
"""

MODEL_COVERAGE = f"""
WITH d AS ({DOC_WORDS}), m AS ({LOAD_WORD_VECTORS}),
c AS (
  SELECT d.id, count(*) AS kept, count(m.word) AS known
  FROM d LEFT JOIN m ON d.word = m.word GROUP BY d.id
)
SELECT a.id, CAST(coalesce(c.kept, 0) AS BIGINT) AS kept, CAST(coalesce(c.known, 0) AS BIGINT) AS known
FROM articles a LEFT JOIN c ON a.id = c.id WHERE a.body IS NOT NULL
"""

# Document vectors, exploded to one row per dimension for comparison.
DOC_VECTOR_CELLS = f"""
WITH j AS ({TOKEN_VECTOR_JOIN}),
e AS (SELECT id, unnest(generate_series(1, len(vector))) AS dim, vector FROM j)
SELECT id, CAST(dim - 1 AS INTEGER) AS dim, avg(vector[dim]) AS value FROM e GROUP BY id, dim
"""

DOC_VECTORS = f"""
SELECT id, list(value ORDER BY dim) AS vector FROM ({DOC_VECTOR_CELLS}) GROUP BY id
"""

APPROX_DISTINCT_WORDS = f"SELECT CAST(count(DISTINCT word) AS DOUBLE) AS distinct_words FROM ({DOC_WORDS})"


def doc_words_of(source: str) -> str:
    """Content words ``(id, token_no, word)`` of a relation with ``id, body``."""
    return DOC_WORDS.replace("FROM articles WHERE body IS NOT NULL", f"FROM ({source}) WHERE body IS NOT NULL")


def doc_vectors_of(source: str, model: str = LOAD_WORD_VECTORS) -> str:
    """Document vectors ``(id, vector)`` of a relation with ``id, body``."""
    return f"""
WITH j AS (
  SELECT d.id, m.vector FROM ({doc_words_of(source)}) d JOIN ({model}) m ON d.word = m.word
), e AS (SELECT id, unnest(generate_series(1, len(vector))) AS dim, vector FROM j),
c AS (SELECT id, dim, avg(vector[dim]) AS value FROM e GROUP BY id, dim)
SELECT id, list(value ORDER BY dim) AS vector FROM c GROUP BY id
"""


def seeded_draws(docs: str, draws: int = 1000, seed: int = 42) -> str:
    """``(draw, id)``: draw j picks position h(seed:j) mod n of the ascending ids."""
    return f"""
WITH d AS ({docs}), n AS (SELECT count(*) AS n FROM d),
r AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos FROM d),
p AS (
  SELECT range AS draw,
         ('0x' || substr(md5('{seed}:' || CAST(range AS VARCHAR)), 1, 8))::BIGINT % n.n AS pos
  FROM range({draws}), n WHERE n.n > 0
)
SELECT CAST(p.draw AS INTEGER) AS draw, r.id FROM p JOIN r ON p.pos = r.pos
"""


def distinct_draws(docs: str, draws: int = 1000, seed: int = 42) -> str:
    """``(rank, id)``: the ids with the smallest h(seed:id), ties to the smaller id."""
    return f"""
WITH d AS ({docs}),
h AS (SELECT id, ('0x' || substr(md5('{seed}:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT AS h FROM d)
SELECT CAST(row_number() OVER (ORDER BY h, id) AS INTEGER) AS rank, id
FROM (SELECT * FROM h ORDER BY h, id LIMIT {draws})
"""


def nearest_of(docs: str, centres: str) -> str:
    """``(id, center, distance)``: nearest centre by 9-decimal distance, ties to lower id."""
    return f"""
WITH d AS ({docs}), c AS ({centres}),
x AS (
  SELECT d.id, c.id AS center, list_distance(d.vector, c.vector) AS distance
  FROM d CROSS JOIN c
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(distance, 9), center) AS rk FROM x
)
SELECT id, center, distance FROM k WHERE rk = 1
"""


def centres_from_ids(docs: str, ids: str) -> str:
    return f"SELECT d.id, d.vector FROM ({docs}) d WHERE d.id IN (SELECT id FROM ({ids}))"


WORKING_SET_DOCS = doc_vectors_of(f"SELECT id, body FROM ({BUILD_SAMPLE})")
CORPUS_DOCS = doc_vectors_of("SELECT id, body FROM articles")

STAGE_COUNTS = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM articles) AS articles,
       (SELECT CAST(count(*) AS BIGINT) FROM ({BUILD_SAMPLE})) AS sample_articles,
       (SELECT CAST(count(*) AS BIGINT) FROM ({WORKING_SET_DOCS})) AS vectorised_articles
"""

STREAM_STAGE_COUNTS = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM articles) AS articles,
       (SELECT CAST(count(*) AS BIGINT) FROM ({CORPUS_DOCS})) AS vectorised_articles
"""

SEED_CENTERS = seeded_draws(WORKING_SET_DOCS)
SEED_CENTERS_DISTINCT = distinct_draws(WORKING_SET_DOCS)

NEAREST_CENTER = nearest_of(
    CORPUS_DOCS, centres_from_ids(CORPUS_DOCS, f"SELECT DISTINCT id FROM ({seeded_draws(CORPUS_DOCS)})")
)

_FIRST_ROUND = nearest_of(
    WORKING_SET_DOCS,
    centres_from_ids(WORKING_SET_DOCS, f"SELECT DISTINCT id FROM ({seeded_draws(WORKING_SET_DOCS)})"),
)

# Round-1 groups of the working set: member count and element-wise mean.
CLUSTER_MEANS = f"""
WITH l AS ({_FIRST_ROUND}), d AS ({WORKING_SET_DOCS}),
e AS (
  SELECT l.center, d.id, unnest(generate_series(1, len(d.vector))) AS dim, d.vector
  FROM l JOIN d ON l.id = d.id
),
c AS (SELECT center, dim, avg(vector[dim]) AS value, count(*) AS members FROM e GROUP BY center, dim)
SELECT center, CAST(max(members) AS BIGINT) AS members, list(value ORDER BY dim) AS vector
FROM c GROUP BY center
"""

CLUSTER_REPRESENTATIVES = f"""
WITH l AS ({_FIRST_ROUND}), d AS ({WORKING_SET_DOCS}), m AS ({CLUSTER_MEANS}),
x AS (
  SELECT l.center, d.id, list_distance(d.vector, m.vector) AS distance
  FROM l JOIN d ON l.id = d.id JOIN m ON m.center = l.center
),
k AS (SELECT *, row_number() OVER (PARTITION BY center ORDER BY round(distance, 9), id) AS rk FROM x)
SELECT center, id AS representative, distance FROM k WHERE rk = 1
"""

CLUSTER_STEP = f"""
SELECT id, center FROM ({nearest_of(
    WORKING_SET_DOCS,
    centres_from_ids(WORKING_SET_DOCS, f"SELECT representative AS id FROM ({CLUSTER_REPRESENTATIVES})"),
)})
"""

EUCLIDEAN_DISTANCE = f"""
WITH d AS ({WORKING_SET_DOCS})
SELECT a.id AS id_a, b.id AS id_b, list_distance(a.vector, b.vector) AS distance
FROM d a JOIN d b ON a.id < b.id
"""


def _labels_of(docs: str, centres: str) -> str:
    """Labels of every document; -1 when there are no centres."""
    return f"""
SELECT d.id, coalesce(n.center, -1) AS center
FROM ({docs}) d LEFT JOIN ({nearest_of(docs, centres)}) n ON d.id = n.id
"""


def clustering_rounds(docs: str, first_centres: str, rounds: int = 12, rule: str = "nearest") -> str:
    """``(round, id, center)`` for rounds 1..``rounds``, unrolled as CTEs.

    ``docs`` has ``(id, vector)``; ``first_centres`` has the seed ``id`` column.
    """
    ctes = [f"d AS MATERIALIZED ({docs})",
            f"l1 AS MATERIALIZED ({_labels_of('SELECT * FROM d', centres_from_ids('SELECT * FROM d', first_centres))})"]
    for r in range(2, rounds + 1):
        p = r - 1
        ctes.append(f"""m{p} AS MATERIALIZED (
  WITH e AS (
    SELECT l.center, unnest(generate_series(1, len(d.vector))) AS dim, d.vector
    FROM l{p} l JOIN d ON l.id = d.id
  ), c AS (SELECT center, dim, avg(vector[dim]) AS value FROM e GROUP BY center, dim)
  SELECT center, list(value ORDER BY dim) AS vector FROM c GROUP BY center
)""")
        if rule == "nearest":
            pick = f"""
  SELECT id FROM (
    SELECT l.center, d.id,
           row_number() OVER (PARTITION BY l.center
                              ORDER BY round(list_distance(d.vector, m.vector), 9), d.id) AS rk
    FROM l{p} l JOIN d ON l.id = d.id JOIN m{p} m ON m.center = l.center
  ) WHERE rk = 1"""
        else:
            pick = f"""
  SELECT max(d.id) AS id
  FROM l{p} l JOIN d ON l.id = d.id JOIN m{p} m ON m.center = l.center
  WHERE round(list_distance(d.vector, m.vector), 9) > 0
  GROUP BY l.center"""
        ctes.append(f"c{r} AS MATERIALIZED ({pick}\n)")
        ctes.append(
            f"l{r} AS MATERIALIZED ({_labels_of('SELECT * FROM d', centres_from_ids('SELECT * FROM d', f'SELECT id FROM c{r}'))})"
        )
    union = "\nUNION ALL\n".join(
        f"SELECT CAST({r} AS INTEGER) AS round, id, center FROM l{r}" for r in range(1, rounds + 1)
    )
    return "WITH " + ",\n".join(ctes) + "\n" + union


def final_labels(docs: str, first_centres: str, rounds: int = 12, rule: str = "nearest") -> str:
    return f"SELECT id, center FROM ({clustering_rounds(docs, first_centres, rounds, rule)}) WHERE round = {rounds}"


def _seeds(docs: str) -> str:
    return f"SELECT DISTINCT id FROM ({seeded_draws(docs)})"


CLUSTER_ROUNDS = clustering_rounds(WORKING_SET_DOCS, _seeds(WORKING_SET_DOCS))
CLUSTER_DOCUMENTS = final_labels(WORKING_SET_DOCS, _seeds(WORKING_SET_DOCS))
CLUSTER_DOCUMENTS_LITERAL = final_labels(WORKING_SET_DOCS, _seeds(WORKING_SET_DOCS), rule="last_nonzero")
CLUSTER_DISTINCT_SEEDS = final_labels(WORKING_SET_DOCS, f"SELECT id FROM ({distinct_draws(WORKING_SET_DOCS)})")
CLUSTER_MEMBERSHIP = f"""
SELECT center, list(id ORDER BY id) AS members, CAST(count(*) AS BIGINT) AS size
FROM ({CLUSTER_DOCUMENTS}) GROUP BY center
"""
CLUSTER_ALL_ARTICLES = final_labels(CORPUS_DOCS, _seeds(CORPUS_DOCS))
ASSIGN_ALL_ARTICLES = nearest_of(
    CORPUS_DOCS,
    centres_from_ids(WORKING_SET_DOCS, f"SELECT DISTINCT center AS id FROM ({CLUSTER_DOCUMENTS})"),
)

# Embeddings as vectors: cast to double, invalid rows left out.
EMBEDDING_DOCS = """
SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
WHERE embedding IS NOT NULL AND len(embedding) = 64
  AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
"""
CLUSTER_VECTORS = f"""
SELECT id AS vec_id, center FROM ({final_labels(EMBEDDING_DOCS, _seeds(EMBEDDING_DOCS))})
"""
CLUSTER_LITERAL_UPDATE = f"""
SELECT id AS vec_id, center FROM ({final_labels(EMBEDDING_DOCS, _seeds(EMBEDDING_DOCS), rule="last_nonzero")})
"""

CLUSTER_QUALITY = f"""
WITH l AS ({CLUSTER_DOCUMENTS}), d AS ({WORKING_SET_DOCS}),
x AS (
  SELECT l.center, list_distance(a.vector, c.vector) AS distance
  FROM l JOIN d a ON a.id = l.id JOIN d c ON c.id = l.center
)
SELECT center, CAST(count(*) AS BIGINT) AS size, avg(distance) AS mean_distance, max(distance) AS max_distance
FROM x GROUP BY center
"""

CLUSTER_TOP_TERMS = f"""
WITH l AS ({CLUSTER_DOCUMENTS}),
tf AS ({TERM_FREQUENCY.replace("FROM articles WHERE body IS NOT NULL", f"FROM ({BUILD_SAMPLE}) WHERE body IS NOT NULL")}),
w AS (SELECT l.center, tf.word, sum(tf.tf) AS weight FROM tf JOIN l ON tf.id = l.id GROUP BY l.center, tf.word),
r AS (SELECT *, row_number() OVER (PARTITION BY center ORDER BY round(weight, 9) DESC, word) AS rank FROM w)
SELECT center, CAST(rank AS INTEGER) AS rank, word, weight FROM r WHERE rank <= 10
"""

ARTICLE_KEYWORDS = f"""
WITH tf AS ({TERM_FREQUENCY}), n AS (SELECT count(DISTINCT id) AS n FROM tf),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
s AS (SELECT id, word, tf * ln(n / df) AS score FROM tf JOIN df USING (word), n),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, word) AS rank FROM s)
SELECT id, CAST(rank AS INTEGER) AS rank, word, score FROM r WHERE rank <= 10
"""

# The ranking of a word search (BM25) for the three most widespread words that at most a tenth of the articles hold.
SEARCH_ARTICLES = f"""
WITH c AS (SELECT id, word, count(*) AS f FROM ({DOC_WORDS}) GROUP BY id, word),
l AS (SELECT id, sum(f) AS l FROM c GROUP BY id),
n AS (SELECT count(*) AS n, avg(l) AS m FROM l),
d AS (SELECT word, count(*) AS d FROM c GROUP BY word),
q AS (SELECT word, ln(1 + (n - d + 0.5) / (d + 0.5)) AS w FROM d, n WHERE d <= n / 10 ORDER BY d DESC, word LIMIT 3),
s AS (SELECT id, sum(w * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / m))) AS score FROM c JOIN q USING (word) JOIN l USING (id), n GROUP BY id)
SELECT id, CAST(row_number() OVER (ORDER BY round(score, 9) DESC, id) AS INTEGER) AS rank, score FROM s
"""

PAGE_READ_RANGES = """
WITH p AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS p, count(*) OVER () AS n FROM articles)
SELECT CAST(16 * p // n AS INTEGER) AS range_no, min(id) AS first_id, max(id) AS last_id, count(*) AS pages FROM p GROUP BY range_no
"""

# The same over the later crawl.
LATER_DOCS = doc_vectors_of("SELECT id, body FROM later_articles")
_FINAL_CENTRES = centres_from_ids(WORKING_SET_DOCS, f"SELECT DISTINCT center AS id FROM ({CLUSTER_DOCUMENTS})")
_LATER_LABELS = nearest_of(LATER_DOCS, _FINAL_CENTRES)

CLUSTER_DRIFT = f"""
WITH c AS (
  SELECT CAST(epoch_ms(CAST(date_trunc('week', make_timestamp_ms(a.date)) AS TIMESTAMP)) AS BIGINT) AS week_start, l.center, count(*) AS articles
  FROM ({_LATER_LABELS}) l JOIN later_articles a USING (id) WHERE a.date IS NOT NULL GROUP BY ALL
)
SELECT week_start, center, articles, articles / sum(articles) OVER (PARTITION BY week_start) AS share FROM c
"""

RELATED_ARTICLES = f"""
WITH q AS ({LATER_DOCS}), d AS ({CORPUS_DOCS}),
x AS (SELECT q.id, d.id AS related_id, round(list_distance(q.vector, d.vector), 9) AS distance FROM q CROSS JOIN d),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, related_id) AS rank FROM x)
SELECT id, CAST(rank AS INTEGER) AS rank, related_id, distance FROM r WHERE rank <= 10
"""

CLASSIFY_PAGES = f"""
SELECT a.id, a.url, a.date, a.title, a.body, CAST(coalesce(l.center, 0) AS INTEGER) AS type
FROM (SELECT * FROM articles UNION ALL SELECT * FROM later_articles) a
LEFT JOIN (SELECT id, center FROM ({ASSIGN_ALL_ARTICLES}) UNION ALL SELECT id, center FROM ({_LATER_LABELS})) l USING (id)
"""

# The three sentences nearest to each article's vector.
ARTICLE_SUMMARIES = f"""
WITH c AS (
  SELECT id, sentence_no, line, words FROM ({TRAINING_CORPUS}) JOIN ({SENTENCES}) USING (id, sentence_no)
  QUALIFY row_number() OVER (PARTITION BY id, line ORDER BY sentence_no) = 1
),
w AS (SELECT id, sentence_no, unnest(words) AS word FROM c),
e AS (SELECT id, sentence_no, unnest(generate_series(1, len(vector))) AS dim, vector FROM w JOIN ({LOAD_WORD_VECTORS}) USING (word)),
m AS (SELECT id, sentence_no, dim, avg(vector[dim]) AS value FROM e GROUP BY ALL),
v AS (SELECT id, sentence_no, list(value ORDER BY dim) AS sentence_vector FROM m GROUP BY id, sentence_no),
r AS (
  SELECT id, sentence_no, row_number() OVER (PARTITION BY id ORDER BY round(list_distance(sentence_vector, vector), 9), sentence_no) AS rank
  FROM v JOIN ({CORPUS_DOCS}) USING (id)
)
SELECT id, CAST(rank AS INTEGER) AS rank, sentence_no, line FROM r JOIN c USING (id, sentence_no) WHERE rank <= 3
"""

_BOTH_CRAWLS = f"SELECT 0 AS crawl, {PAGE_COLUMNS} FROM articles UNION ALL SELECT 1, {PAGE_COLUMNS} FROM later_articles"

CURRENT_PAGES = f"""
SELECT url, id, urlhash, date, title, body, paragraph,
  first_value(id) OVER (PARTITION BY url ORDER BY crawl, id) AS first_id, count(*) OVER (PARTITION BY url) AS crawls
FROM ({_BOTH_CRAWLS}) QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawl DESC, id DESC) = 1
"""

# Shares of each word in a week's articles and in those of the four weeks before.
TRENDING_WORDS = f"""
WITH a AS (
  SELECT DISTINCT 0 AS crawl, id, word FROM ({DOC_WORDS})
  UNION ALL SELECT DISTINCT 1, id, word FROM ({doc_words_of("SELECT id, body FROM later_articles")})
),
w AS (SELECT crawl, id, word, (date - 345600000) // 604800000 - CASE WHEN (date - 345600000) % 604800000 < 0 THEN 1 ELSE 0 END AS week FROM a JOIN ({_BOTH_CRAWLS}) USING (crawl, id)),
t AS (SELECT week, count(DISTINCT (crawl, id)) AS n FROM w GROUP BY week),
p AS (SELECT t.week, any_value(t.n) AS n, sum(b.n) AS earlier FROM t JOIN t b ON b.week BETWEEN t.week - 4 AND t.week - 1 GROUP BY t.week),
c AS (SELECT week, word, count(*) AS n FROM w GROUP BY week, word),
s AS (
  SELECT c.week, c.word, any_value(c.n) / any_value(p.n) AS share, coalesce(sum(b.n), 0) / any_value(p.earlier) AS earlier_share
  FROM c JOIN p USING (week) LEFT JOIN c b ON b.word = c.word AND b.week BETWEEN c.week - 4 AND c.week - 1 GROUP BY c.week, c.word
),
r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY round(share - earlier_share, 9) DESC, word) AS rank FROM s WHERE round(share - earlier_share, 9) > 0)
SELECT CAST(week * 604800000 + 345600000 AS BIGINT) AS week_start, CAST(rank AS INTEGER) AS rank, word, share, earlier_share FROM r WHERE rank <= 10
"""
