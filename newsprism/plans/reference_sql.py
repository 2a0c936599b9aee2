"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant reads the input tables as views named after them and returns
the same columns as the Spark job of the same name.  The tests run both and
compare; the SQL is deliberately written the obvious way (windows, IN
lists) rather than the way the Spark jobs scale.
"""

CORPUS = """
corpus AS (
  SELECT id, title.rendered AS title, acf.corpo AS content, date, modified, author, fetched_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC, fetched_at DESC, fetch_id DESC) AS rn
    FROM feed_posts
  ) WHERE rn = 1
)"""

VALID_GOLD = """
valid_gold AS (
  SELECT * FROM gold_labels WHERE target IN ('Ciências', 'Eventos', 'Informes', 'Vagas')
)"""

FLATTEN_POSTS = """
SELECT DISTINCT fetch_id, id, crawl_id, page_no, position, title.rendered AS title, acf.corpo AS content, '' AS target
FROM feed_posts
"""

FEED_INGEST = f"""
WITH {CORPUS}
SELECT id, title, content, '' AS target, date, modified, author, fetched_at FROM corpus
"""

ARTICLE_UPSERT = f"""
WITH {CORPUS}
SELECT id, title, content, date, modified, author, fetched_at FROM corpus
"""

ARTICLE_VERSION_HISTORY = """
WITH v AS (
  SELECT id, modified, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
         count(DISTINCT fetch_id) AS fetches
  FROM feed_posts GROUP BY id, modified
), firsts AS (
  SELECT id, modified, title.rendered AS title, acf.corpo AS content FROM (
    SELECT *, row_number() OVER (PARTITION BY id, modified ORDER BY fetched_at, fetch_id) AS rn FROM feed_posts
  ) WHERE rn = 1
), newest AS (SELECT id, max(modified) AS m FROM feed_posts GROUP BY id)
SELECT v.id, v.modified, first_fetched, last_fetched, fetches, title, content, v.modified = newest.m AS is_current
FROM v JOIN firsts USING (id, modified) JOIN newest USING (id)
"""

STALE_FETCHES = """
WITH d AS (SELECT DISTINCT fetch_id, id, fetched_at, modified FROM feed_posts)
SELECT a.fetch_id, a.id, a.fetched_at, a.modified, max(b.modified) AS newest_seen
FROM d a JOIN d b ON a.id = b.id AND b.fetched_at < a.fetched_at
GROUP BY a.fetch_id, a.id, a.fetched_at, a.modified
HAVING a.modified < max(b.modified)
"""

CRAWL_PAGE_AUDIT = """
WITH p AS (
  SELECT crawl_id, page_no, count(*) AS attempts, bool_or(status = 200) AS ok,
         arg_max(item_count, (status = 200, requested_at, response_id)) FILTER (WHERE status = 200) AS items,
         arg_max(total_pages, (status = 200, requested_at, response_id)) FILTER (WHERE status = 200) AS tp
  FROM feed_pages GROUP BY crawl_id, page_no
), l AS (
  SELECT crawl_id, page_no, count(DISTINCT fetch_id) AS landed FROM feed_posts GROUP BY crawl_id, page_no
)
SELECT p.crawl_id, p.page_no, attempts, ok, items, coalesce(landed, 0) AS landed,
       ok AND coalesce(items = coalesce(landed, 0), false) AS complete,
       CASE WHEN regexp_matches(tp, '^\\s*[+-]?[0-9]{1,9}\\s*$') THEN CAST(trim(tp) AS INTEGER) END AS header_pages
FROM p LEFT JOIN l USING (crawl_id, page_no)
"""

CRAWL_RESUME_POINT = """
WITH stopped AS (SELECT crawl_id, started_at FROM crawl_runs WHERE status = 'stopped'),
good AS (SELECT DISTINCT crawl_id, page_no FROM feed_pages WHERE status = 200 AND page_no >= 1),
ranked AS (SELECT crawl_id, page_no, row_number() OVER (PARTITION BY crawl_id ORDER BY page_no) AS r FROM good),
done AS (SELECT crawl_id, max(page_no) AS d FROM ranked WHERE r = page_no GROUP BY crawl_id),
resume AS (SELECT s.crawl_id, s.started_at, CAST(coalesce(d, 0) + 1 AS INTEGER) AS resume_page
           FROM stopped s LEFT JOIN done USING (crawl_id))
SELECT r.crawl_id, r.resume_page, CAST(r.resume_page - 1 AS INTEGER) AS pages_done,
       (SELECT c.crawl_id FROM crawl_runs c WHERE c.first_page = r.resume_page AND c.started_at > r.started_at
        ORDER BY c.started_at, c.crawl_id LIMIT 1) AS resumed_by
FROM resume r
"""

GOLD_CLEAN = f"""
WITH {VALID_GOLD}
SELECT gold_id, title, content, target FROM valid_gold
"""

GOLD_CONFLICTS = f"""
WITH {VALID_GOLD}
SELECT content, list_sort(list(DISTINCT target)) AS labels, count(*) AS n_rows
FROM valid_gold GROUP BY content HAVING count(DISTINCT target) >= 2
"""

CLASS_COUNTS = f"""
WITH {VALID_GOLD}
SELECT target, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM valid_gold GROUP BY target
"""

ENCODE_LABELS = f"""
WITH {VALID_GOLD}, codes AS (
  SELECT target, CAST(row_number() OVER (ORDER BY target COLLATE "binary") - 1 AS INTEGER) AS label
  FROM (SELECT DISTINCT target FROM valid_gold)
)
SELECT gold_id, target, label FROM valid_gold JOIN codes USING (target)
"""

MAP_LABELS = """
SELECT g.gold_id, g.target, t.code FROM gold_labels g LEFT JOIN themes t ON g.target = t.theme
"""

TRAIN_TEST_SPLIT = f"""
WITH {VALID_GOLD}, h AS (
  SELECT gold_id, row_number() OVER (ORDER BY md5('42:' || CAST(gold_id AS VARCHAR)), gold_id) AS r FROM valid_gold
)
SELECT gold_id, CASE WHEN r <= ceil(0.1 * (SELECT count(*) FROM valid_gold)) THEN 'test' ELSE 'train' END AS split FROM h
"""

EXCLUDE_LABELLED_CONTENT = f"""
WITH {CORPUS}
SELECT id, title, content FROM corpus c
WHERE NOT EXISTS (SELECT 1 FROM gold_labels g WHERE g.content IS NOT DISTINCT FROM c.content)
"""

EXCLUDE_LABELLED_TITLE = f"""
WITH {CORPUS}
SELECT id, title, content FROM corpus c
WHERE NOT EXISTS (SELECT 1 FROM gold_labels g WHERE g.title IS NOT DISTINCT FROM c.title)
"""

KEEP_LABELLED = f"""
WITH {CORPUS}
SELECT 'corpus' AS side, id AS row_id, content FROM corpus c
WHERE EXISTS (SELECT 1 FROM gold_labels g WHERE g.content IS NOT DISTINCT FROM c.content)
UNION ALL
SELECT 'gold' AS side, gold_id AS row_id, content FROM gold_labels g
WHERE EXISTS (SELECT 1 FROM corpus c WHERE g.content IS NOT DISTINCT FROM c.content)
"""

ALIGN_GOLD = f"""
WITH {CORPUS},
c AS (SELECT content, min(id) AS id FROM corpus GROUP BY content),
g AS (
  SELECT content, gold_id, target FROM (
    SELECT *, row_number() OVER (PARTITION BY content ORDER BY gold_id) AS rn FROM gold_labels
  ) WHERE rn = 1
)
SELECT c.id, g.gold_id, g.target FROM c JOIN g ON c.content IS NOT DISTINCT FROM g.content
"""

ALIGNMENT_CHECK = f"""
WITH {CORPUS},
c AS (SELECT DISTINCT content FROM corpus),
g AS (SELECT DISTINCT content FROM gold_labels),
m AS (SELECT count(*) AS n FROM c WHERE EXISTS (SELECT 1 FROM g WHERE g.content IS NOT DISTINCT FROM c.content))
SELECT m.n AS matched, (SELECT count(*) FROM c) - m.n AS corpus_only, (SELECT count(*) FROM g) - m.n AS gold_only,
       (SELECT count(*) FROM g) - m.n = 0 AS aligned
FROM m
"""

DEDUP_FIRST = f"""
WITH {CORPUS}
SELECT id, title, content, copies FROM (
  SELECT id, title, content, row_number() OVER (PARTITION BY content ORDER BY id) AS rn,
         count(*) OVER (PARTITION BY content) AS copies
  FROM corpus
) WHERE rn = 1
"""

SORT_BY_CONTENT = f"""
WITH {CORPUS}
SELECT id, content, row_number() OVER (ORDER BY content COLLATE "binary" ASC NULLS LAST, id) AS pos FROM corpus
"""

_TRIM = "regexp_replace(regexp_replace({x}, '^[\\s\\x1c-\\x1f]+', ''), '[\\s\\x1c-\\x1f]+$', '')"

COMBINE_COLUMNS = f"""
WITH {CORPUS}
SELECT id, 'Título: ' || {_TRIM.format(x='title')} || '; Conteúdo: ' || {_TRIM.format(x='content')} AS combined
FROM corpus
"""

DISPLAY_TEXT = f"""
WITH {CORPUS}, c AS (
  SELECT id, 'Título: ' || {_TRIM.format(x='title')} || '; Conteúdo: ' || {_TRIM.format(x='content')} AS combined FROM corpus
)
SELECT id, replace(replace(combined, 'Título: ', ''), '; Conteúdo: ', ':  ') AS readable, substring(combined, 1, 120) AS preview
FROM c WHERE combined IS NOT NULL
"""

GOLD_REPORT_SUPPORT = f"""
WITH {VALID_GOLD}
SELECT target, count(*) AS support FROM valid_gold GROUP BY target
"""

# A bracketed, comma-separated list of decimal or exponent numbers.
_NUM = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_LIST = f"\\s*\\[\\s*({_NUM}(\\s*,\\s*{_NUM})*)?\\s*\\]\\s*"
_PARSED = f"CASE WHEN regexp_full_match(embedding, '{_LIST}') THEN CAST(trim(embedding) AS DOUBLE[]) END"

PARSE_VECTORS = f"""
SELECT vector_id, post_id, model, {_PARSED} AS vector, CAST(len({_PARSED}) AS INTEGER) AS dims FROM post_vectors
"""

VECTOR_QUALITY_REPORT = f"""
WITH p AS (
  SELECT model, post_id, embedding, {_PARSED} AS v,
         CASE model WHEN 'ev-3' THEN 64 WHEN 'ev-2' THEN 32 END AS width
  FROM post_vectors
), f AS (
  SELECT *, embedding IS NULL AS failed, embedding IS NOT NULL AND v IS NULL AS malformed,
         v IS NOT NULL AND (width IS NULL OR len(v) <> width) AS wrong FROM p
)
SELECT model, count(*) AS rows, count_if(failed) AS failed, count_if(malformed) AS malformed,
       count_if(wrong) AS wrong_width, count_if(NOT failed AND NOT malformed AND NOT wrong) AS usable,
       count(DISTINCT post_id) FILTER (WHERE NOT failed AND NOT malformed AND NOT wrong) AS posts
FROM f GROUP BY model
"""

CURRENT_VECTORS = f"""
pv AS (SELECT post_id, modified, embedded_at, vector_id, {_PARSED} AS v FROM post_vectors WHERE model = 'ev-3'),
cur AS (
  SELECT post_id, modified, arg_max(v, (embedded_at, vector_id)) AS v FROM pv WHERE len(v) = 64
  GROUP BY post_id, modified
),
vecs AS (SELECT c.id, cur.v FROM corpus c JOIN cur ON cur.post_id = c.id AND cur.modified = c.modified)"""

L2_NORMALIZE = f"""
WITH {CORPUS}, {CURRENT_VECTORS}, n AS (SELECT id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM vecs)
SELECT id, list_transform(v, lambda x: CASE WHEN norm > 0 THEN x / norm ELSE 0.0 END) AS vector FROM n
"""

STANDARDIZE = f"""
WITH {CORPUS}, {CURRENT_VECTORS},
inp AS (
  SELECT vecs.id, vecs.v FROM vecs JOIN corpus c USING (id)
  WHERE NOT EXISTS (SELECT 1 FROM gold_labels g WHERE g.title IS NOT DISTINCT FROM c.title)
),
e AS (SELECT id, generate_subscripts(v, 1) AS d, unnest(v) AS x FROM inp),
st AS (SELECT d, avg(x) AS m, stddev_pop(x) AS s FROM e GROUP BY d)
SELECT id, list(CASE WHEN st.s = 0 THEN 0.0 ELSE (e.x - st.m) / st.s END ORDER BY e.d) AS z
FROM e JOIN st USING (d) GROUP BY id
"""

_EVALUATED = f"""
{CORPUS}, {CURRENT_VECTORS},
c1 AS (SELECT content, min(id) AS id FROM corpus GROUP BY content),
g1 AS (
  SELECT content, gold_id, target FROM (
    SELECT *, row_number() OVER (PARTITION BY content ORDER BY gold_id) AS rn FROM gold_labels
  ) WHERE rn = 1
),
aligned AS (SELECT c1.id, g1.gold_id, g1.target FROM c1 JOIN g1 ON c1.content IS NOT DISTINCT FROM g1.content),
gv AS (
  SELECT a.id, a.target, vecs.v FROM aligned a JOIN vecs USING (id)
  WHERE a.target IN ('Ciências', 'Eventos', 'Informes', 'Vagas')
),
ce AS (
  SELECT target, d, avg(x) AS m FROM (SELECT target, generate_subscripts(v, 1) AS d, unnest(v) AS x FROM gv)
  GROUP BY target, d
),
cen AS (SELECT target, list(m ORDER BY d) AS c FROM ce GROUP BY target),
dist AS (
  SELECT vecs.id, cen.target, sqrt(list_sum(list_transform(list_zip(vecs.v, cen.c), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS dd
  FROM vecs CROSS JOIN cen
),
pred AS (SELECT id, arg_min(target, (dd, target)) AS predicted, min(dd) AS distance FROM dist GROUP BY id),
ev AS (
  SELECT a.id, a.gold_id, a.target AS truth, p.predicted FROM aligned a JOIN pred p USING (id)
  WHERE a.target IN ('Ciências', 'Eventos', 'Informes', 'Vagas')
)"""

NEAREST_CENTROID_PREDICT = f"""
WITH {_EVALUATED}
SELECT id, predicted, distance FROM pred
"""

CONFUSION_MATRIX = f"""
WITH {_EVALUATED},
labels(l) AS (VALUES ('Ciências'), ('Eventos'), ('Informes'), ('Vagas'))
SELECT t.l AS truth, p.l AS predicted,
       (SELECT count(*) FROM ev WHERE ev.truth = t.l AND ev.predicted = p.l) AS rows
FROM labels t CROSS JOIN labels p
"""

ACCURACY = f"""
WITH {_EVALUATED}, {VALID_GOLD},
h AS (SELECT gold_id, row_number() OVER (ORDER BY md5('42:' || CAST(gold_id AS VARCHAR)), gold_id) AS r FROM valid_gold),
split AS (SELECT gold_id, CASE WHEN r <= ceil(0.1 * (SELECT count(*) FROM valid_gold)) THEN 'test' ELSE 'train' END AS split FROM h)
SELECT split, count(*) AS rows, count_if(truth = predicted) AS correct, count_if(truth = predicted) / count(*) AS accuracy
FROM ev JOIN split USING (gold_id) GROUP BY split
"""

CLASSIFICATION_REPORT = f"""
WITH {_EVALUATED},
labels AS (SELECT truth AS label FROM ev UNION SELECT predicted FROM ev WHERE predicted IS NOT NULL),
per AS (
  SELECT label,
         count_if(ev.truth = label AND ev.predicted = label) AS tp,
         count_if(ev.predicted = label) AS pn,
         count_if(ev.truth = label) AS support
  FROM labels CROSS JOIN ev GROUP BY label
),
m AS (
  SELECT label, CASE WHEN pn = 0 THEN 0.0 ELSE tp / pn END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support, tp FROM per
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT sum(support) AS n, sum(tp) AS tp FROM f)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', tp / n, tp / n, tp / n, n FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""
