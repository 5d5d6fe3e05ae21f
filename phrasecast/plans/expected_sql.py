"""DuckDB SQL stating what the jobs return, over the stored tables as views.

Each constant is a complete query named for the job result it computes.  They
are test oracles: straightforward single-machine SQL over whole tables (files
assembled into one string, plain windows), so they check the Spark plans,
which avoid exactly those shortcuts, on small data.
"""

# Distinct lines, file texts and sentence records (every '.' ends a sentence;
# an empty piece after a final '.' is not one).
_SENTENCES = r"""
lines AS (
  SELECT file_id, line_no, any_value(line) AS line
  FROM corpus_lines GROUP BY file_id, line_no),
files AS (
  SELECT file_id, count(*) AS n_lines,
         string_agg(line, chr(10) ORDER BY line_no) AS text
  FROM lines GROUP BY file_id),
split_files AS (
  SELECT file_id, string_split(text, '.') AS parts FROM files),
numbered AS (
  SELECT file_id, parts, unnest(range(1, len(parts) + 1)) AS i FROM split_files),
sentences AS (
  SELECT file_id, i - 1 AS sentence_no, parts[i] AS sentence
  FROM numbered WHERE NOT (i = len(parts) AND parts[i] = ''))
"""

# Normalized sentences and their tokens (a leading non-letter gives '').
_TOKENS = _SENTENCES + r""",
normalized AS (
  SELECT file_id, sentence_no,
         regexp_replace(regexp_replace(lower(sentence), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                        '[^a-z]', ' ', 'g') AS normalized
  FROM sentences),
tokens AS (
  SELECT file_id, sentence_no, normalized,
         string_split_regex(rtrim(normalized), ' +') AS tokens
  FROM normalized)
"""

# Phrase occurrences of 2..5 tokens and their corpus-wide counts.
_COUNTS = _TOKENS + r""",
starts AS (
  SELECT file_id, sentence_no, tokens, unnest(range(0, len(tokens) - 1)) AS start FROM tokens),
occurrences AS (
  SELECT file_id, sentence_no, start, n,
         trim(array_to_string(list_slice(tokens, start + 1, start + n), ' ')) AS phrase
  FROM starts, range(2, 6) AS r(n) WHERE start + n <= len(tokens)),
counts AS (
  SELECT phrase, count(*) AS "count" FROM occurrences GROUP BY phrase)
"""

# Candidates (count >= 2) split into context and next word, ranked.
_RANKED = _COUNTS + r""",
candidates AS (
  SELECT regexp_replace(phrase, ' ?[^ ]+$', '') AS starting_phrase,
         regexp_extract(phrase, '[^ ]+$') AS following_word, "count"
  FROM counts WHERE "count" >= 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY starting_phrase
                               ORDER BY "count" DESC, following_word) AS rank
  FROM candidates),
model AS (
  SELECT starting_phrase, following_word, "count" FROM ranked WHERE rank <= 10)
"""

CORPUS_FILE_TEXTS = "WITH" + _SENTENCES + r"""
SELECT f.file_id, m.path, f.n_lines, f.text
FROM files f LEFT JOIN corpus_files m USING (file_id)
"""

CORPUS_SENTENCES = "WITH" + _SENTENCES + "SELECT file_id, sentence_no, sentence FROM sentences"

SENTENCE_TOKENS = "WITH" + _TOKENS + "SELECT file_id, sentence_no, normalized, tokens FROM tokens"

NGRAM_OCCURRENCES = "WITH" + _COUNTS + "SELECT file_id, sentence_no, start, n, phrase FROM occurrences"

CORPUS_PHRASE_COUNTS = "WITH" + _COUNTS + "SELECT phrase, \"count\" FROM counts"

CORPUS_MODEL = "WITH" + _RANKED + "SELECT * FROM model"

RANKED_NEXT_WORDS = "WITH" + _RANKED + r"""
SELECT starting_phrase, following_word, "count", rank, rank <= 10 AS kept FROM ranked
"""

CONTEXT_FANOUT = "WITH" + _RANKED + r"""
SELECT starting_phrase, count(*) AS candidates, least(count(*), 10) AS kept,
       CAST(sum("count") AS BIGINT) AS total,
       CAST(sum(CASE WHEN rank <= 10 THEN "count" ELSE 0 END) AS BIGINT) AS kept_total
FROM ranked GROUP BY starting_phrase
"""

TIE_AT_CUT_CONTEXTS = "WITH" + _RANKED + r""",
cut AS (
  SELECT starting_phrase, max(CASE WHEN rank = 10 THEN "count" END) AS c10,
         max(CASE WHEN rank = 11 THEN "count" END) AS c11
  FROM ranked GROUP BY starting_phrase)
SELECT r.starting_phrase, c.c10 AS cut_count, count(*) AS tied,
       CAST(sum(CASE WHEN r.rank <= 10 THEN 1 ELSE 0 END) AS BIGINT) AS tied_kept
FROM ranked r JOIN cut c ON r.starting_phrase = c.starting_phrase AND r."count" = c.c10
WHERE c.c10 = c.c11
GROUP BY r.starting_phrase, c.c10
"""

NGRAM_COUNTS_BY_LENGTH = "WITH" + _COUNTS + r"""
SELECT len(string_split(phrase, ' ')) AS words, count(*) AS distinct_phrases,
       CAST(sum("count") AS BIGINT) AS occurrences,
       CAST(sum(CASE WHEN "count" >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS frequent_phrases
FROM counts GROUP BY 1
"""

MODEL_SIZE_BY_THRESHOLD = "WITH" + _COUNTS + r""",
candidates AS (
  SELECT regexp_replace(phrase, ' ?[^ ]+$', '') AS starting_phrase,
         regexp_extract(phrase, '[^ ]+$') AS following_word, "count"
  FROM counts WHERE "count" >= 2),
per_m AS (
  SELECT m AS min_count, c.* FROM candidates c, range(2, 11) AS t(m) WHERE c."count" >= m),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY min_count, starting_phrase
                               ORDER BY "count" DESC, following_word) AS rank
  FROM per_m)
SELECT min_count, count(*) AS rows, count(DISTINCT starting_phrase) AS contexts,
       CAST(sum("count") AS BIGINT) AS total
FROM ranked WHERE rank <= 10 GROUP BY min_count
"""

CORPUS_TOKEN_PROFILE = "WITH" + _TOKENS + r""",
per_file AS (
  SELECT file_id, count(*) AS sentences,
         CAST(sum(len(list_filter(tokens, lambda t: t <> ''))) AS BIGINT) AS tokens,
         CAST(sum(greatest(len(tokens) - 1, 0) + greatest(len(tokens) - 2, 0)
                  + greatest(len(tokens) - 3, 0) + greatest(len(tokens) - 4, 0)) AS BIGINT) AS occurrences
  FROM tokens GROUP BY file_id),
letters AS (
  SELECT file_id,
         CAST(sum(length(regexp_replace(lower(line), '[^\pL]', '', 'g'))
                  - length(regexp_replace(lower(line), '[^a-z]', '', 'g'))) AS BIGINT) AS letters_lost
  FROM lines GROUP BY file_id)
SELECT l.file_id, coalesce(p.sentences, 0) AS sentences, coalesce(p.tokens, 0) AS tokens,
       coalesce(p.occurrences, 0) AS occurrences, l.letters_lost
FROM letters l LEFT JOIN per_file p USING (file_id)
"""

# Requests (one per request_id, keyword present), their distinct lower-cased
# keywords and the top ten matches of each keyword (LIKE with backslash escapes;
# a backslash before an ordinary character only makes it literal).
_MATCHES = r"""
reqs AS (
  SELECT request_id, any_value(session_id) AS session_id, any_value(keyword) AS keyword,
         any_value(received_at) AS received_at
  FROM keystrokes WHERE keyword IS NOT NULL GROUP BY request_id),
kws AS (SELECT DISTINCT lower(keyword) AS keyword_lower FROM reqs),
pats AS (
  SELECT keyword_lower,
         regexp_replace(keyword_lower || '%', '(?s)(\\[%_\\])|\\(.)', '\1\2', 'g') AS pat
  FROM kws),
matches AS (
  SELECT p.keyword_lower, m.starting_phrase, m.following_word, m."count"
  FROM pats p JOIN ngram_model m ON lower(m.starting_phrase) LIKE p.pat ESCAPE '\'),
top AS (
  SELECT *, row_number() OVER (PARTITION BY keyword_lower
                               ORDER BY "count" DESC, starting_phrase, following_word) AS rank
  FROM matches QUALIFY rank <= 10),
answered AS (SELECT DISTINCT keyword_lower FROM top)
"""

SUGGEST_KEYWORD = r"""
WITH m AS (
  SELECT starting_phrase, following_word, "count" FROM ngram_model
  WHERE lower(starting_phrase) LIKE 'th%' ESCAPE '\'
  ORDER BY "count" DESC, starting_phrase, following_word LIMIT 10)
SELECT row_number() OVER (ORDER BY "count" DESC, starting_phrase, following_word) AS rank,
       starting_phrase, following_word, "count",
       starting_phrase || ' ' || following_word AS suggestion,
       replace(starting_phrase || ' ' || following_word, 'th', '<b>th</b>') AS highlighted
FROM m
"""

SUGGEST_REQUESTS = "WITH" + _MATCHES + r"""
SELECT r.request_id, r.keyword, t.rank, t.starting_phrase, t.following_word, t."count",
       t.starting_phrase || ' ' || t.following_word AS suggestion,
       CASE WHEN r.keyword = '' THEN t.starting_phrase || ' ' || t.following_word
            ELSE replace(t.starting_phrase || ' ' || t.following_word, r.keyword,
                         '<b>' || r.keyword || '</b>') END AS highlighted
FROM reqs r JOIN top t ON lower(r.keyword) = t.keyword_lower
"""

DISTINCT_KEYWORD_SUGGESTIONS = "WITH" + _MATCHES + r""",
demand AS (SELECT lower(keyword) AS keyword_lower, count(*) AS requests FROM reqs GROUP BY 1)
SELECT t.keyword_lower, d.requests, t.rank, t.starting_phrase, t.following_word, t."count"
FROM top t JOIN demand d USING (keyword_lower)
"""

ZERO_RESULT_KEYWORDS = "WITH" + _MATCHES + r"""
SELECT lower(keyword) AS keyword_lower, count(*) AS requests, count(DISTINCT session_id) AS sessions
FROM reqs WHERE lower(keyword) NOT IN (SELECT keyword_lower FROM answered)
GROUP BY 1
"""

KEYWORD_LENGTH_PROFILE = "WITH" + _MATCHES + r"""
SELECT length(keyword) AS length, count(*) AS requests,
       CAST(sum(CASE WHEN lower(keyword) NOT IN (SELECT keyword_lower FROM answered) THEN 1 ELSE 0 END)
            AS BIGINT) AS zero_results,
       count(DISTINCT session_id) AS sessions
FROM reqs GROUP BY 1
"""

TOP_TYPED_KEYWORDS = r"""
WITH reqs AS (
  SELECT request_id, any_value(keyword) AS keyword FROM keystrokes
  WHERE keyword IS NOT NULL GROUP BY request_id),
per_kw AS (SELECT lower(keyword) AS keyword_lower, count(*) AS requests FROM reqs GROUP BY 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY requests DESC, keyword_lower) AS rank, keyword_lower, requests
  FROM per_kw) WHERE rank <= 100
"""

PREFIX_SUGGESTION_CACHE = r"""
WITH m AS (SELECT starting_phrase, following_word, "count", lower(starting_phrase) AS cl FROM ngram_model),
prefixes AS (
  SELECT DISTINCT substring(cl, 1, n) AS prefix
  FROM m, range(0, 9) AS t(n) WHERE n <= length(cl)),
cands AS (
  SELECT p.prefix, m.starting_phrase, m.following_word, m."count"
  FROM prefixes p JOIN m ON starts_with(m.cl, p.prefix)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY prefix
                               ORDER BY "count" DESC, starting_phrase, following_word) AS rank
  FROM cands)
SELECT prefix, rank, starting_phrase, following_word, "count" FROM ranked WHERE rank <= 10
"""

SESSION_SUMMARY = "WITH" + _MATCHES + r""",
all_reqs AS (
  SELECT request_id, any_value(session_id) AS session_id, any_value(received_at) AS received_at
  FROM keystrokes GROUP BY request_id),
looked AS (
  SELECT session_id, count(*) AS requests, min(received_at) AS first_seen, max(received_at) AS last_seen
  FROM all_reqs GROUP BY session_id),
zero AS (
  SELECT session_id, count(*) AS zero_results FROM reqs
  WHERE lower(keyword) NOT IN (SELECT keyword_lower FROM answered) GROUP BY session_id),
subs AS (
  SELECT session_id, count(DISTINCT seq) AS submissions FROM submissions
  WHERE keyword IS NOT NULL GROUP BY session_id),
sessions AS (SELECT session_id FROM looked UNION SELECT session_id FROM subs)
SELECT s.session_id, coalesce(l.requests, 0) AS requests, coalesce(z.zero_results, 0) AS zero_results,
       l.first_seen, l.last_seen, coalesce(b.submissions, 0) AS submissions
FROM sessions s LEFT JOIN looked l USING (session_id) LEFT JOIN zero z USING (session_id)
LEFT JOIN subs b USING (session_id)
"""

SUGGESTION_ACCEPTANCE = "WITH" + _MATCHES + r""",
subs AS (
  SELECT seq, any_value(session_id) AS session_id, any_value(submitted_at) AS submitted_at,
         any_value(keyword) AS keyword
  FROM submissions WHERE keyword IS NOT NULL GROUP BY seq),
last AS (
  SELECT s.seq, s.session_id, s.keyword,
         (SELECT r.request_id FROM reqs r
          WHERE r.session_id = s.session_id AND r.received_at <= s.submitted_at
          ORDER BY r.received_at DESC, r.request_id DESC LIMIT 1) AS last_request_id
  FROM subs s)
SELECT l.seq, l.session_id, l.last_request_id,
       coalesce((SELECT bool_or(t.starting_phrase || ' ' || t.following_word = l.keyword)
                 FROM reqs r JOIN top t ON lower(r.keyword) = t.keyword_lower
                 WHERE r.request_id = l.last_request_id), false) AS accepted
FROM last l
"""

# Submissions with text, one per seq; their tallies per match key (lower case,
# trailing spaces removed); the stored model with its match keys.
_TALLIES = r"""
subs AS (
  SELECT seq, any_value(keyword) AS keyword, any_value(session_id) AS session_id,
         any_value(submitted_at) AS submitted_at
  FROM submissions WHERE keyword IS NOT NULL GROUP BY seq),
t AS (
  SELECT rtrim(lower(keyword), ' ') AS k, arg_min(keyword, seq) AS keyword,
         min(seq) AS first_seq, count(*) AS n
  FROM subs GROUP BY 1)
"""

_APPLY = r"""
SELECT m.starting_phrase, m.following_word, m."count" + coalesce(t.n, 0) AS "count"
FROM m LEFT JOIN t USING (k)
UNION ALL
SELECT keyword, '', n FROM t WHERE k NOT IN (SELECT k FROM m)
"""

APPLY_FEEDBACK = "WITH" + _TALLIES + r""",
m AS (SELECT *, rtrim(lower(starting_phrase), ' ') AS k FROM ngram_model)
""" + _APPLY

REBUILD_WITH_FEEDBACK = "WITH" + _RANKED + "," + _TALLIES + r""",
m AS (SELECT *, rtrim(lower(starting_phrase), ' ') AS k FROM model)
""" + _APPLY

SUBMISSION_OUTCOMES = "WITH" + _TALLIES + r""",
m AS (SELECT DISTINCT rtrim(lower(starting_phrase), ' ') AS k FROM ngram_model),
unknown AS (SELECT k, first_seq FROM t WHERE k NOT IN (SELECT k FROM m))
SELECT s.seq, s.keyword,
       CASE WHEN u.first_seq = s.seq THEN 'added' ELSE 'incremented' END AS outcome
FROM subs s LEFT JOIN unknown u ON rtrim(lower(s.keyword), ' ') = u.k
"""

KNOWN_SUBMITTED_CONTEXTS = r"""
WITH keys AS (
  SELECT DISTINCT rtrim(lower(keyword), ' ') AS match_key FROM submissions WHERE keyword IS NOT NULL)
SELECT k.match_key, m.starting_phrase, m.following_word, m."count"
FROM keys k JOIN ngram_model m ON rtrim(lower(m.starting_phrase), ' ') = k.match_key
"""

CASE_VARIANT_CONTEXTS = r"""
SELECT rtrim(lower(starting_phrase), ' ') AS match_key,
       list_sort(list(DISTINCT starting_phrase)) AS spellings, count(*) AS rows
FROM ngram_model GROUP BY 1 HAVING count(DISTINCT starting_phrase) >= 2
"""

FEEDBACK_DAILY_SNAPSHOTS = "WITH" + _TALLIES + r""",
s AS (SELECT seq, CAST(submitted_at AS DATE) AS day, rtrim(lower(keyword), ' ') AS k FROM subs),
base AS (SELECT rtrim(lower(starting_phrase), ' ') AS k, count(*) AS r FROM ngram_model GROUP BY 1),
firsts AS (SELECT k, min(day) AS first_day FROM s GROUP BY k),
days AS (
  SELECT CAST(unnest(range(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP) + INTERVAL 1 DAY,
                           INTERVAL 1 DAY)) AS DATE) AS day FROM s),
per_day AS (
  SELECT d.day,
         (SELECT count(*) FROM firsts f LEFT JOIN base b USING (k)
          WHERE b.r IS NULL AND f.first_day = d.day) AS added,
         (SELECT count(*) FROM s WHERE s.day = d.day) AS nsubs,
         (SELECT coalesce(sum(coalesce(b.r, 1)), 0) FROM s LEFT JOIN base b USING (k)
          WHERE s.day = d.day) AS delta
  FROM days d),
start AS (SELECT count(*) AS r0, coalesce(sum("count"), 0) AS t0 FROM ngram_model)
SELECT day, CAST(r0 + sum(added) OVER (ORDER BY day) AS BIGINT) AS rows,
       CAST(t0 + sum(delta) OVER (ORDER BY day) AS BIGINT) AS total,
       added, nsubs - added AS incremented
FROM per_day, start
"""

KEYSTROKE_QUARANTINE = r"""
WITH g AS (
  SELECT request_id, any_value(session_id) AS session_id, any_value(received_at) AS received_at,
         count(*) AS c, bool_or(keyword IS NULL) AS nk
  FROM keystrokes GROUP BY request_id)
SELECT request_id, session_id, received_at, reason FROM (
  SELECT request_id, session_id, received_at,
         CASE WHEN nk THEN 'null_keyword' ELSE 'repeat' END AS reason,
         unnest(range(0, CASE WHEN nk THEN c ELSE c - 1 END)) AS i
  FROM g)
"""

SUBMISSION_QUARANTINE = r"""
WITH g AS (
  SELECT seq, any_value(session_id) AS session_id, any_value(submitted_at) AS submitted_at,
         count(*) AS c, bool_or(keyword IS NULL) AS nk
  FROM submissions GROUP BY seq)
SELECT seq, session_id, submitted_at, reason FROM (
  SELECT seq, session_id, submitted_at,
         CASE WHEN nk THEN 'null_keyword' ELSE 'repeat' END AS reason,
         unnest(range(0, CASE WHEN nk THEN c ELSE c - 1 END)) AS i
  FROM g)
"""

CORPUS_INGEST_QUARANTINE = r"""
WITH g AS (SELECT file_id, line_no, line, count(*) AS copies FROM corpus_lines GROUP BY ALL),
f AS (SELECT DISTINCT file_id FROM corpus_files),
x AS (
  SELECT g.file_id, g.line_no, g.copies,
         CASE WHEN f.file_id IS NULL THEN 'orphan' ELSE 'repeat' END AS reason,
         CASE WHEN f.file_id IS NULL THEN g.copies ELSE g.copies - 1 END AS times
  FROM g LEFT JOIN f ON g.file_id = f.file_id)
SELECT file_id, line_no, reason, copies FROM (
  SELECT file_id, line_no, reason, copies, unnest(range(0, times)) AS i FROM x)
"""

# Count lines stripped of U+0000..U+0020 at both ends and split at tabs.
_COUNT_FIELDS = r"""
fields AS (
  SELECT path, value,
         string_split(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
  FROM count_lines),
classified AS (
  SELECT path, value, f,
         CASE WHEN len(f) <> 2 THEN 'fields'
              WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'count'
              WHEN TRY_CAST(f[2] AS BIGINT) < 0 THEN 'negative' END AS reason,
         CASE WHEN len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS n
  FROM fields),
valid AS (
  SELECT f[1] AS raw_phrase, n AS "count" FROM classified WHERE n IS NOT NULL)
"""

COUNT_LINES_QUARANTINE = "WITH" + _COUNT_FIELDS + r"""
SELECT path, value, reason FROM classified WHERE reason IS NOT NULL
"""

MERGE_COUNT_LINES = "WITH" + _COUNT_FIELDS + r"""
SELECT array_to_string(list_filter(regexp_split_to_array(raw_phrase, '[ \t\n\x0B\f\r]+'), lambda w: w <> ''), ' ')
         AS phrase,
       CAST(sum("count") AS BIGINT) AS "count", count(*) AS lines
FROM valid GROUP BY 1
"""

_COUNT_MODEL = r""",
words AS (
  SELECT list_filter(regexp_split_to_array(raw_phrase, '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS w,
         "count" FROM cands WHERE "count" >= 2),
split AS (
  SELECT array_to_string(list_slice(w, 1, len(w) - 1), ' ') AS starting_phrase,
         w[len(w)] AS following_word, "count" FROM words WHERE len(w) >= 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY starting_phrase
                               ORDER BY "count" DESC, following_word) AS rank FROM split)
SELECT starting_phrase, following_word, "count" FROM ranked WHERE rank <= 10
"""

BUILD_MODEL_FROM_COUNTS = "WITH" + _COUNT_FIELDS + r""",
cands AS (SELECT raw_phrase, "count" FROM valid)""" + _COUNT_MODEL

BUILD_MODEL_FROM_MERGED_COUNTS = "WITH" + _COUNT_FIELDS + r""",
cands AS (
  SELECT array_to_string(list_filter(regexp_split_to_array(raw_phrase, '[ \t\n\x0B\f\r]+'),
                                     lambda w: w <> ''), ' ') AS raw_phrase,
         CAST(sum("count") AS BIGINT) AS "count"
  FROM valid GROUP BY 1)""" + _COUNT_MODEL

DEDUPE_MODEL_TABLE = r"""
SELECT starting_phrase, following_word, "count", count(*) AS copies FROM ngram_model GROUP BY ALL
"""

MODEL_ROUND_TRIP = r"""SELECT starting_phrase, following_word, "count" FROM ngram_model"""

MODEL_TABLE_CHECKS = r"""
WITH m AS (SELECT * FROM ngram_model)
SELECT 'repeated_row' AS "check",
       (SELECT count(*) FROM m) - (SELECT count(*) FROM (SELECT DISTINCT * FROM m)) AS violations
UNION ALL SELECT 'over_top_k', (SELECT count(*) FROM (SELECT starting_phrase FROM m GROUP BY 1
                                                     HAVING count(*) > 10))
UNION ALL SELECT 'feedback_row', (SELECT count(*) FROM m WHERE following_word = '')
UNION ALL SELECT 'below_threshold', (SELECT count(*) FROM m WHERE "count" < 2 AND following_word <> '')
UNION ALL SELECT 'not_normalized', (SELECT count(*) FROM m
  WHERE (starting_phrase <> '' AND NOT regexp_full_match(starting_phrase, '[a-z]+( [a-z]+)*'))
     OR (following_word <> '' AND NOT regexp_full_match(following_word, '[a-z]+( [a-z]+)*')))
UNION ALL SELECT 'nonpositive_count', (SELECT count(*) FROM m WHERE "count" <= 0)
"""

DUPLICATE_CORPUS_FILES = "WITH" + _SENTENCES + r""",
grp AS (
  SELECT text, min(file_id) AS group_id, list_sort(list(file_id)) AS members,
         any_value(n_lines) AS n_lines
  FROM files GROUP BY text HAVING count(*) >= 2)
SELECT g.group_id, g.members, g.n_lines,
       (SELECT count(DISTINCT m.path) FROM corpus_files m WHERE list_contains(g.members, m.file_id)) AS paths
FROM grp g
"""

BUILD_MODEL_DEDUP_CORPUS = "WITH" + _RANKED.replace(
    "FROM files)", "FROM files WHERE file_id IN (SELECT min(file_id) FROM files GROUP BY text))"
) + "SELECT * FROM model"

BUILD_MODEL_TEXTBOOK = "WITH" + _RANKED.replace(
    "string_split_regex(rtrim(normalized), ' +')", "string_split_regex(trim(normalized), ' +')"
) + "SELECT * FROM model"

_MODEL_DIFF_BUILT = "WITH" + _RANKED + r""",
stored AS (
  SELECT starting_phrase, following_word, count(*) AS stored_rows, max("count") AS stored_count
  FROM ngram_model GROUP BY 1, 2)
SELECT coalesce(s.starting_phrase, b.starting_phrase) AS starting_phrase,
       coalesce(s.following_word, b.following_word) AS following_word,
       coalesce(s.stored_rows, 0) AS stored_rows, s.stored_count, b."count" AS built_count,
       CASE WHEN s.stored_count IS NULL THEN 'only_built' WHEN b."count" IS NULL THEN 'only_stored'
            WHEN s.stored_count = b."count" THEN 'same' ELSE 'changed' END AS status
FROM stored s FULL JOIN model b
  ON s.starting_phrase = b.starting_phrase AND s.following_word = b.following_word
"""
MODEL_DIFF = _MODEL_DIFF_BUILT

NEXT_WORD_HIT_RATE = "WITH" + _RANKED.replace(
    "SELECT phrase, count(*) AS \"count\" FROM occurrences GROUP BY phrase",
    "SELECT phrase, count(*) AS \"count\" FROM occurrences WHERE file_id % 10 <> 0 GROUP BY phrase"
) + r""",
test AS (
  SELECT len(string_split(phrase, ' ')) AS words,
         regexp_replace(phrase, ' ?[^ ]+$', '') AS starting_phrase,
         regexp_extract(phrase, '[^ ]+$') AS following_word
  FROM occurrences WHERE file_id % 10 = 0 AND phrase LIKE '% %')
SELECT w.words, count(t.words) AS occurrences, count(m.following_word) AS hits,
       count(m.following_word) / nullif(count(t.words), 0) AS hit_rate
FROM range(2, 6) w(words) LEFT JOIN test t ON w.words = t.words LEFT JOIN model m
  ON t.starting_phrase = m.starting_phrase AND t.following_word = m.following_word
GROUP BY w.words
"""

BUILD_MODEL_PER_SOURCE = "WITH" + _COUNTS.replace(
    "counts AS (\n  SELECT phrase, count(*) AS \"count\" FROM occurrences GROUP BY phrase)",
    "counts AS (\n  SELECT coalesce(f.source, 'unknown') AS source, o.phrase, count(*) AS \"count\"\n"
    "  FROM occurrences o LEFT JOIN corpus_files f ON o.file_id = f.file_id GROUP BY 1, 2)"
) + r""",
candidates AS (
  SELECT source, regexp_replace(phrase, ' ?[^ ]+$', '') AS starting_phrase,
         regexp_extract(phrase, '[^ ]+$') AS following_word, "count"
  FROM counts WHERE "count" >= 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, starting_phrase
                               ORDER BY "count" DESC, following_word) AS rank FROM candidates)
SELECT source, starting_phrase, following_word, "count" FROM ranked WHERE rank <= 10
"""

LEADING_BLANK_IMPACT = "WITH" + _TOKENS + r""",
variants AS (
  SELECT 'a' AS v, tokens FROM tokens
  UNION ALL
  SELECT 'b', string_split_regex(trim(normalized), ' +') FROM tokens),
starts AS (SELECT v, tokens, unnest(range(0, len(tokens) - 1)) AS start FROM variants),
occurrences AS (
  SELECT v, trim(array_to_string(list_slice(tokens, start + 1, start + n), ' ')) AS phrase
  FROM starts, range(2, 6) AS r(n) WHERE start + n <= len(tokens)),
counts AS (SELECT v, phrase, count(*) AS "count" FROM occurrences GROUP BY v, phrase),
candidates AS (
  SELECT v, regexp_replace(phrase, ' ?[^ ]+$', '') AS starting_phrase,
         regexp_extract(phrase, '[^ ]+$') AS following_word, "count"
  FROM counts WHERE "count" >= 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY v, starting_phrase
                               ORDER BY "count" DESC, following_word) AS rank FROM candidates),
a AS (SELECT * FROM ranked WHERE v = 'a' AND rank <= 10),
b AS (SELECT * FROM ranked WHERE v = 'b' AND rank <= 10)
SELECT coalesce(a.starting_phrase, b.starting_phrase) AS starting_phrase,
       coalesce(a.following_word, b.following_word) AS following_word,
       a."count" AS count_a, b."count" AS count_b,
       CASE WHEN b."count" IS NULL THEN 'only_a' WHEN a."count" IS NULL THEN 'only_b' ELSE 'changed' END AS status
FROM a FULL JOIN b ON a.starting_phrase = b.starting_phrase AND a.following_word = b.following_word
WHERE a."count" IS DISTINCT FROM b."count"
"""

STREAM_KEYSTROKE_DEDUPE = r"""
SELECT request_id, any_value(session_id) AS session_id, any_value(typed_at) AS typed_at,
       any_value(received_at) AS received_at, any_value(keyword) AS keyword
FROM keystrokes GROUP BY request_id
"""

SUBMISSION_TALLIES = "WITH" + _TALLIES + r"""
SELECT k AS match_key, keyword, first_seq, n FROM t
"""

ZERO_RESULT_REQUESTS = "WITH" + _MATCHES + r"""
SELECT request_id, session_id, keyword, received_at FROM reqs
WHERE lower(keyword) NOT IN (SELECT keyword_lower FROM answered)
"""

MODEL_SIZE_BY_TOP_K = "WITH" + _RANKED + r"""
SELECT k AS top_k, count(*) AS rows, count(DISTINCT starting_phrase) AS contexts,
       CAST(sum("count") AS BIGINT) AS total
FROM ranked, range(1, 21) AS t(k) WHERE rank <= k GROUP BY k
"""

LOOKUP_CACHE_COVERAGE = r"""
WITH reqs AS (
  SELECT request_id, any_value(keyword) AS keyword, any_value(received_at) AS received_at
  FROM keystrokes WHERE keyword IS NOT NULL GROUP BY request_id)
SELECT CAST(received_at AS DATE) AS day, count(*) AS requests,
       CAST(sum(CASE WHEN NOT regexp_matches(lower(keyword), '[%_\\]') AND length(keyword) <= 8
                     THEN 1 ELSE 0 END) AS BIGINT) AS cacheable,
       sum(CASE WHEN NOT regexp_matches(lower(keyword), '[%_\\]') AND length(keyword) <= 8
                THEN 1 ELSE 0 END) / count(*) AS cacheable_share
FROM reqs GROUP BY 1
"""

# A document plays the part of a file with one line.
DOCUMENT_MODEL = "WITH" + _RANKED.replace(
    "FROM corpus_lines", "FROM (SELECT doc_id AS file_id, 1 AS line_no, text AS line FROM documents WHERE text IS NOT NULL)"
) + "SELECT * FROM model"

CURRENT_PHRASE_COUNTS = "WITH" + _COUNTS.replace("FROM corpus_lines", r"""FROM corpus_lines WHERE file_id NOT IN (
    SELECT file_id FROM (
      SELECT file_id, row_number() OVER (PARTITION BY path ORDER BY added_at DESC, file_id DESC) AS place
      FROM corpus_files) WHERE place > 1)""") + "SELECT phrase, \"count\" FROM counts"

PREFIX_CACHE_LOOKUP = r"""
SELECT *, CASE WHEN regexp_matches(lower(keyword), '[%_\\]') OR length(lower(keyword)) > 8
               THEN 'model' ELSE 'cache' END AS answered_from
FROM (""" + SUGGEST_REQUESTS + ")"

REBUILD_ANSWER_CHANGES = "WITH" + _RANKED + "," + _TALLIES + r""",
m AS (SELECT *, rtrim(lower(starting_phrase), ' ') AS k FROM model),
rebuilt_model AS (""" + _APPLY + ")," + _MATCHES + r""",
new_top AS (
  SELECT p.keyword_lower, m.starting_phrase, m.following_word,
         row_number() OVER (PARTITION BY p.keyword_lower
                            ORDER BY m."count" DESC, m.starting_phrase, m.following_word) AS rank
  FROM pats p JOIN rebuilt_model m ON lower(m.starting_phrase) LIKE p.pat ESCAPE '\'
  QUALIFY rank <= 10),
demand AS (SELECT lower(keyword) AS keyword_lower, count(*) AS requests FROM reqs GROUP BY 1),
o AS (
  SELECT keyword_lower, count(*) AS served,
         max(CASE WHEN rank = 1 THEN [starting_phrase, following_word] END) AS best FROM top GROUP BY 1),
n AS (
  SELECT keyword_lower, count(*) AS rebuilt,
         max(CASE WHEN rank = 1 THEN [starting_phrase, following_word] END) AS best FROM new_top GROUP BY 1),
b AS (
  SELECT keyword_lower, count(*) AS kept FROM (
    SELECT keyword_lower, starting_phrase, following_word FROM top
    INTERSECT SELECT keyword_lower, starting_phrase, following_word FROM new_top) GROUP BY 1)
SELECT keyword_lower, requests, coalesce(served, 0) AS served, coalesce(rebuilt, 0) AS rebuilt,
       coalesce(kept, 0) AS kept, o.best IS DISTINCT FROM n.best AS first_changed
FROM demand LEFT JOIN o USING (keyword_lower) LEFT JOIN n USING (keyword_lower) LEFT JOIN b USING (keyword_lower)
"""

# Every character typed of every submitted text, looked up in the whole model.
KEYSTROKES_SAVED = r"""
WITH subs AS (
  SELECT seq, lower(any_value(keyword)) AS t FROM submissions WHERE keyword IS NOT NULL GROUP BY seq),
typed AS (SELECT t, unnest(range(2, length(t) + 1)) AS k FROM (SELECT DISTINCT t FROM subs)),
pats AS (
  SELECT DISTINCT t[:k] AS p,
         regexp_replace(t[:k] || '%', '(?s)(\\[%_\\])|\\(.)', '\1\2', 'g') AS pat
  FROM typed),
top AS (
  SELECT p, rtrim(lower(starting_phrase || ' ' || following_word), ' ') AS s
  FROM pats JOIN ngram_model ON lower(starting_phrase) LIKE pat ESCAPE '\'
  QUALIFY row_number() OVER (PARTITION BY p ORDER BY "count" DESC, starting_phrase, following_word) <= 10),
helps AS (
  SELECT t, k, length(s) - k AS saved FROM typed JOIN top ON t[:k] = p
  WHERE starts_with(t, s) AND length(s) > k),
best AS (SELECT t, max(saved) AS saved, arg_max(k, (saved, -k)) AS k FROM helps GROUP BY t)
SELECT seq, length(t) AS length, k AS typed, coalesce(saved, 0) AS saved FROM subs LEFT JOIN best USING (t)
"""

SUGGESTION_CLICK_THROUGH = r"""
WITH shown AS (
  SELECT suggestion, count(DISTINCT a.request_id) AS shown, count(DISTINCT k.session_id) AS sessions
  FROM (""" + SUGGEST_REQUESTS + r""") a JOIN keystrokes k USING (request_id) GROUP BY suggestion),
posted AS (SELECT seq, any_value(keyword) AS keyword FROM submissions GROUP BY seq),
taken AS (
  SELECT keyword AS suggestion, count(*) AS accepted
  FROM (""" + SUGGESTION_ACCEPTANCE + r""") JOIN posted USING (seq) WHERE accepted GROUP BY keyword)
SELECT suggestion, shown, sessions, coalesce(accepted, 0) AS accepted, coalesce(accepted, 0) / shown AS accepted_share
FROM shown LEFT JOIN taken USING (suggestion)
"""

NEXT_WORD_COMPLETION = r"""
WITH texts AS (
  SELECT DISTINCT lower(keyword) AS t, regexp_replace(lower(keyword), '[^a-z]', ' ', 'g') AS p
  FROM keystrokes WHERE keyword IS NOT NULL),
parts AS (
  SELECT t, regexp_extract(p, '[a-z]*$') AS part,
         list_filter(string_split(regexp_replace(p, '[a-z]*$', ''), ' '), lambda w: w <> '') AS words
  FROM texts),
contexts AS (
  SELECT t, part, n, array_to_string(words[len(words) - n + 1:], ' ') AS context
  FROM parts, range(1, 5) AS r(n) WHERE n <= len(words)),
found AS (
  SELECT t, n, context, following_word, max("count") AS c
  FROM contexts JOIN ngram_model ON starting_phrase = context
  WHERE following_word <> '' AND starts_with(following_word, part) GROUP BY ALL),
longest AS (SELECT * FROM found QUALIFY n = max(n) OVER (PARTITION BY t))
SELECT t AS keyword_lower, row_number() OVER (PARTITION BY t ORDER BY c DESC, following_word) AS rank,
       context, following_word, c AS "count"
FROM longest QUALIFY rank <= 10
"""
