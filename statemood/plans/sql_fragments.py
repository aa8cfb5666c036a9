"""DuckDB SQL fragments that restate the jobs' rules independently.

The reference SQL next to each job is built from these pieces. It is a test
of the Spark jobs: the same result, stated as plain set-oriented SQL over the
same tables (registered as views under their table names).
"""

from __future__ import annotations

from statemood.functions.text import EMOTICONS
from statemood.functions.timeparse import ISO_DATE, ISO_DATE_TIME, MONTHS, TEXT_DATE
from statemood.operators.lemmas import SUFFIX_RULES

# Python's whitespace class in RE2 syntax.
WS = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"
NOT_WS = r"[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, {q('^' + WS + '+|' + WS + '+$')}, '', 'g')"


def part_from_end(parts: str, k: int) -> str:
    if k == 1:
        return strip(f"{parts}[len({parts})]")
    return f"CASE WHEN len({parts}) >= {k} THEN {strip(f'{parts}[len({parts}) - {k - 1}]')} END"


def lower(x: str) -> str:
    # DuckDB lower-cases 'İ' to plain 'i'; the full mapping keeps U+0307.
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


def mask_urls(x: str) -> str:
    return f"regexp_replace({x}, {q('(https?://| www[.])[^ ]*')}, ' URL', 'g')"


def replace_emoticons(x: str) -> str:
    for emoticon, word in EMOTICONS:
        x = f"replace({x}, {q(emoticon)}, {q('EMOJI' + word)})"
    return x


def mask_mentions(x: str) -> str:
    return f"regexp_replace({x}, {q('@' + NOT_WS + '+')}, ' USER', 'g')"


def strip_symbols(x: str) -> str:
    return f"regexp_replace({x}, '[^a-zA-Z0-9]', ' ', 'g')"


def squeeze_letters(x: str) -> str:
    # After strip_symbols only ASCII letters, digits and spaces remain, and
    # only letter runs can change which words are kept.
    for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ":
        x = f"regexp_replace({x}, '{c}{{3,}}', '{c}{c}', 'g')"
    return x


def tokens(x: str) -> str:
    cleaned = squeeze_letters(strip_symbols(mask_mentions(replace_emoticons(mask_urls(lower(x))))))
    return (f"list_filter(string_split_regex({cleaned}, ' +'), "
            f"lambda w: regexp_full_match(w, '[A-Za-z]{{3,}}'))")


def _rule(token: str, old: str, new: str) -> str:
    return (f"CASE WHEN suffix({token}, {q(old)}) THEN "
            f"left({token}, length({token}) - {len(old)}) || {q(new)} END")


def lemma_ctes(token_rows: str) -> str:
    """CTEs ending in ``lemmas(token, lemma)`` for tokens found in the lexicon.

    ``token_rows`` names a CTE with a ``token`` column.
    """
    rules = ", ".join(_rule("t.token", o, n) for o, n in SUFFIX_RULES)
    return f"""
lx_tokens AS (SELECT DISTINCT token FROM {token_rows} WHERE token IS NOT NULL),
lx_exc AS (SELECT form, list_sort(list(DISTINCT lemma)) AS lemmas FROM noun_exceptions GROUP BY form),
lx_cands AS (
  SELECT t.token, CASE WHEN e.form IS NOT NULL THEN list_concat([t.token], e.lemmas)
                  ELSE list_concat([t.token], list_filter([{rules}], lambda x: x IS NOT NULL)) END AS cs
  FROM lx_tokens t LEFT JOIN lx_exc e ON t.token = e.form),
lx_rows AS (SELECT token, unnest(cs) AS cand, unnest(range(1, len(cs) + 1)) AS idx FROM lx_cands),
lx_hits AS (SELECT token, cand, row_number() OVER (PARTITION BY token ORDER BY length(cand), idx) AS rn
            FROM lx_rows WHERE cand IN (SELECT lemma FROM noun_lexicon)),
lemmas AS (SELECT token, cand AS lemma FROM lx_hits WHERE rn = 1)"""


def token_rows(docs: str, name: str) -> str:
    """CTE ``name(k, token, i)``: token occurrences of ``docs(k, txt)``."""
    return f"""
{name}_t AS (SELECT k, {tokens('txt')} AS toks FROM {docs} WHERE txt IS NOT NULL),
{name} AS (SELECT k, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS i FROM {name}_t)"""


def scoring_ctes(docs: str) -> str:
    """CTEs ending in ``scored(k, margin, sentiment)`` for ``docs(k, txt)``.

    The vocabulary is fitted on labelled_posts; the ensemble is the fixed
    two-stump test ensemble ('very' > 0.05: +0.9 else -0.4; 'not' > 0.05:
    -1.2 else +0.1).
    """
    return f"""
lp_docs AS (SELECT post_id AS k, tweet AS txt FROM labelled_posts WHERE tweet IS NOT NULL),
{token_rows('lp_docs', 'lp_tok')},
{token_rows(docs, 'sc_tok')},
all_tok AS (SELECT token FROM lp_tok UNION SELECT token FROM sc_tok),
{lemma_ctes('all_tok')},
lp_terms AS (SELECT t.k, lower(coalesce(l.lemma, t.token)) AS term
             FROM lp_tok t LEFT JOIN lemmas l USING (token)),
vocab AS (SELECT term, count(DISTINCT k) AS df,
                 ln((1 + (SELECT count(*) FROM lp_docs)) / (1 + count(DISTINCT k))) + 1 AS idf
          FROM lp_terms GROUP BY term),
sc_terms AS (SELECT t.k, lower(coalesce(l.lemma, t.token)) AS term
             FROM sc_tok t LEFT JOIN lemmas l USING (token)),
sc_tf AS (SELECT k, term, count(*) * max(v.idf) AS raw
          FROM sc_terms JOIN vocab v USING (term) GROUP BY k, term),
sc_post AS (SELECT k, sqrt(sum(raw * raw)) AS norm,
                   max(CASE WHEN term = 'very' THEN raw END) AS r_very,
                   max(CASE WHEN term = 'not' THEN raw END) AS r_not
            FROM sc_tf GROUP BY k),
sc_all AS (SELECT d.k, coalesce(p.r_very / p.norm, 0) AS w_very,
                  coalesce(p.r_not / p.norm, 0) AS w_not
           FROM (SELECT k FROM {docs} WHERE txt IS NOT NULL) d LEFT JOIN sc_post p USING (k)),
scored AS (SELECT k, round((CASE WHEN w_very > 0.05 THEN 0.9 ELSE -0.4 END)
                          + (CASE WHEN w_not > 0.05 THEN -1.2 ELSE 0.1 END), 12) AS margin
           FROM sc_all),
scored_final AS (SELECT k, margin, CASE WHEN margin > 0 THEN 1 ELSE 0 END AS sentiment FROM scored)"""


def local_time(x: str) -> str:
    """Scraper date text to Asia/Ho_Chi_Minh wall clock (UTC+7, no DST since 1975)."""
    months = "[" + ", ".join(q(m) for m in MONTHS) + "]"
    td, it, dt_ = q(TEXT_DATE), q(ISO_DATE_TIME), q(ISO_DATE)

    def g(p: str, i: int) -> str:
        return f"TRY_CAST(regexp_extract({x}, {p}, {i}) AS INTEGER)"

    parts = {
        "y": f"CASE WHEN regexp_matches({x}, {td}) THEN {g(td, 6)} WHEN regexp_matches({x}, {it}) "
             f"THEN {g(it, 1)} WHEN regexp_matches({x}, {dt_}) THEN {g(dt_, 1)} END",
        "mo": f"CASE WHEN regexp_matches({x}, {td}) THEN list_position({months}, "
              f"regexp_extract({x}, {td}, 1)) WHEN regexp_matches({x}, {it}) THEN {g(it, 2)} "
              f"WHEN regexp_matches({x}, {dt_}) THEN {g(dt_, 2)} END",
        "d": f"CASE WHEN regexp_matches({x}, {td}) THEN {g(td, 2)} WHEN regexp_matches({x}, {it}) "
             f"THEN {g(it, 3)} WHEN regexp_matches({x}, {dt_}) THEN {g(dt_, 3)} END",
        "h": f"CASE WHEN regexp_matches({x}, {td}) THEN {g(td, 3)} WHEN regexp_matches({x}, {it}) "
             f"THEN {g(it, 4)} WHEN regexp_matches({x}, {dt_}) THEN 0 END",
        "mi": f"CASE WHEN regexp_matches({x}, {td}) THEN {g(td, 4)} WHEN regexp_matches({x}, {it}) "
              f"THEN {g(it, 5)} WHEN regexp_matches({x}, {dt_}) THEN 0 END",
        "s": f"CASE WHEN regexp_matches({x}, {td}) THEN {g(td, 5)} WHEN regexp_matches({x}, {it}) "
             f"THEN {g(it, 6)} WHEN regexp_matches({x}, {dt_}) THEN 0 END",
    }
    ok = (f"({parts['h']}) < 24 AND ({parts['mi']}) < 60 AND ({parts['s']}) < 60 "
          f"AND ({parts['mo']}) BETWEEN 1 AND 12")
    text = (f"printf('%04d-%02d-%02d %02d:%02d:%02d', {parts['y']}, {parts['mo']}, {parts['d']}, "
            f"{parts['h']}, {parts['mi']}, {parts['s']})")
    return (f"(CASE WHEN {ok} THEN TRY_CAST({text} AS TIMESTAMP) END + INTERVAL 7 HOUR)")


CATALOG_CTES = """
cat_reg AS (SELECT dataset_id, arg_min(name, seq) AS name, max(status) AS status,
                   min(seq) AS first_seq, count(*) AS rows
            FROM dataset_status GROUP BY dataset_id),
cat_items AS (SELECT poll_id, name, polled_at, unnest(data.items) AS item
              FROM scrape_runs WHERE data IS NOT NULL),
cat_lst AS (SELECT item.defaultDatasetId AS dataset_id, name, polled_at,
                   row_number() OVER (PARTITION BY item.defaultDatasetId ORDER BY polled_at, poll_id) AS rn
            FROM cat_items WHERE item.defaultDatasetId IS NOT NULL),
cat_first AS (SELECT dataset_id, name, polled_at AS first_listed_at FROM cat_lst WHERE rn = 1),
cat_ok AS (SELECT dataset_id, min(fetched_at) AS first_ok FROM dataset_fetches
           WHERE http_status = 200 GROUP BY dataset_id),
cat_known AS (SELECT dataset_id FROM cat_reg UNION SELECT dataset_id FROM cat_first),
catalog AS (
  SELECT k.dataset_id, coalesce(r.name, f.name) AS name, r.dataset_id IS NOT NULL AS registered,
         f.dataset_id IS NOT NULL AS listed, r.status, f.first_listed_at, o.first_ok,
         (r.dataset_id IS NOT NULL AND r.status = 0) OR (r.dataset_id IS NULL) AS pending
  FROM cat_known k LEFT JOIN cat_reg r USING (dataset_id) LEFT JOIN cat_first f USING (dataset_id)
  LEFT JOIN cat_ok o USING (dataset_id))"""


TOP_HITS_CTE = """
top_hits AS (SELECT query, hit_rank, display_name, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY hit_rank, display_name, lat, lon) AS rn
  FROM geo_hits) WHERE rn = 1),
hit_parts AS (SELECT query, lat, lon, string_split(display_name, ',') AS p FROM top_hits)"""


def geocoded(rows: str, location: str = "user_location") -> str:
    """SELECT list tail and join that attach the five location columns to ``rows``."""
    return (f"h.lat AS latitude, h.lon AS longitude, {part_from_end('h.p', 3)} AS state_1, "
            f"{part_from_end('h.p', 2)} AS state_2, {part_from_end('h.p', 1)} AS country "
            f"FROM {rows} r LEFT JOIN hit_parts h ON r.{location} = h.query AND r.{location} <> ''")


RESOLVE_STATE = """
LEFT JOIN us_states s1 ON r.state_1 = s1.state LEFT JOIN us_states s2 ON r.state_2 = s2.state"""
RESOLVED_STATE_COLS = ("coalesce(s1.state, s2.state) AS state, "
                       "CASE WHEN s1.state IS NOT NULL THEN s1.state_code ELSE s2.state_code END "
                       "AS state_code")


UNARCHIVED_ROWS_CTES = f"""
ing_ranked AS (
  SELECT t.name, i.id AS tweet_id, i.*, row_number() OVER (
           PARTITION BY t.name, i.id ORDER BY t.first_ok, i.dataset_id, i.pos) AS rn
  FROM tweet_items i JOIN ing_todo t USING (dataset_id)
  WHERE i.id IS NOT NULL AND i.id <> ''),
ing_new AS (SELECT * FROM ing_ranked r WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM tweet_archive a WHERE a.name = r.name AND a.tweet_id = r.tweet_id)),
ing_flat AS (
  SELECT name, tweet_id, {local_time('"createdAt"')} AS created_at, text AS tweet,
         "likeCount" AS likes, "retweetCount" AS retweet_count,
         struct_extract(author, 'id') AS user_id, struct_extract(author, 'userName') AS user_name,
         struct_extract(author, 'name') AS user_screen_name,
         struct_extract(author, 'description') AS user_description,
         {local_time("struct_extract(author, 'createdAt')")} AS user_join_date,
         struct_extract(author, 'followers') AS user_followers_count,
         struct_extract(author, 'location') AS user_location
  FROM ing_new),
ingest_rows AS (SELECT r.*, {geocoded('ing_flat')})"""

_DATASET_CTES = CATALOG_CTES + "," + TOP_HITS_CTE + ", ing_todo AS (SELECT dataset_id, name, first_ok FROM catalog"
INGEST_ROWS_CTES = _DATASET_CTES + " WHERE pending AND first_ok IS NOT NULL)," + UNARCHIVED_ROWS_CTES
LOST_ROWS_CTES = _DATASET_CTES + " WHERE status = 1 AND first_ok IS NOT NULL)," + UNARCHIVED_ROWS_CTES
