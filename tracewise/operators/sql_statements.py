"""DuckDB SQL that states what the batch reports return.

Each constant is a self-contained query over tables named ``traces``,
``trace_resends``, ``model_prices`` and ``hedge_terms``.  The test suite runs
them in DuckDB and compares with the Spark jobs; they are a second statement
of the same semantics, not a code path of the library.
"""

CONFORMED_TRACES_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY ingested_at DESC) AS rn FROM traces)
  WHERE rn = 1
), cut AS (SELECT min(CAST(ts AS DATE)) + 40 AS c FROM latest)
SELECT trace_id, ts, CAST(ts AS DATE) AS date, model, tenant, user_id, topic, prompt, response,
  prompt_tokens, completion_tokens, prompt_tokens + completion_tokens AS total_tokens,
  CASE WHEN is_timeout THEN 30000.0 ELSE CAST(latency_ms AS DOUBLE) END AS latency_ms,
  cost_usd, n_tool_calls,
  CASE WHEN is_timeout THEN 'timeout' WHEN is_error THEN 'error' ELSE 'ok' END AS status,
  (is_error AND NOT is_timeout) AS is_error, is_timeout,
  (is_hallucination AND NOT is_timeout AND NOT is_error) AS is_hallucination,
  CASE WHEN CAST(ts AS DATE) >= (SELECT c FROM cut) THEN 'drift' ELSE 'baseline' END AS regime,
  ingested_at
FROM latest
"""


def over_conformed(body: str) -> str:
    """Prefix a query with the conformed-traces CTE named ``c``."""
    return f"WITH c AS ({CONFORMED_TRACES_SQL}) {body}"


_CONFORMED_COLS = ("trace_id, ts, date, model, tenant, user_id, topic, prompt, response, prompt_tokens, "
                   "completion_tokens, total_tokens, latency_ms, cost_usd, n_tool_calls, status, is_error, "
                   "is_timeout, is_hallucination, regime")

CONFORM_TRACES_SQL = over_conformed(f"SELECT {_CONFORMED_COLS} FROM c")

DEDUP_TRACES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY ingested_at DESC) AS rn FROM traces)
WHERE rn = 1
"""

CLASSIFY_STATUS_SQL = """
WITH d AS (SELECT DISTINCT trace_id, ingested_at, is_error, is_timeout, latency_ms, is_hallucination FROM traces)
SELECT trace_id, ingested_at,
  CASE WHEN is_timeout THEN 'timeout' WHEN is_error THEN 'error' ELSE 'ok' END AS status,
  (is_error AND NOT is_timeout) AS is_error, is_timeout,
  CASE WHEN is_timeout THEN 30000.0 ELSE CAST(latency_ms AS DOUBLE) END AS latency_ms,
  (is_hallucination AND NOT is_timeout AND NOT is_error) AS is_hallucination
FROM d
"""

TAG_REGIME_SQL = over_conformed("SELECT trace_id, date, regime FROM c")

PRICE_TRACES_SQL = over_conformed("""
SELECT c.trace_id, c.model, c.prompt_tokens, c.completion_tokens, p.price_in, p.price_out,
  c.prompt_tokens / 1e6 * p.price_in + c.completion_tokens / 1e6 * p.price_out AS priced_cost_usd
FROM c LEFT JOIN model_prices p ON c.model = p.model
""")

QUARANTINE_TRACES_SQL = over_conformed("""
SELECT trace_id, date, 'null_prompt' AS reason FROM c WHERE prompt IS NULL
UNION ALL
SELECT trace_id, date, 'null_cost' AS reason FROM c WHERE cost_usd IS NULL
""")

FLEET_OVERVIEW_SQL = over_conformed("""
SELECT count(*) AS total_traces, CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
  sum(cost_usd) AS total_cost, avg(latency_ms) AS avg_latency,
  quantile_cont(latency_ms, 0.5) AS p50_latency, quantile_cont(latency_ms, 0.99) AS p99_latency,
  avg(CAST(is_error AS DOUBLE)) AS error_rate, avg(CAST(is_timeout AS DOUBLE)) AS timeout_rate,
  avg(CAST(is_hallucination AS DOUBLE)) AS halluc_rate,
  count(DISTINCT tenant) AS tenants, count(DISTINCT model) AS models
FROM c
""")

BY_MODEL_SQL = over_conformed("""
SELECT model, count(*) AS traces, CAST(sum(total_tokens) AS BIGINT) AS tokens, sum(cost_usd) AS cost_usd,
  avg(cost_usd) * 1000 AS cost_per_1k_traces,
  quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.9) AS p90_ms,
  quantile_cont(latency_ms, 0.99) AS p99_ms,
  avg(CAST(is_error AS DOUBLE)) AS error_rate, avg(CAST(is_timeout AS DOUBLE)) AS timeout_rate,
  avg(CAST(is_hallucination AS DOUBLE)) AS halluc_rate
FROM c GROUP BY model ORDER BY cost_usd DESC NULLS LAST, model
""")

BY_DAY_SQL = over_conformed("""
SELECT date, count(*) AS traces, sum(cost_usd) AS cost_usd, CAST(sum(total_tokens) AS BIGINT) AS tokens,
  quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.9) AS p90_ms,
  quantile_cont(latency_ms, 0.99) AS p99_ms,
  avg(CAST(is_error AS DOUBLE)) AS error_rate, avg(CAST(is_timeout AS DOUBLE)) AS timeout_rate,
  avg(CAST(is_hallucination AS DOUBLE)) AS halluc_rate
FROM c GROUP BY date ORDER BY date
""")

BY_TENANT_SQL = over_conformed("""
SELECT tenant, count(*) AS traces, sum(cost_usd) AS cost_usd, CAST(sum(total_tokens) AS BIGINT) AS tokens,
  quantile_cont(latency_ms, 0.99) AS p99_ms, avg(CAST(is_hallucination AS DOUBLE)) AS halluc_rate
FROM c GROUP BY tenant ORDER BY cost_usd DESC NULLS LAST, tenant NULLS FIRST
""")

BY_MODEL_DAY_SQL = over_conformed("""
SELECT date, model, count(*) AS traces, quantile_cont(latency_ms, 0.5) AS p50_ms,
  quantile_cont(latency_ms, 0.9) AS p90_ms, quantile_cont(latency_ms, 0.99) AS p99_ms
FROM c GROUP BY date, model ORDER BY date, model
""")

REQUESTS_PER_MINUTE_SQL = over_conformed("""
SELECT CAST(date_trunc('minute', ts) AS TIMESTAMP) AS minute, count(*) AS rpm FROM c GROUP BY 1 ORDER BY 1
""")

THROUGHPUT_SQL = over_conformed("""
SELECT quantile_cont(CAST(rpm AS DOUBLE), 0.5) AS median_rpm, quantile_cont(CAST(rpm AS DOUBLE), 0.95) AS p95_rpm,
  max(rpm) AS peak_rpm
FROM (SELECT date_trunc('minute', ts) AS minute, count(*) AS rpm FROM c GROUP BY 1)
""")

LATENCY_BANDS_SQL = over_conformed("""
SELECT f.date, f.p50 / 1000 AS p50_s, f.p90 / 1000 AS p90_s, f.p99 / 1000 AS p99_s, m.p99 / 1000 AS model_p99_s
FROM (SELECT date, quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.9) AS p90,
        quantile_cont(latency_ms, 0.99) AS p99 FROM c GROUP BY date) f
LEFT JOIN (SELECT date, quantile_cont(latency_ms, 0.99) AS p99 FROM c WHERE model = 'kestrel-xl-3'
           GROUP BY date) m ON f.date = m.date
ORDER BY f.date
""")

MODEL_RANKING_SQL = over_conformed("""
SELECT l.model, t.traces, t.cost_usd, t.tokens,
  CAST(row_number() OVER (ORDER BY t.cost_usd DESC NULLS LAST, l.model) AS INTEGER) AS spend_rank,
  CAST(row_number() OVER (ORDER BY t.tokens DESC NULLS LAST, l.model) AS INTEGER) AS token_rank
FROM (SELECT DISTINCT model FROM model_prices) l
LEFT JOIN (SELECT model, count(*) AS traces, sum(cost_usd) AS cost_usd, CAST(sum(total_tokens) AS BIGINT) AS tokens
           FROM c GROUP BY model) t ON l.model = t.model
ORDER BY spend_rank
""")

REGIME_COMPARISON_SQL = over_conformed("""
SELECT regime, count(*) AS traces, avg(CAST(is_hallucination AS DOUBLE)) AS halluc_rate,
  avg(CAST(is_error AS DOUBLE)) AS error_rate
FROM c GROUP BY regime ORDER BY regime
""")

TAIL_LATENCY_REGRESSION_SQL = over_conformed("""
SELECT model, p99_baseline, p99_drift,
  CASE WHEN p99_baseline <> 0 THEN p99_drift / p99_baseline END AS ratio,
  coalesce(CASE WHEN p99_baseline <> 0 THEN p99_drift / p99_baseline END > 1.4, false) AS regressed
FROM (SELECT model,
        quantile_cont(latency_ms, 0.99) FILTER (WHERE regime = 'baseline') AS p99_baseline,
        quantile_cont(latency_ms, 0.99) FILTER (WHERE regime = 'drift') AS p99_drift
      FROM c WHERE status = 'ok' GROUP BY model)
ORDER BY model
""")

_SCORE = """
  0.45 * (1 - halluc_rate) + 0.35 * (1 - (error_rate + timeout_rate))
  + 0.20 * CASE WHEN p99_ms <= 2000 THEN 1.0 ELSE 2000.0 / p99_ms END
"""

_GRADE = """
  CASE WHEN q IS NULL THEN NULL WHEN q >= 0.9 THEN 'A' WHEN q >= 0.8 THEN 'B' WHEN q >= 0.7 THEN 'C'
       WHEN q >= 0.6 THEN 'D' ELSE 'F' END
"""

MODEL_SCORECARD_SQL = over_conformed(f"""
SELECT model, traces, tokens, cost_usd, round_even(cost_per_1k_traces * 1e4, 0) / 1e4 AS cost_per_1k_traces,
  p50_ms, p90_ms, p99_ms, error_rate, timeout_rate, halluc_rate, q AS quality_score, {_GRADE} AS grade
FROM (
  SELECT *, round_even(({_SCORE}) * 1e4, 0) / 1e4 AS q FROM (
    SELECT model, count(*) AS traces, CAST(sum(total_tokens) AS BIGINT) AS tokens, sum(cost_usd) AS cost_usd,
      avg(cost_usd) * 1000 AS cost_per_1k_traces,
      quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.9) AS p90_ms,
      quantile_cont(latency_ms, 0.99) AS p99_ms,
      avg(CAST(is_error AS DOUBLE)) AS error_rate, avg(CAST(is_timeout AS DOUBLE)) AS timeout_rate,
      avg(CAST(is_hallucination AS DOUBLE)) AS halluc_rate
    FROM c GROUP BY model))
ORDER BY quality_score DESC NULLS LAST, model
""")

QUALITY_GRADE_SQL = f"SELECT model, quality_score, grade FROM ({MODEL_SCORECARD_SQL})"

FLEET_ROLLUP_SQL = f"""
WITH s AS ({MODEL_SCORECARD_SQL})
SELECT CAST(sum(traces) AS BIGINT) AS total_traces, sum(cost_usd) AS total_cost_usd,
  sum(quality_score * traces) FILTER (WHERE quality_score IS NOT NULL)
    / sum(traces) FILTER (WHERE quality_score IS NOT NULL) AS weighted_quality,
  sum(halluc_rate * traces) / sum(traces) AS weighted_halluc_rate,
  (SELECT model FROM s WHERE quality_score IS NOT NULL ORDER BY quality_score DESC, model LIMIT 1) AS best_model,
  (SELECT model FROM s WHERE quality_score IS NOT NULL ORDER BY quality_score ASC, model DESC LIMIT 1) AS worst_model
FROM s
"""

SCORECARD_BY_DAY_SQL = over_conformed(f"""
SELECT date, model, traces, cost_usd, p99_ms, error_rate, timeout_rate, halluc_rate, q AS quality_score,
  {_GRADE} AS grade
FROM (
  SELECT *, round_even(({_SCORE}) * 1e4, 0) / 1e4 AS q FROM (
    SELECT date, model, count(*) AS traces, sum(cost_usd) AS cost_usd, quantile_cont(latency_ms, 0.99) AS p99_ms,
      avg(CAST(is_error AS DOUBLE)) AS error_rate, avg(CAST(is_timeout AS DOUBLE)) AS timeout_rate,
      avg(CAST(is_hallucination AS DOUBLE)) AS halluc_rate
    FROM c GROUP BY date, model))
ORDER BY date, model
""")

COST_AUDIT_SQL = over_conformed("""
SELECT trace_id, model, cost_usd, expected_cost_usd, issue FROM (
  SELECT c.trace_id, c.model, c.cost_usd,
    c.prompt_tokens / 1e6 * p.price_in + c.completion_tokens / 1e6 * p.price_out AS expected_cost_usd,
    CASE WHEN p.model IS NULL THEN 'unpriced_model'
         WHEN c.prompt_tokens IS NULL OR c.completion_tokens IS NULL THEN 'missing_tokens'
         WHEN c.cost_usd IS NULL THEN 'missing_cost'
         WHEN abs(c.cost_usd - (c.prompt_tokens / 1e6 * p.price_in + c.completion_tokens / 1e6 * p.price_out))
              > 1e-6 * abs(c.prompt_tokens / 1e6 * p.price_in + c.completion_tokens / 1e6 * p.price_out)
           THEN 'mismatch'
    END AS issue
  FROM c LEFT JOIN model_prices p ON c.model = p.model)
WHERE issue IS NOT NULL
""")

ROLLUP_RECONCILIATION_SQL = over_conformed("""
, t AS (SELECT sum(cost_usd) AS total_cost, CAST(sum(total_tokens) AS BIGINT) AS total_tokens FROM c)
, g AS (
  SELECT 'model' AS dimension, count(*) AS groups, sum(sc) AS group_cost_sum, CAST(sum(st) AS BIGINT) AS group_token_sum
  FROM (SELECT model, sum(cost_usd) AS sc, sum(total_tokens) AS st FROM c GROUP BY model)
  UNION ALL
  SELECT 'date', count(*), sum(sc), CAST(sum(st) AS BIGINT)
  FROM (SELECT date, sum(cost_usd) AS sc, sum(total_tokens) AS st FROM c GROUP BY date)
  UNION ALL
  SELECT 'tenant', count(*), sum(sc), CAST(sum(st) AS BIGINT)
  FROM (SELECT tenant, sum(cost_usd) AS sc, sum(total_tokens) AS st FROM c GROUP BY tenant))
SELECT dimension, groups, group_cost_sum, total_cost,
  abs(group_cost_sum - total_cost) <= 1e-6 * abs(total_cost) AS cost_matches,
  group_token_sum, total_tokens, group_token_sum = total_tokens AS tokens_match
FROM g, t ORDER BY dimension
""")

_RESENDS_CONFORMED = """
  SELECT trace_id, ts, CAST(ts AS DATE) AS date, model, tenant, user_id, topic, prompt, response,
    prompt_tokens, completion_tokens, prompt_tokens + completion_tokens AS total_tokens,
    CASE WHEN is_timeout THEN 30000.0 ELSE CAST(latency_ms AS DOUBLE) END AS latency_ms,
    cost_usd, n_tool_calls,
    CASE WHEN is_timeout THEN 'timeout' WHEN is_error THEN 'error' ELSE 'ok' END AS status,
    (is_error AND NOT is_timeout) AS is_error, is_timeout,
    (is_hallucination AND NOT is_timeout AND NOT is_error) AS is_hallucination,
    CASE WHEN CAST(ts AS DATE) >= (SELECT min(CAST(ts AS DATE)) + 40 FROM traces) THEN 'drift' ELSE 'baseline' END
      AS regime,
    ingested_at
  FROM trace_resends
"""

REPLACE_DAYS_SQL = over_conformed(f"""
, r AS ({_RESENDS_CONFORMED})
SELECT {_CONFORMED_COLS} FROM c
WHERE date NOT IN (SELECT DISTINCT date FROM r) AND trace_id NOT IN (SELECT trace_id FROM r)
UNION ALL
SELECT {_CONFORMED_COLS} FROM r
""")

UPSERT_TRACES_SQL = over_conformed(f"""
, r AS ({_RESENDS_CONFORMED})
, u AS (SELECT *, 0 AS src FROM c UNION ALL SELECT *, 1 AS src FROM r)
SELECT {_CONFORMED_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY ingested_at DESC, src DESC) AS rn FROM u)
WHERE rn = 1
""")

WRITE_TRACES_SQL = CONFORM_TRACES_SQL
INGEST_TRACES_SQL = CONFORM_TRACES_SQL

INTEGRITY_AUDIT_SQL = over_conformed("""
SELECT t.rows, t.distinct_trace_ids, t.repeated_ids, t.rows - t.distinct_rows AS exact_repeat_rows, t.days,
  n.null_prompts, n.null_costs, CAST([] AS VARCHAR[]) AS missing_columns,
  (n.null_prompts = 0 AND n.null_costs = 0 AND t.repeated_ids = 0) AS passed
FROM (SELECT count(*) AS rows, count(DISTINCT trace_id) AS distinct_trace_ids,
        (SELECT count(*) FROM (SELECT trace_id FROM traces GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM traces)) AS distinct_rows,
        count(DISTINCT CAST(ts AS DATE)) AS days
      FROM traces) t,
     (SELECT count(*) FILTER (WHERE prompt IS NULL) AS null_prompts,
             count(*) FILTER (WHERE cost_usd IS NULL) AS null_costs FROM c) n
""")

# Whitespace tokens in DuckDB's regular expressions (same set as the Spark tokeniser).
_WS = r"'[^\s\p{Z}\x0b\x1c-\x1f\x{85}]+'"

_TOKENS = f"""
, tok AS (
  SELECT trace_id, prompt, response, prompt_tokens, completion_tokens, n_tool_calls, is_hallucination, status,
    regexp_extract_all(coalesce(prompt, ''), {_WS}) AS pt,
    regexp_extract_all(coalesce(response, ''), {_WS}) AS rt
  FROM c)
, hedges AS (
  SELECT trace_id, count(*) AS n FROM (SELECT trace_id, unnest(rt) AS t FROM tok) x
  JOIN (SELECT DISTINCT token FROM hedge_terms) h ON x.t = h.token GROUP BY trace_id)
, feat AS (
  SELECT tok.trace_id, status,
    CASE WHEN len(list_distinct(list_concat(pt, rt))) = 0 THEN 0.0
         ELSE len(list_intersect(list_distinct(pt), list_distinct(rt))) / len(list_distinct(list_concat(pt, rt)))
    END AS groundedness,
    CAST(coalesce(hedges.n, 0) AS INTEGER) AS hedge_count,
    CAST(len(rt) AS INTEGER) AS resp_len,
    ln(1 + completion_tokens) AS log_completion_tokens,
    ln(1 + prompt_tokens) AS log_prompt_tokens,
    CAST(n_tool_calls AS INTEGER) AS n_tool_calls,
    is_hallucination
  FROM tok LEFT JOIN hedges USING (trace_id))
"""

GROUNDEDNESS_SQL = over_conformed(_TOKENS + "SELECT trace_id, groundedness FROM feat")

HEDGE_COUNT_SQL = over_conformed(_TOKENS + "SELECT trace_id, hedge_count FROM feat")

DETECTOR_FEATURES_SQL = over_conformed(_TOKENS + """
SELECT trace_id, groundedness, hedge_count, resp_len, log_completion_tokens, log_prompt_tokens, n_tool_calls,
  is_hallucination
FROM feat WHERE status = 'ok'
""")

_HEURISTIC = _TOKENS + """
, heur AS (
  SELECT trace_id, (1 - groundedness) + 0.15 * least(hedge_count, 4) AS score, is_hallucination
  FROM feat WHERE status = 'ok')
, cnt AS (
  SELECT round(score, 9) AS t, count(*) FILTER (WHERE is_hallucination) AS pos,
    count(*) FILTER (WHERE NOT is_hallucination) AS neg
  FROM heur GROUP BY 1)
, cum AS (
  SELECT t, pos, neg, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn,
    sum(pos) OVER () AS p_all, sum(neg) OVER () AS n_all
  FROM cnt)
, curve AS (
  SELECT t AS threshold, CAST(cp AS BIGINT) AS tp, CAST(cn AS BIGINT) AS fp, cp / (cp + cn) AS precision,
    CASE WHEN p_all > 0 THEN cp / p_all END AS recall, p_all
  FROM cum)
, best AS (
  SELECT threshold, precision, recall,
    CASE WHEN tp > 0 THEN 2.0 * tp / (tp + fp + p_all) ELSE 0.0 END AS f1
  FROM curve ORDER BY f1 DESC, threshold ASC LIMIT 1)
"""

HEURISTIC_SCORE_SQL = over_conformed(_HEURISTIC + "SELECT trace_id, score, is_hallucination FROM heur")

PR_CURVE_SQL = over_conformed(_HEURISTIC + """
SELECT threshold, tp, fp, precision, recall FROM curve
UNION ALL SELECT NULL, 0, 0, 1.0, 0.0
""")

BEST_F1_THRESHOLD_SQL = over_conformed(_HEURISTIC + "SELECT threshold, precision, recall, f1 FROM best")

THRESHOLD_METRICS_SQL = over_conformed(_HEURISTIC + """
, m AS (
  SELECT (SELECT threshold FROM best) AS threshold,
    CAST(count(*) FILTER (WHERE round(score, 9) >= (SELECT threshold FROM best) AND is_hallucination) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE round(score, 9) >= (SELECT threshold FROM best) AND NOT is_hallucination) AS BIGINT)
      AS fp,
    CAST(count(*) FILTER (WHERE round(score, 9) < (SELECT threshold FROM best) AND is_hallucination) AS BIGINT) AS fn
  FROM heur)
SELECT threshold, tp, fp, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN tp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM m
""")

ROC_AUC_SQL = over_conformed(_HEURISTIC + """
SELECT CASE WHEN max(p_all) > 0 AND max(n_all) > 0 THEN sum(neg * (cp - pos / 2.0)) / (max(p_all) * max(n_all)) END
    AS auc,
  CAST(max(p_all) AS BIGINT) AS positives, CAST(max(n_all) AS BIGINT) AS negatives
FROM cum
""")

AVERAGE_PRECISION_SQL = over_conformed(_HEURISTIC + """
SELECT CASE WHEN max(p_all) > 0 THEN sum(pos * cp / (cp + cn)) / max(p_all) END AS ap FROM cum
""")

BASELINE_WINDOW_SQL = over_conformed("""
SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS day_index,
  row_number() OVER (ORDER BY date) - 1 < greatest(2, floor(count(*) OVER () * 0.4)) AS is_baseline
FROM (SELECT DISTINCT date FROM c) ORDER BY date
""")

_LATENCY_BINS = """
, w AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 < greatest(2, floor(count(*) OVER () * 0.4)) AS is_baseline
  FROM (SELECT DISTINCT date FROM c))
, v AS (SELECT date, round(latency_ms, 9) AS value FROM c WHERE latency_ms IS NOT NULL)
, e AS (
  SELECT quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
  FROM v WHERE date IN (SELECT date FROM w WHERE is_baseline))
, b AS (
  SELECT v.date, len(list_filter(e.q, lambda x: x <= v.value)) AS bin FROM v, e)
, windows AS (
  SELECT DISTINCT strftime(date, '%Y-%m-%d') AS "window" FROM v UNION ALL SELECT 'baseline')
, counts AS (
  SELECT strftime(date, '%Y-%m-%d') AS "window", bin, count(*) AS n FROM b GROUP BY 1, 2
  UNION ALL
  SELECT 'baseline', bin, count(*) FROM b WHERE date IN (SELECT date FROM w WHERE is_baseline) GROUP BY 2)
, dist AS (
  SELECT g."window", g.bin, CAST(coalesce(c2.n, 0) AS BIGINT) AS n,
    greatest(coalesce(c2.n, 0) / greatest(sum(coalesce(c2.n, 0)) OVER (PARTITION BY g."window"), 1), 1e-6) AS share
  FROM (SELECT "window", bin FROM windows, range(10) r(bin)) g
  LEFT JOIN counts c2 ON g."window" = c2."window" AND g.bin = c2.bin)
, pk AS (
  SELECT CAST(a."window" AS DATE) AS date, sum((a.share - e2.share) * ln(a.share / e2.share)) AS psi,
    sum(a.share * ln(a.share / e2.share)) AS kl
  FROM dist a JOIN dist e2 ON e2."window" = 'baseline' AND a.bin = e2.bin
  WHERE a."window" <> 'baseline' GROUP BY 1)
"""

BASELINE_BIN_EDGES_SQL = over_conformed(_LATENCY_BINS + """
SELECT CAST(i AS INTEGER) AS edge_index,
  CASE WHEN i = 0 THEN CAST('-inf' AS DOUBLE) WHEN i = 10 THEN CAST('inf' AS DOUBLE) ELSE (SELECT q FROM e)[i] END
    AS edge
FROM range(11) r(i)
""")

BINNED_DISTRIBUTION_SQL = over_conformed(_LATENCY_BINS + """
SELECT "window", CAST(bin AS INTEGER) AS bin, n, share FROM dist ORDER BY 1, 2
""")

PSI_SQL = over_conformed(_LATENCY_BINS + "SELECT date, psi FROM pk ORDER BY date")

KL_DIVERGENCE_SQL = over_conformed(_LATENCY_BINS + "SELECT date, kl FROM pk ORDER BY date")

_WORDS = r"'[\p{L}\p{N}_]{2,}'"

HASHED_NGRAMS_SQL = over_conformed(f"""
, w AS (SELECT trace_id, regexp_extract_all(lower(response), {_WORDS}) AS t FROM c)
, terms AS (
  SELECT trace_id, unnest(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) AS term
  FROM w)
SELECT trace_id, CAST((('0x' || substr(md5('term:' || term), 1, 15))::BIGINT) % 262144 AS INTEGER) AS bucket,
  count(*) AS count
FROM terms GROUP BY 1, 2
""")

SCORECARD_BY_TENANT_SQL = over_conformed(f"""
SELECT tenant, traces, cost_usd, p99_ms, error_rate, timeout_rate, halluc_rate, q AS quality_score,
  {_GRADE} AS grade
FROM (
  SELECT *, round_even(({_SCORE}) * 1e4, 0) / 1e4 AS q FROM (
    SELECT tenant, count(*) AS traces, sum(cost_usd) AS cost_usd, quantile_cont(latency_ms, 0.99) AS p99_ms,
      avg(CAST(is_error AS DOUBLE)) AS error_rate, avg(CAST(is_timeout AS DOUBLE)) AS timeout_rate,
      avg(CAST(is_hallucination AS DOUBLE)) AS halluc_rate
    FROM c GROUP BY tenant))
ORDER BY quality_score DESC NULLS LAST, tenant NULLS FIRST
""")

LATENCY_SLO_BREACHES_SQL = over_conformed("""
SELECT date, model, count(*) AS ok_traces, count(*) FILTER (WHERE latency_ms > 2000) AS breaches,
  count(*) FILTER (WHERE latency_ms > 2000) / count(*) AS breach_rate
FROM c WHERE status = 'ok' AND latency_ms IS NOT NULL GROUP BY date, model ORDER BY date, model
""")

LATENCY_PSI_BY_MODEL_SQL = over_conformed("""
, w AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 < greatest(2, floor(count(*) OVER () * 0.4)) AS is_baseline
  FROM (SELECT DISTINCT date FROM c))
, v AS (SELECT model, date, round(latency_ms, 9) AS value FROM c WHERE latency_ms IS NOT NULL)
, e AS (
  SELECT model, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
  FROM v WHERE date IN (SELECT date FROM w WHERE is_baseline) GROUP BY model)
, b AS (
  SELECT v.model, v.date, len(list_filter(e.q, lambda x: x <= v.value)) AS bin
  FROM v JOIN e ON v.model IS NOT DISTINCT FROM e.model)
, day_counts AS (SELECT model, date, bin, count(*) AS n FROM b GROUP BY ALL)
, day_grid AS (SELECT DISTINCT model, date FROM b)
, day AS (
  SELECT g.model, g.date, r.bin, coalesce(d.n, 0) AS n,
    sum(coalesce(d.n, 0)) OVER (PARTITION BY g.model, g.date) AS n_day
  FROM day_grid g CROSS JOIN range(10) r(bin)
  LEFT JOIN day_counts d ON d.model IS NOT DISTINCT FROM g.model AND d.date = g.date AND d.bin = r.bin)
, base_counts AS (
  SELECT model, bin, count(*) AS n FROM b WHERE date IN (SELECT date FROM w WHERE is_baseline) GROUP BY ALL)
, base AS (
  SELECT g.model, r.bin, coalesce(bc.n, 0) AS n, sum(coalesce(bc.n, 0)) OVER (PARTITION BY g.model) AS n_all
  FROM (SELECT DISTINCT model FROM base_counts) g CROSS JOIN range(10) r(bin)
  LEFT JOIN base_counts bc ON bc.model IS NOT DISTINCT FROM g.model AND bc.bin = r.bin)
, shares AS (
  SELECT d.model, d.date, d.n_day,
    greatest(d.n / greatest(d.n_day, 1), 1e-6) AS a, greatest(bs.n / greatest(bs.n_all, 1), 1e-6) AS e
  FROM day d JOIN base bs ON bs.model IS NOT DISTINCT FROM d.model AND bs.bin = d.bin)
SELECT model, date, CAST(max(n_day) AS BIGINT) AS n, sum((a - e) * ln(a / e)) AS psi, sum(a * ln(a / e)) AS kl
FROM shares GROUP BY model, date ORDER BY model, date
""")

ROLLOUT_IMPACT_SQL = over_conformed("""
, fleet AS (
  SELECT count(*) FILTER (regime = 'baseline') AS n0, count(*) FILTER (regime = 'drift') AS n1,
    (avg(is_hallucination::INT) FILTER (regime = 'baseline') + avg(is_hallucination::INT) FILTER (regime = 'drift')) / 2 AS h
  FROM c
), pairs AS (
  SELECT model, topic, count(*) FILTER (regime = 'baseline') AS baseline_traces, count(*) FILTER (regime = 'drift') AS drift_traces,
    avg(is_hallucination::INT) FILTER (regime = 'baseline') AS baseline_rate, avg(is_hallucination::INT) FILTER (regime = 'drift') AS drift_rate
  FROM c GROUP BY model, topic
), filled AS (
  SELECT *, coalesce(baseline_rate, drift_rate) AS h0, coalesce(drift_rate, baseline_rate) AS h1,
    baseline_traces / nullif(n0, 0) AS w0, drift_traces / nullif(n1, 0) AS w1 FROM pairs, fleet
)
SELECT model, topic, baseline_traces, drift_traces, baseline_rate, drift_rate,
  (w1 - w0) * ((h0 + h1) / 2 - h) AS mix_effect, (h1 - h0) * (w0 + w1) / 2 AS rate_effect
FROM filled ORDER BY model, topic
""")

CHARGEBACK_RESTATEMENT_SQL = """
WITH d AS (
  SELECT trace_id, date_trunc('month', ts)::DATE AS month, tenant, cost_usd, ingested_at, 0 AS resent FROM traces
  UNION ALL
  SELECT trace_id, date_trunc('month', ts)::DATE, tenant, cost_usd, ingested_at, 1 FROM trace_resends
), closes AS (SELECT DISTINCT month AS closed FROM d),
invoiced AS (
  SELECT d.* FROM closes JOIN d ON ingested_at < closed + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY closed, trace_id ORDER BY ingested_at DESC, resent DESC) = 1 AND month = closed
), owed AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY ingested_at DESC, resent DESC) = 1
), sides AS (
  SELECT coalesce(i.month, o.month) AS month, CASE WHEN i.trace_id IS NULL THEN o.tenant ELSE i.tenant END AS tenant,
    i.cost_usd AS invoiced, o.cost_usd AS owed,
    i.trace_id IS NULL OR o.trace_id IS NULL OR i.cost_usd IS DISTINCT FROM o.cost_usd AS changed
  FROM invoiced i FULL JOIN owed o ON i.trace_id = o.trace_id AND i.month = o.month
    AND coalesce('=' || i.tenant, '') = coalesce('=' || o.tenant, '')
)
SELECT month, tenant, coalesce(sum(invoiced), 0) AS invoiced_usd, coalesce(sum(owed), 0) AS owed_usd,
  round(coalesce(sum(owed), 0) - coalesce(sum(invoiced), 0), 9) AS adjustment_usd, count(*) FILTER (changed) AS changed_traces
FROM sides GROUP BY month, tenant
"""

MODEL_SWITCH_WHATIF_SQL = over_conformed("""
, rates AS (SELECT model, topic, avg(is_hallucination::INT) AS rate FROM c GROUP BY model, topic)
SELECT c.tenant, c.model, o.model AS other_model, count(*) AS traces,
  sum(prompt_tokens / 1e6 * p.price_in + completion_tokens / 1e6 * p.price_out) AS cost_usd,
  sum(prompt_tokens / 1e6 * o.price_in + completion_tokens / 1e6 * o.price_out) AS other_cost_usd,
  avg(r.rate) AS halluc_rate, CASE WHEN count(*) = count(s.rate) THEN avg(s.rate) END AS other_halluc_rate
FROM c JOIN model_prices p ON c.model = p.model JOIN model_prices o ON c.model <> o.model
LEFT JOIN rates r ON r.model = c.model AND r.topic IS NOT DISTINCT FROM c.topic
LEFT JOIN rates s ON s.model = o.model AND s.topic IS NOT DISTINCT FROM c.topic
GROUP BY c.tenant, c.model, o.model
""")
