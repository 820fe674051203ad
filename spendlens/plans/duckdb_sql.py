"""DuckDB SQL stating what the ledger jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``ledger_txns``, ``card_stmt_north``, ...).  The
tests run them in DuckDB and compare the rows with the Spark jobs.  They
share the cleaning steps below, written once as common table expressions.
Merchant classification has no entry: its rules use regex lookahead, which
DuckDB's engine does not support.
"""

from __future__ import annotations

from spendlens.functions.text import NULL_TOKENS
from spendlens.operators.enrich import SPEND_TYPE_BY_CATEGORY
from spendlens.operators.features import FEATURES

# Python's white space: ASCII controls, the 0x1C-0x1F separators and the
# Unicode space characters.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
_LOOKUP = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SPEND_TYPE_BY_CATEGORY.items())


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\pL+|\\PL+'), "
        "lambda p: CASE WHEN regexp_matches(p, '^\\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')"
    )


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _rnd(x: str, d: int) -> str:
    f = 10**d
    return f"(round_even(({x}) * {f}.0, 0) / {f}.0)"


def _exact_mean(total: str, n: str) -> str:
    """Mean of cent amounts rounded to cents, halves to even, exactly:
    integer division to 1e-10 of a dollar, then decimal rounding."""
    return f"round_even(((({total})::DECIMAL(38,2) * 100)::HUGEINT * 100000000 // ({n}))::DECIMAL(38,0) * 0.0000000001, 2)::DOUBLE"


_DATE = f"CASE WHEN regexp_full_match({_strip('date')}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN try_strptime({_strip('date')}, '%Y-%m-%d')::DATE END"
_AMOUNT = (
    f"CASE WHEN regexp_full_match({_strip('amount')}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
    f"THEN TRY_CAST({_strip('amount')} AS DECIMAL(18,2)) END"
)

# Raw rows with null tokens removed; then parsed and normalised; then the
# clean, deduplicated lines; then the enriched rows.
LEDGER_CTES = f"""
scanned AS (
  SELECT ledger_id, {_tok('date')}, {_tok('description')}, {_tok('amount')}, {_tok('category')},
         {_tok('spend_type')}, {_tok('account')}, source_file, loaded_at
  FROM ledger_txns
),
prepared AS (
  SELECT ledger_id, {_DATE} AS date, {_strip('description')} AS description, {_AMOUNT} AS amount,
         {_title(_strip('category'))} AS category, spend_type, account, source_file, loaded_at
  FROM scanned
),
valid AS (
  SELECT * FROM prepared WHERE date IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL
),
clean AS (
  SELECT DISTINCT ledger_id, date, description, amount, category, spend_type, account FROM valid
),
enriched AS (
  SELECT ledger_id, date, description, amount, category,
         CASE WHEN spend_type IS NOT NULL AND {_strip('spend_type')} <> '' THEN spend_type
              ELSE coalesce(CASE category {_LOOKUP} END, 'Uncategorized') END AS spend_type,
         account,
         year(date)::INT AS year, month(date)::INT AS month, strftime(date, '%B') AS month_name,
         day(date)::INT AS day, (isodow(date) - 1)::INT AS day_of_week, strftime(date, '%A') AS day_name,
         isodow(date) >= 6 AS is_weekend
  FROM clean
)"""

_MONTHLY_CTES = f"""
monthly AS (
  SELECT *, month(year_month)::INT AS month FROM (
  SELECT ledger_id, date_trunc('month', date)::DATE AS year_month,
         sum(amount)::DOUBLE AS total_spend,
         sum(amount)::DOUBLE / count(*) AS avg_transaction,
         count(*) AS num_transactions,
         coalesce(sum(amount) FILTER (WHERE spend_type = 'Avoidable'), 0)::DOUBLE AS avoidable_spend,
         coalesce(sum(amount) FILTER (WHERE spend_type = 'Necessary'), 0)::DOUBLE AS necessary_spend,
         coalesce(sum(amount) FILTER (WHERE is_weekend), 0)::DOUBLE AS weekend_spend
  FROM enriched GROUP BY 1, 2)
),
marked AS (
  SELECT *, max(year_month) OVER (PARTITION BY ledger_id) AS last_month FROM monthly
),
marked2 AS (
  SELECT *, median(CASE WHEN year_month < last_month THEN num_transactions END) OVER (PARTITION BY ledger_id) AS median_other
  FROM marked
),
retained AS (
  SELECT ledger_id, year_month, total_spend, avg_transaction, num_transactions, avoidable_spend,
         necessary_spend, weekend_spend, month
  FROM marked2
  WHERE NOT coalesce(year_month = last_month AND num_transactions < 0.5 * median_other, false)
),
history AS (
  SELECT *,
    coalesce(total_spend > avg(total_spend) OVER w + 2 * stddev_samp(total_spend) OVER w, false) AS is_outlier_month_std,
    total_spend::DECIMAL(28,2) * 4 > 3 * (list_sort(list(total_spend::DECIMAL(28,2)) OVER w)[(count(*) OVER w + 1) // 2]
      + list_sort(list(total_spend::DECIMAL(28,2)) OVER w)[count(*) OVER w // 2 + 1]) AS is_outlier_month,
    lag(total_spend) OVER wm AS lag_total_spend,
    lag(avg_transaction) OVER wm AS lag_avg_transaction,
    lag(num_transactions) OVER wm AS lag_num_transactions,
    {_exact_mean("sum(total_spend::DECIMAL(28,2)) OVER w3", "count(*) OVER w3")} AS rolling_3m_spend
  FROM retained
  WINDOW w AS (PARTITION BY ledger_id), wm AS (PARTITION BY ledger_id ORDER BY year_month),
         w3 AS (PARTITION BY ledger_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
last_rows AS (
  SELECT ledger_id, year_month, total_spend, prev1, prev2 FROM (
    SELECT ledger_id, year_month, total_spend,
           lag(total_spend, 1) OVER wm AS prev1, lag(total_spend, 2) OVER wm AS prev2,
           max(year_month) OVER (PARTITION BY ledger_id) AS last_month
    FROM history WINDOW wm AS (PARTITION BY ledger_id ORDER BY year_month)
  ) WHERE year_month = last_month
),
features AS (
  SELECT ledger_id, year_month, month, avg_transaction, num_transactions, avoidable_spend, necessary_spend,
         weekend_spend, lag_avg_transaction, lag_num_transactions, rolling_3m_spend, next_month_spend
  FROM (SELECT *, lead(total_spend) OVER (PARTITION BY ledger_id ORDER BY year_month) AS next_month_spend FROM history)
  WHERE next_month_spend IS NOT NULL AND lag_total_spend IS NOT NULL
)"""

_ALL = LEDGER_CTES + "," + _MONTHLY_CTES


def _with(body: str, monthly: bool = False) -> str:
    return "WITH " + (_ALL if monthly else LEDGER_CTES) + "\n" + body


CSV_SCAN_SQL = _with("SELECT * FROM scanned")
PARSE_DATES_SQL = _with(
    f"SELECT ledger_id, {_DATE} AS date, description, amount, category, spend_type, account, source_file, loaded_at FROM scanned"
)
PARSE_AMOUNTS_SQL = _with(
    f"SELECT ledger_id, date, description, {_AMOUNT} AS amount, category, spend_type, account, source_file, loaded_at FROM scanned"
)
NORMALIZE_TEXT_SQL = _with(
    f"SELECT ledger_id, date, {_strip('description')} AS description, amount, {_title(_strip('category'))} AS category, "
    "spend_type, account, source_file, loaded_at FROM scanned"
)
DROP_INVALID_ROWS_SQL = _with("SELECT * FROM valid")
DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM ledger_txns"
LOAD_AND_CLEAN_SQL = _with("SELECT * FROM clean")
CLEANING_AUDIT_SQL = _with(
    """SELECT r.ledger_id, r.raw_rows, r.invalid_rows,
       r.raw_rows - r.invalid_rows - coalesce(c.clean_rows, 0) AS duplicate_rows,
       coalesce(c.clean_rows, 0) AS clean_rows
FROM (SELECT ledger_id, count(*) AS raw_rows,
             count(*) FILTER (WHERE date IS NULL OR amount IS NULL OR category IS NULL) AS invalid_rows
      FROM prepared GROUP BY ledger_id) r
LEFT JOIN (SELECT ledger_id, count(*) AS clean_rows FROM clean GROUP BY ledger_id) c USING (ledger_id)"""
)
INVALID_ROWS_SQL = _with(
    """SELECT t.*, p.date IS NULL AS bad_date, p.amount IS NULL AS bad_amount, p.category IS NULL AS bad_category
FROM (SELECT *, row_number() OVER () AS _rid FROM ledger_txns) t
JOIN (SELECT *, row_number() OVER () AS _rid FROM prepared) p USING (_rid)
WHERE p.date IS NULL OR p.amount IS NULL OR p.category IS NULL"""
).replace("SELECT t.*,", "SELECT t.ledger_id, t.date, t.description, t.amount, t.category, t.spend_type, t.account, t.source_file, t.loaded_at,")
DUPLICATE_REVIEW_SQL = _with(
    """SELECT ledger_id, date, description, amount, category, spend_type, account, count(*) AS copies
FROM valid GROUP BY ALL HAVING count(*) >= 2"""
)
NULL_COUNTS_SQL = _with(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM clean"
        for c in ("ledger_id", "date", "description", "amount", "category", "spend_type", "account")
    )
)
BACKFILL_SPEND_TYPE_SQL = _with("SELECT ledger_id, date, description, amount, category, spend_type, account FROM enriched")
DATE_FEATURES_SQL = _with(
    """SELECT c.*, e.year, e.month, e.month_name, e.day, e.day_of_week, e.day_name, e.is_weekend
FROM clean c JOIN (SELECT DISTINCT date, year, month, month_name, day, day_of_week, day_name, is_weekend FROM enriched) e USING (date)"""
).replace("SELECT c.*,", "SELECT c.ledger_id, c.date, c.description, c.amount, c.category, c.spend_type, c.account,")
ENRICH_TRANSACTIONS_SQL = _with("SELECT * FROM enriched")

_TXN = "ledger_id, date, description, amount, category, spend_type, account"
FILTER_CATEGORY_SQL = _with(f"SELECT {_TXN} FROM enriched WHERE category = 'Groceries'")
FILTER_AMOUNT_SQL = _with(f"SELECT {_TXN} FROM enriched WHERE amount > 100.00")
FLAG_LARGE_SQL = _with(f"SELECT {_TXN}, true AS is_large FROM enriched WHERE amount > 200.00")
SAVINGS_OPPORTUNITIES_SQL = _with(
    f"SELECT {_TXN}, CASE WHEN spend_type = 'Avoidable' THEN amount::DOUBLE ELSE 0.0 END AS savings_opportunity FROM enriched"
)
CATEGORY_STATS_SQL = _with(
    """SELECT ledger_id, category, sum(amount)::DOUBLE AS total_spent, sum(amount)::DOUBLE / count(*) AS average_spent,
       count(*) AS transaction_count FROM enriched GROUP BY 1, 2"""
)


def _share(by: str) -> str:
    part = f"PARTITION BY {by}" if by else ""
    return _rnd(f"total::DOUBLE / nullif((sum(total) OVER ({part}))::DOUBLE, 0) * 100.0", 2)


CATEGORY_SUMMARY_SQL = _with(
    f"""SELECT ledger_id, category, spend_type, total::DOUBLE AS total_spend, total::DOUBLE / n AS avg_spend,
       n AS num_transactions, {_share('ledger_id')} AS pct_of_total
FROM (SELECT ledger_id, category, spend_type, sum(amount) AS total, count(*) AS n FROM enriched GROUP BY 1, 2, 3)"""
)
CATEGORY_SUMMARY_POOLED_SQL = _with(
    f"""SELECT category, spend_type, total::DOUBLE AS total_spend, total::DOUBLE / n AS avg_spend,
       n AS num_transactions, {_share('')} AS pct_of_total
FROM (SELECT category, spend_type, sum(amount) AS total, count(*) AS n FROM enriched GROUP BY 1, 2)"""
)
SPEND_TYPE_SUMMARY_SQL = _with(
    f"""SELECT ledger_id, spend_type, total::DOUBLE AS total_spend, n AS num_transactions, {_share('ledger_id')} AS pct_of_total
FROM (SELECT ledger_id, spend_type, sum(amount) AS total, count(*) AS n FROM enriched GROUP BY 1, 2)"""
)
WEEKEND_SUMMARY_SQL = _with(
    f"""SELECT ledger_id, is_weekend, spend_type, total::DOUBLE AS total_spend, n AS num_transactions,
       {_share('ledger_id')} AS pct_of_total
FROM (SELECT ledger_id, is_weekend, spend_type, sum(amount) AS total, count(*) AS n FROM enriched GROUP BY 1, 2, 3)"""
)

_SCORE_CTE = f"""
score_sums AS (
  SELECT ledger_id, sum(amount) AS total,
         coalesce(sum(amount) FILTER (WHERE spend_type = 'Necessary'), 0) AS nec,
         coalesce(sum(amount) FILTER (WHERE spend_type = 'Avoidable'), 0) AS avd
  FROM enriched GROUP BY ledger_id
),
score AS (
  SELECT ledger_id, total::DOUBLE AS total_spend, nec::DOUBLE AS necessary_spend, avd::DOUBLE AS avoidable_spend,
         CASE WHEN total > 0 THEN {_rnd('avd::DOUBLE / total::DOUBLE * 100.0', 2)} END AS inefficiency_pct
  FROM score_sums
)"""
_VERDICT = "CASE WHEN inefficiency_pct > 40 THEN 'HIGH' WHEN inefficiency_pct > 20 THEN 'MODERATE' WHEN inefficiency_pct IS NOT NULL THEN 'LOW' END"

INEFFICIENCY_SCORE_SQL = "WITH " + LEDGER_CTES + "," + _SCORE_CTE + f"\nSELECT *, {_VERDICT} AS verdict FROM score"
INEFFICIENCY_SCORE_POOLED_SQL = _with(
    f"""SELECT total::DOUBLE AS total_spend, nec::DOUBLE AS necessary_spend, avd::DOUBLE AS avoidable_spend,
       {_rnd('avd::DOUBLE / total::DOUBLE * 100.0', 2)} AS inefficiency_pct,
       CASE WHEN {_rnd('avd::DOUBLE / total::DOUBLE * 100.0', 2)} > 40 THEN 'HIGH'
            WHEN {_rnd('avd::DOUBLE / total::DOUBLE * 100.0', 2)} > 20 THEN 'MODERATE' ELSE 'LOW' END AS verdict
FROM (SELECT sum(amount) AS total,
             coalesce(sum(amount) FILTER (WHERE spend_type = 'Necessary'), 0) AS nec,
             coalesce(sum(amount) FILTER (WHERE spend_type = 'Avoidable'), 0) AS avd FROM enriched)"""
)
DESCRIBE_AMOUNTS_SQL = _with(
    """SELECT ledger_id, count(*) AS count, sum(amount)::DOUBLE / count(*) AS mean, stddev_samp(amount::DOUBLE) AS std,
       min(amount)::DOUBLE AS min, quantile_cont(amount::DOUBLE, 0.25) AS q25, quantile_cont(amount::DOUBLE, 0.5) AS q50,
       quantile_cont(amount::DOUBLE, 0.75) AS q75, max(amount)::DOUBLE AS max
FROM enriched GROUP BY ledger_id"""
)
_TIES = "amount DESC, date ASC, description ASC NULLS LAST, category ASC NULLS LAST, spend_type ASC NULLS LAST, account ASC NULLS LAST"
LARGEST_TRANSACTION_SQL = _with(
    f"SELECT {_TXN} FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY {_TIES}) AS rk FROM enriched) WHERE rk = 1"
)
TOP_TRANSACTIONS_SQL = _with(
    f"""SELECT ledger_id, rk::INT AS rank, date, description, amount, category, spend_type
FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY {_TIES}) AS rk FROM enriched) WHERE rk <= 5"""
)
AVOIDABLE_TRANSACTIONS_SQL = _with("SELECT ledger_id, date, description, amount, category FROM enriched WHERE spend_type = 'Avoidable'")
TOP_AVOIDABLE_SQL = _with(
    f"""SELECT ledger_id, rk::INT AS rank, date, description, amount, category
FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY {_TIES}) AS rk FROM enriched WHERE spend_type = 'Avoidable')
WHERE rk <= 10"""
)
_Z_CTE = f"""
stats AS (
  SELECT ledger_id, category, count(*) AS n, sum(amount)::DOUBLE / count(*) AS mean, stddev_samp(amount::DOUBLE) AS std
  FROM enriched GROUP BY 1, 2
),
scored AS (
  SELECT e.ledger_id, e.date, e.description, e.amount, e.category, e.spend_type,
         {_rnd('(e.amount::DOUBLE - s.mean) / nullif(CASE WHEN s.n = 1 THEN 1.0 ELSE s.std END, 0)', 2)} AS z_score
  FROM enriched e JOIN stats s USING (ledger_id, category)
)"""
TRANSACTION_ANOMALIES_SQL = "WITH " + LEDGER_CTES + "," + _Z_CTE + "\nSELECT * FROM scored WHERE z_score > 2.0"

MONTHLY_FEATURES_SQL = _with("SELECT * FROM monthly", monthly=True).replace(
    "SELECT * FROM monthly",
    "SELECT ledger_id, year_month, total_spend, avg_transaction, num_transactions, avoidable_spend, necessary_spend, weekend_spend, month FROM monthly",
)
DROP_PARTIAL_MONTH_SQL = _with("SELECT * FROM retained", monthly=True)
OUTLIER_MONTHS_STD_SQL = _with("SELECT ledger_id, year_month, total_spend, is_outlier_month_std FROM history", monthly=True)
OUTLIER_MONTHS_MEDIAN_SQL = _with("SELECT ledger_id, year_month, total_spend, is_outlier_month FROM history", monthly=True)
LAG_FEATURES_SQL = _with(
    "SELECT ledger_id, year_month, lag_total_spend, lag_avg_transaction, lag_num_transactions FROM history", monthly=True
)
ROLLING_SPEND_SQL = _with("SELECT ledger_id, year_month, rolling_3m_spend FROM history", monthly=True)
NEXT_MONTH_TARGET_SQL = _with(
    "SELECT ledger_id, year_month, lead(total_spend) OVER (PARTITION BY ledger_id ORDER BY year_month) AS next_month_spend FROM history",
    monthly=True,
)
MERGE_STATEMENT_BATCHES_SQL = LOAD_AND_CLEAN_SQL
MERGED_MONTHLY_FEATURES_SQL = _with("SELECT * FROM monthly", monthly=True)
MONTHLY_RESTATEMENTS_SQL = _with("""
SELECT ledger_id, year_month, load_month, new_lines,
       (sum(added) OVER earlier)::DOUBLE AS total_before,
       (coalesce(sum(added) OVER earlier, 0) + added)::DOUBLE AS total_after
FROM (
  SELECT ledger_id, date_trunc('month', date)::DATE AS year_month, load_month, count(*) AS new_lines, sum(amount) AS added
  FROM (
    SELECT ledger_id, date, description, amount, category, spend_type, account,
           min(date_trunc('month', loaded_at)::DATE) AS load_month
    FROM valid GROUP BY ALL
  ) GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY ledger_id, year_month ORDER BY load_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")
MONTHLY_HISTORY_SQL = _with("SELECT * FROM history", monthly=True)
_EXTREMES = f"""
SELECT ledger_id,
       strftime(arg_min(year_month, (-total_spend, year_month)), '%Y-%m') AS highest_month,
       {_rnd('max(total_spend)', 2)} AS highest_spend,
       strftime(arg_min(year_month, (total_spend, year_month)), '%Y-%m') AS lowest_month,
       {_rnd('min(total_spend)', 2)} AS lowest_spend,
       {_exact_mean('sum(total_spend::DECIMAL(28,2))', 'count(*)')} AS avg_monthly_spend,
       round_even((list_sort(list(total_spend::DECIMAL(28,2)))[(count(*) + 1) // 2]
                   + list_sort(list(total_spend::DECIMAL(28,2)))[count(*) // 2 + 1]) * 0.5, 2)::DOUBLE AS median_monthly_spend
FROM history GROUP BY ledger_id"""
MONTHLY_EXTREMES_SQL = _with(_EXTREMES, monthly=True)
_TREND = """
SELECT ledger_id,
  CASE WHEN total_spend::DECIMAL(28,2) > 1.10 * coalesce(prev2, prev1, total_spend)::DECIMAL(28,2) THEN 'INCREASING'
       WHEN total_spend::DECIMAL(28,2) < 0.90 * coalesce(prev2, prev1, total_spend)::DECIMAL(28,2) THEN 'DECREASING'
       ELSE 'STABLE' END AS recent_trend
FROM last_rows"""
SPENDING_TREND_SQL = _with(_TREND, monthly=True)
_MOM = f"SELECT ledger_id, {_rnd('(total_spend - prev1) / nullif(prev1, 0) * 100.0', 1)} AS mom_change_pct FROM last_rows"
MONTH_OVER_MONTH_SQL = _with(_MOM, monthly=True)
LEDGER_SCORECARD_SQL = (
    "WITH "
    + _ALL
    + ","
    + _SCORE_CTE
    + ","
    + _Z_CTE
    + f""",
extremes AS ({_EXTREMES}),
trend AS ({_TREND}),
mom AS ({_MOM}),
anomaly_counts AS (SELECT ledger_id, count(*) AS anomaly_count FROM scored WHERE z_score > 2.0 GROUP BY ledger_id)
SELECT s.ledger_id, s.total_spend, s.necessary_spend, s.avoidable_spend, s.inefficiency_pct,
       CASE WHEN s.inefficiency_pct > 40 THEN 'HIGH' WHEN s.inefficiency_pct > 20 THEN 'MODERATE'
            WHEN s.inefficiency_pct IS NOT NULL THEN 'LOW' END AS verdict,
       x.highest_month, x.highest_spend, x.lowest_month, x.lowest_spend, t.recent_trend, m.mom_change_pct,
       coalesce(a.anomaly_count, 0) AS anomaly_count
FROM score s
LEFT JOIN extremes x USING (ledger_id)
LEFT JOIN trend t USING (ledger_id)
LEFT JOIN mom m USING (ledger_id)
LEFT JOIN anomaly_counts a USING (ledger_id)"""
)

FEATURE_MATRIX_SQL = _with("SELECT * FROM features", monthly=True)
CHRONOLOGICAL_SPLIT_SQL = _with(
    """SELECT ledger_id, year_month,
       row_number() OVER (PARTITION BY ledger_id ORDER BY year_month DESC) <= (count(*) OVER (PARTITION BY ledger_id) + 4) // 5 AS is_test
FROM features""",
    monthly=True,
)
CHRONOLOGICAL_SPLIT_SHARED_CUTOFF_SQL = _with(
    """SELECT f.ledger_id, f.year_month, coalesce(t.is_test, false) AS is_test
FROM features f LEFT JOIN (
  SELECT year_month, true AS is_test FROM (
    SELECT year_month, row_number() OVER (ORDER BY year_month DESC) AS from_end, count(*) OVER () AS m
    FROM (SELECT DISTINCT year_month FROM features)
  ) WHERE from_end <= (m + 4) // 5
) t USING (year_month)""",
    monthly=True,
)


def _corr_sql() -> str:
    stats = []
    for i, a in enumerate(FEATURES):
        stats.append(f"stddev_samp({a}::DOUBLE) AS s{i}")
        for j in range(i, len(FEATURES)):
            stats.append(f"covar_samp({a}::DOUBLE, {FEATURES[j]}::DOUBLE) AS c{i}_{j}")
    rows = []
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            lo, hi = min(i, j), max(i, j)
            r = f"c{lo}_{hi} / nullif(s{i} * s{j}, 0)"
            rows.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_rnd(r, 2)} AS correlation, {i} AS ia, {j} AS ib FROM st")
    return ",\nst AS (SELECT " + ", ".join(stats) + " FROM features),\ncorr AS (" + "\nUNION ALL ".join(rows) + ")"


_CORR = _corr_sql()
CORRELATION_MATRIX_SQL = "WITH " + _ALL + _CORR + "\nSELECT feature_a, feature_b, correlation FROM corr"
COLLINEAR_PAIRS_SQL = "WITH " + _ALL + _CORR + "\nSELECT feature_a, feature_b, correlation FROM corr WHERE ia < ib AND abs(correlation) > 0.85"

UNION_STATEMENTS_SQL = """
SELECT ledger_id, date, description, amount, account, NULL::VARCHAR AS memo FROM card_stmt_north
UNION ALL
SELECT ledger_id, date, description, amount, NULL::VARCHAR AS account, memo FROM card_stmt_coast"""

_MERCHANT = (
    f"nullif(regexp_replace(upper(regexp_replace({_strip('description')}, '{_WS}+', ' ', 'g')), "
    "' (MEMO( .*)?|[^ #0-9]*[#0-9].*)$', ''), '')"
)
RECURRING_CHARGES_SQL = _with(
    f"""SELECT ledger_id, merchant, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months,
       arg_min(amount, month) AS first_amount, arg_max(amount, month) AS last_amount, sum(amount)::DOUBLE AS total_spend,
       arg_max(category, month) AS category, arg_max(spend_type, month) AS spend_type
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY ledger_id, merchant ORDER BY month) AS series FROM (
    SELECT *, CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH
                    AND abs(amount - lag(amount) OVER w) * 5 <= lag(amount) OVER w THEN 0 ELSE 1 END AS starts
    FROM (
      SELECT ledger_id, merchant, date_trunc('month', date)::DATE AS month, min(amount) AS amount,
             min(category) AS category, min(spend_type) AS spend_type
      FROM (SELECT *, {_MERCHANT} AS merchant FROM enriched WHERE amount > 0)
      WHERE merchant IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) = 1
    ) WINDOW w AS (PARTITION BY ledger_id, merchant ORDER BY month)
  )
) GROUP BY ledger_id, merchant, series HAVING count(*) >= 3"""
)


def _nearest(a: str, b: str) -> str:
    """a / b of whole numbers to the nearest, halves to even; b is positive."""
    rest = f"((({a}) % ({b}) + ({b})) % ({b}))"
    floor = f"((({a}) - {rest}) // ({b}))"
    return f"({floor} + CASE WHEN 2 * {rest} > ({b}) OR (2 * {rest} = ({b}) AND {floor} % 2 <> 0) THEN 1 ELSE 0 END)"


EXPLAIN_MONTH_CHANGE_SQL = _with(
    f"""SELECT ledger_id, category, s0 / 100.0 AS previous_spend, s1 / 100.0 AS latest_spend, (s1 - s0) / 100.0 AS change,
       by_count / 100.0 AS count_effect, (s1 - s0 - by_count) / 100.0 AS price_effect
FROM (
  SELECT *, CASE WHEN n0 = 0 THEN s1 - s0 ELSE {_nearest('(n1 - n0) * s0', 'greatest(n0, 1)')} END AS by_count
  FROM (
    SELECT e.ledger_id, e.category,
           coalesce(sum((amount * 100)::HUGEINT) FILTER (WHERE e.date < latest), 0)::HUGEINT AS s0,
           coalesce(sum((amount * 100)::HUGEINT) FILTER (WHERE e.date >= latest), 0)::HUGEINT AS s1,
           count(*) FILTER (WHERE e.date < latest) AS n0, count(*) FILTER (WHERE e.date >= latest) AS n1
    FROM enriched e JOIN (
      SELECT ledger_id, months[1] AS latest, months[2] AS previous
      FROM (SELECT ledger_id, list(year_month ORDER BY year_month DESC) AS months FROM retained GROUP BY 1) WHERE len(months) > 1
    ) m ON e.ledger_id = m.ledger_id AND date_trunc('month', e.date)::DATE IN (latest, previous)
    GROUP BY 1, 2
  )
)""",
    monthly=True,
)
PEER_COMPARISON_SQL = _with(
    f"""SELECT ledger_id, kind, category, share / 100.0 AS pct_of_total, count(*) OVER g AS peers,
       median(share) OVER g / 100.0 AS peer_median, rank() OVER (PARTITION BY kind, category ORDER BY share) - 1 AS peers_below
FROM (
  SELECT m.ledger_id, m.kind, c.category, {_nearest('coalesce(s.cents, 0) * 10000', 'm.total')} AS share
  FROM members m JOIN (SELECT DISTINCT kind, category FROM sums JOIN members USING (ledger_id)) c USING (kind)
  LEFT JOIN sums s ON s.ledger_id = m.ledger_id AND s.category = c.category
)
WINDOW g AS (PARTITION BY kind, category)"""
).replace(
    "\nSELECT ledger_id, kind",
    """,
sums AS (SELECT ledger_id, category, sum((amount * 100)::HUGEINT)::HUGEINT AS cents FROM enriched GROUP BY 1, 2),
members AS (
  SELECT ledger_id, kind, total
  FROM (SELECT ledger_id, sum(cents)::HUGEINT AS total FROM sums GROUP BY 1) JOIN ledgers USING (ledger_id) WHERE total > 0
)
SELECT ledger_id, kind""",
    1,
)
