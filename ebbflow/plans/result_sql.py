"""DuckDB SQL stating the results of the jobs, for the test-suite.

Each statement is the complete result of one job over views named after the
export tables (``raw_events``, ``feature_store``, ``model_weights``). They are
written independently of the Spark code -- plain CTEs straight from each
job's definition -- so that a comparison checks the Spark plans, not a copy of
them. Jobs whose result is not fixed exactly (approximate sketches, fitted
models, the fingerprint split) have no statement; their tests use brute-force
or law checks instead.
"""

from __future__ import annotations

DAY = 86_400_000_000
HOUR = 3_600_000_000
READ_KEYS = ("page_location", "ga_session_id", "engagement_time_msec", "value")


def _param(key: str, slot: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.{slot}"


def _valid_date(col: str = "event_date") -> str:
    return (
        f"coalesce(regexp_full_match({col}, '[0-9]{{8}}') "
        f"AND try_strptime({col}, '%Y%m%d') IS NOT NULL, false)"
    )


def _repeated() -> str:
    parts = [f"coalesce(len(list_filter(event_params, lambda p: p.key = '{k}')), 0) > 1" for k in READ_KEYS]
    return "(" + " OR ".join(parts) + ")"


def _flat_select(source: str, extra: str = "") -> str:
    return f"""
  SELECT event_date,
         CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date_parsed,
         event_timestamp, event_name,
         CASE event_name
           WHEN 'purchase' THEN 'deposit_money'
           WHEN 'begin_checkout' THEN 'start_kyc_verification'
           WHEN 'view_item' THEN 'view_yield_rates'
           WHEN 'add_to_cart' THEN 'initiate_crypto_buy'
           ELSE event_name END AS fintech_event_name,
         user_pseudo_id, user_id,
         {_param('page_location', 'string_value')} AS page_location,
         {_param('ga_session_id', 'int_value')} AS ga_session_id,
         {_param('engagement_time_msec', 'int_value')} AS engagement_time_msec,
         {_param('value', 'int_value')} AS deposit_amount_usd,
         traffic_source.source AS traffic_source,
         traffic_source.medium AS traffic_medium,
         geo.country AS country{extra}
  FROM {source}
  WHERE {_valid_date()} AND NOT {_repeated()}"""


def flat_cte(start: str | None = "20210101", end: str | None = "20210107", distinct: bool = False, any_slot: bool = False) -> str:
    """CTEs ``src`` and ``flat``: readable rows of a shard range, flattened."""
    conds = []
    if start is not None:
        conds.append(f"event_date >= '{start}'")
    if end is not None:
        conds.append(f"event_date <= '{end}'")
    where = ("WHERE " + " AND ".join(conds)) if conds else ""
    sel = "SELECT DISTINCT *" if distinct else "SELECT *"
    extra = ""
    if any_slot:
        extra = (
            f",\n         coalesce(CAST({_param('value', 'int_value')} AS DOUBLE), "
            f"{_param('value', 'double_value')}, 0.0) AS deposit_amount_any_slot"
        )
    return f"src AS ({sel} FROM raw_events {where}),\nflat AS ({_flat_select('src', extra)}\n)"


ALL_FLAT = flat_cte(None, None)
DISTINCT_FLAT = flat_cte(None, None, distinct=True)
DEFAULT_FLAT = flat_cte()

_FIRST_ORDER = "ORDER BY event_timestamp, page_location NULLS FIRST, traffic_source NULLS FIRST, traffic_medium NULLS FIRST"

SESSIONS_CTE = f"""sessions AS (
  SELECT user_pseudo_id, ga_session_id,
         make_timestamp(min(event_timestamp)) AS session_start,
         make_timestamp(max(event_timestamp)) AS session_end,
         CAST(sum(engagement_time_msec) AS BIGINT) AS total_engagement_ms,
         count(DISTINCT event_name) AS unique_event_types,
         count(*) AS total_events,
         first(page_location {_FIRST_ORDER}) AS landing_page,
         first(traffic_source {_FIRST_ORDER}) AS first_touch_source,
         first(traffic_medium {_FIRST_ORDER}) AS first_touch_medium,
         bool_or(fintech_event_name = 'deposit_money') AS had_deposit,
         CASE WHEN count(DISTINCT page_location) = 1 THEN sum(engagement_time_msec) < 1000 ELSE false END AS is_bounce,
         (max(event_timestamp) - min(event_timestamp)) // 1000000 AS session_duration_seconds
  FROM flat GROUP BY user_pseudo_id, ga_session_id)"""


def features_ctes(window: int = 2 * DAY, as_of: int | None = None, source: str = "flat") -> str:
    """CTEs ``b`` (bounds) and ``features`` (full snapshot) over ``source``."""
    vis = f"WHERE event_timestamp <= {as_of}" if as_of is not None else ""
    return f"""vis AS (SELECT * FROM {source} {vis}),
b AS (SELECT max(event_timestamp) AS e, max(event_timestamp) - {window} AS c,
             max(event_timestamp) - {DAY} AS l FROM vis),
ev AS (SELECT * FROM vis WHERE user_pseudo_id IS NOT NULL),
hist AS (SELECT ev.* FROM ev, b WHERE ev.event_timestamp <= b.c),
agg AS (
  SELECT user_pseudo_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
         count(DISTINCT ga_session_id) AS total_sessions, count(*) AS total_events,
         CAST(sum(engagement_time_msec) AS BIGINT) AS total_engagement_ms,
         count(DISTINCT CASE WHEN event_name = 'purchase' THEN ga_session_id END) AS purchase_sessions,
         count(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN ga_session_id END) AS cart_sessions,
         count(DISTINCT page_location) AS unique_pages_viewed
  FROM hist GROUP BY user_pseudo_id),
cc AS (SELECT user_pseudo_id, country, count(*) AS n FROM hist WHERE country IS NOT NULL GROUP BY 1, 2),
pc AS (SELECT user_pseudo_id, country AS primary_country FROM (
         SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY n DESC, country) AS rn FROM cc)
       WHERE rn = 1),
lab AS (SELECT DISTINCT ev.user_pseudo_id FROM ev, b WHERE ev.event_timestamp > b.c),
chg AS (SELECT DISTINCT ev.user_pseudo_id FROM ev, b WHERE ev.event_timestamp > b.l),
features AS (
  SELECT a.user_pseudo_id, a.first_seen, a.last_seen, a.total_sessions, a.total_events,
         a.total_engagement_ms, a.purchase_sessions, a.cart_sessions, a.unique_pages_viewed,
         pc.primary_country,
         (b.c - a.last_seen) // {DAY} AS days_since_last_visit,
         (b.c - a.first_seen) // {DAY} + 1 AS days_since_first_visit,
         CASE WHEN a.total_sessions > 0 THEN a.total_engagement_ms / a.total_sessions / 1000 END AS avg_session_duration_seconds,
         CASE WHEN a.total_sessions > 0 THEN a.purchase_sessions / a.total_sessions END AS purchase_rate,
         CASE WHEN a.total_sessions > 0 THEN a.cart_sessions / a.total_sessions END AS cart_rate,
         a.total_sessions / ((a.last_seen - a.first_seen) // {DAY} + 1) AS sessions_per_day,
         CAST(CASE WHEN lab.user_pseudo_id IS NULL THEN 1 ELSE 0 END AS BIGINT) AS churned
  FROM agg a CROSS JOIN b
  LEFT JOIN pc ON pc.user_pseudo_id = a.user_pseudo_id
  LEFT JOIN lab ON lab.user_pseudo_id = a.user_pseudo_id),
incremental AS (SELECT * FROM features WHERE user_pseudo_id IN (SELECT user_pseudo_id FROM chg))"""


_UTC_DAY = "CAST(make_timestamp(event_timestamp) AS DATE)"

FLATTEN_EVENTS_SQL = f"WITH {DEFAULT_FLAT}\nSELECT * FROM flat"

ALL_SHARD_FLAT_EVENTS_SQL = f"WITH {ALL_FLAT}\nSELECT * FROM flat"

VALIDATE_RAW_EVENTS_SQL = f"""
SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       CASE WHEN NOT {_valid_date()} THEN 'bad_event_date' ELSE 'repeated_param' END AS reason
FROM raw_events
WHERE NOT {_valid_date()} OR {_repeated()}"""

DEDUPE_RAW_EVENTS_SQL = "SELECT *, count(*) AS copies FROM raw_events GROUP BY ALL"

DISTINCT_RAW_EVENTS_SQL = "SELECT DISTINCT * FROM raw_events"

SHARD_PROFILE_SQL = f"""
WITH r AS (
  SELECT event_date, event_timestamp, user_pseudo_id, {_valid_date()} AS valid,
         epoch_us(try_strptime(event_date, '%Y%m%d')) AS start_us
  FROM raw_events)
SELECT event_date, count(*) AS rows, bool_and(valid) AS valid_date,
       CASE WHEN bool_and(valid) THEN count(*) FILTER (WHERE event_timestamp < start_us) END AS late_rows,
       max((start_us - event_timestamp) / {HOUR}) FILTER (WHERE valid AND event_timestamp < start_us) AS max_lateness_hours,
       count(*) FILTER (WHERE user_pseudo_id IS NULL) AS null_device_rows
FROM r GROUP BY event_date"""

PARAM_SLOT_PROFILE_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, event_params FROM raw_events),
e AS (SELECT rid, unnest(event_params) AS p FROM r),
s AS (
  SELECT rid, p.key AS key,
         (p.value.string_value IS NOT NULL)::INT AS s,
         (p.value.int_value IS NOT NULL)::INT AS i,
         (p.value.double_value IS NOT NULL)::INT AS d
  FROM e)
SELECT key,
       CASE WHEN s + i + d > 1 THEN 'multiple' WHEN s = 1 THEN 'string' WHEN i = 1 THEN 'int'
            WHEN d = 1 THEN 'double' ELSE 'none' END AS slot,
       count(*) AS entries, count(DISTINCT rid) AS rows_with_entry
FROM s GROUP BY 1, 2"""

SESSIONIZE_EVENTS_SQL = f"WITH {DEFAULT_FLAT},\n{SESSIONS_CTE}\nSELECT * FROM sessions"

ALL_SHARD_SESSIONS_SQL = f"WITH {ALL_FLAT},\n{SESSIONS_CTE}\nSELECT * FROM sessions"

_BOUNCE = "CASE WHEN count(is_bounce) > 0 THEN count(*) FILTER (WHERE is_bounce) / count(is_bounce) END"

DAILY_SESSION_METRICS_SQL = f"""WITH {ALL_FLAT},
{SESSIONS_CTE}
SELECT CAST(session_start AS DATE) AS session_day, count(*) AS sessions, {_BOUNCE} AS bounce_rate,
       count(*) FILTER (WHERE had_deposit) AS deposit_sessions,
       avg(session_duration_seconds) AS avg_duration_seconds
FROM sessions GROUP BY 1"""

SESSION_METRICS_BY_SOURCE_SQL = f"""WITH {ALL_FLAT},
{SESSIONS_CTE}
SELECT first_touch_source, first_touch_medium, count(*) AS sessions,
       count(*) FILTER (WHERE is_bounce) AS bounce_sessions, {_BOUNCE} AS bounce_rate,
       count(*) FILTER (WHERE had_deposit) AS deposit_sessions,
       avg(session_duration_seconds) AS avg_duration_seconds
FROM sessions GROUP BY 1, 2"""

LANDING_PAGE_BOUNCE_RATES_SQL = f"""WITH {ALL_FLAT},
{SESSIONS_CTE}
SELECT landing_page, count(*) AS sessions, count(*) FILTER (WHERE is_bounce) AS bounce_sessions,
       {_BOUNCE} AS bounce_rate
FROM sessions GROUP BY 1"""

DEPOSITS_BY_FIRST_TOUCH_SQL = f"""WITH {DISTINCT_FLAT},
{SESSIONS_CTE}
SELECT first_touch_source, first_touch_medium, count(*) AS sessions,
       count(*) FILTER (WHERE had_deposit) AS deposit_sessions,
       count(*) FILTER (WHERE had_deposit) / count(*) AS deposit_rate
FROM sessions GROUP BY 1, 2"""

DORMANCY_GAPS_SQL = f"""WITH {ALL_FLAT},
{SESSIONS_CTE},
g AS (
  SELECT user_pseudo_id, epoch_us(session_start) AS t,
         epoch_us(session_start) - lag(epoch_us(session_start)) OVER (
           PARTITION BY user_pseudo_id ORDER BY session_start, ga_session_id) AS gap,
         row_number() OVER (PARTITION BY user_pseudo_id ORDER BY session_start DESC, ga_session_id DESC) AS rn_desc
  FROM sessions WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL)
SELECT user_pseudo_id, count(*) AS sessions,
       CASE WHEN count(*) >= 2 THEN avg(gap) / {HOUR} END AS mean_gap_hours,
       CASE WHEN count(*) >= 2 THEN max(gap) / {HOUR} END AS max_gap_hours,
       CASE WHEN count(*) >= 2 THEN max(gap) FILTER (WHERE rn_desc = 1) / {HOUR} END AS last_gap_hours
FROM g GROUP BY 1"""

TIME_BOUNDS_SQL = f"""WITH {DEFAULT_FLAT}
SELECT max(event_timestamp) AS dataset_end_micros,
       max(event_timestamp) - {2 * DAY} AS feature_cutoff_micros,
       max(event_timestamp) - {DAY} AS incremental_lookback_micros,
       make_timestamp(max(event_timestamp)) AS dataset_end_at,
       make_timestamp(max(event_timestamp) - {2 * DAY}) AS feature_cutoff_at,
       make_timestamp(max(event_timestamp) - {DAY}) AS incremental_lookback_at
FROM flat"""

CHANGED_USERS_SQL = f"""WITH {DEFAULT_FLAT},
b AS (SELECT max(event_timestamp) - {DAY} AS l FROM flat)
SELECT user_pseudo_id, make_timestamp(max(event_timestamp)) AS last_event_at
FROM flat, b WHERE user_pseudo_id IS NOT NULL AND event_timestamp > b.l GROUP BY 1"""

PRIMARY_COUNTRY_SQL = f"""WITH {DEFAULT_FLAT},
b AS (SELECT max(event_timestamp) - {2 * DAY} AS c FROM flat),
cc AS (SELECT user_pseudo_id, country, count(*) AS n FROM flat, b
       WHERE user_pseudo_id IS NOT NULL AND country IS NOT NULL AND event_timestamp <= b.c GROUP BY 1, 2)
SELECT user_pseudo_id, country AS primary_country, n AS country_events FROM (
  SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY n DESC, country) AS rn FROM cc)
WHERE rn = 1"""

FULL_FEATURE_SNAPSHOT_SQL = f"WITH {DEFAULT_FLAT},\n{features_ctes()}\nSELECT * FROM features"

FULL_FEATURE_SNAPSHOT_6H_SQL = f"WITH {DEFAULT_FLAT},\n{features_ctes(window=6 * HOUR)}\nSELECT * FROM features"

USER_FEATURES_INCREMENTAL_SQL = f"WITH {DEFAULT_FLAT},\n{features_ctes()}\nSELECT * FROM incremental"

FEATURES_AS_OF_SQL = f"WITH {DEFAULT_FLAT},\n{features_ctes(as_of=1_609_804_800_000_000)}\nSELECT * FROM features"

_REFRESHED = """refreshed AS (
  SELECT * FROM incremental
  UNION ALL
  SELECT fs.* FROM feature_store fs
  WHERE NOT EXISTS (SELECT 1 FROM incremental i WHERE i.user_pseudo_id = fs.user_pseudo_id))"""

REFRESH_FEATURE_STORE_SQL = f"WITH {DEFAULT_FLAT},\n{features_ctes()},\n{_REFRESHED}\nSELECT * FROM refreshed"

_STORE_COLS = [
    "first_seen", "last_seen", "total_sessions", "total_events", "total_engagement_ms",
    "purchase_sessions", "cart_sessions", "unique_pages_viewed", "primary_country",
    "days_since_last_visit", "days_since_first_visit", "avg_session_duration_seconds",
    "purchase_rate", "cart_rate", "sessions_per_day", "churned",
]
_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _STORE_COLS)

STORE_CHANGE_SUMMARY_SQL = f"""WITH {DEFAULT_FLAT},
{features_ctes()},
{_REFRESHED},
j AS (SELECT b.user_pseudo_id IS NOT NULL AS present, {_SAME} AS same
      FROM refreshed a LEFT JOIN feature_store b ON a.user_pseudo_id = b.user_pseudo_id)
SELECT count(*) FILTER (WHERE NOT present) AS inserted,
       count(*) FILTER (WHERE present AND NOT same) AS updated,
       count(*) FILTER (WHERE present AND same) AS unchanged,
       count(*) AS total_after
FROM j"""

_DEP = "dep AS (SELECT * FROM flat WHERE fintech_event_name = 'deposit_money')"

USER_DEPOSIT_TOTALS_SQL = f"""WITH {flat_cte(None, None, distinct=True, any_slot=True)},
{_DEP}
SELECT user_pseudo_id, count(*) AS deposits,
       CAST(sum(coalesce(deposit_amount_usd, 0)) AS BIGINT) AS deposit_amount,
       sum(deposit_amount_any_slot) AS deposit_amount_any_slot,
       make_timestamp(min(event_timestamp)) AS first_deposit_at,
       make_timestamp(max(event_timestamp)) AS last_deposit_at
FROM dep WHERE user_pseudo_id IS NOT NULL GROUP BY 1"""

DEPOSIT_VELOCITY_SQL = f"""WITH {DISTINCT_FLAT},
{_DEP},
daily AS (SELECT user_pseudo_id, {_UTC_DAY} AS event_day, count(*) AS deposits,
                 CAST(sum(coalesce(deposit_amount_usd, 0)) AS BIGINT) AS amount
          FROM dep WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2),
lastday AS (SELECT max({_UTC_DAY}) AS d FROM flat),
firsts AS (SELECT user_pseudo_id, min(event_day) AS f FROM daily GROUP BY 1),
grid AS (SELECT user_pseudo_id,
                CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(d AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS event_day
         FROM firsts, lastday),
filled AS (SELECT g.user_pseudo_id, g.event_day, coalesce(daily.deposits, 0) AS deposits,
                  coalesce(daily.amount, 0) AS amount
           FROM grid g LEFT JOIN daily ON daily.user_pseudo_id = g.user_pseudo_id AND daily.event_day = g.event_day)
SELECT user_pseudo_id, event_day, CAST(deposits AS BIGINT) AS deposits, CAST(amount AS BIGINT) AS amount,
       CAST(deposits - lag(deposits) OVER w AS BIGINT) AS deposits_change,
       CAST(amount - lag(amount) OVER w AS BIGINT) AS amount_change
FROM filled WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_day)"""

DEPOSIT_TREND_BY_USER_SQL = f"""WITH {DISTINCT_FLAT},
{_DEP},
e AS (SELECT max(event_timestamp) AS e FROM flat),
w AS (SELECT dep.*, event_timestamp > e.e - {7 * DAY} AND event_timestamp <= e.e AS recent,
             event_timestamp > e.e - {14 * DAY} AND event_timestamp <= e.e - {7 * DAY} AS prior
      FROM dep, e WHERE user_pseudo_id IS NOT NULL),
a AS (SELECT user_pseudo_id,
             count(*) FILTER (WHERE recent) AS recent_deposits,
             CAST(coalesce(sum(coalesce(deposit_amount_usd, 0)) FILTER (WHERE recent), 0) AS BIGINT) AS recent_amount,
             count(*) FILTER (WHERE prior) AS prior_deposits,
             CAST(coalesce(sum(coalesce(deposit_amount_usd, 0)) FILTER (WHERE prior), 0) AS BIGINT) AS prior_amount
      FROM w WHERE recent OR prior GROUP BY 1)
SELECT *, CASE WHEN prior_amount <> 0 THEN recent_amount / prior_amount END AS amount_ratio FROM a"""

DEPOSIT_DECLINE_THRESHOLDS_SQL = f"""WITH {DISTINCT_FLAT},
e AS (SELECT max(event_timestamp) AS e FROM flat),
w AS (SELECT flat.*, CASE WHEN event_timestamp > e.e - {7 * DAY} THEN 'recent'
                          WHEN event_timestamp > e.e - {14 * DAY} THEN 'prior'
                          WHEN event_timestamp > e.e - {21 * DAY} THEN 'earlier' END AS week
      FROM flat, e WHERE user_pseudo_id IS NOT NULL),
money AS (SELECT user_pseudo_id,
                 coalesce(sum(deposit_amount_usd) FILTER (WHERE week = 'recent'), 0) AS recent_amount,
                 coalesce(sum(deposit_amount_usd) FILTER (WHERE week = 'prior'), 0) AS prior_amount
          FROM w WHERE fintech_event_name = 'deposit_money' GROUP BY 1),
signals AS (
  SELECT 'logins' AS signal, user_pseudo_id, week, count(*) FILTER (WHERE event_name = 'login') AS n FROM w GROUP BY ALL
  UNION ALL SELECT 'sessions', user_pseudo_id, week, count(DISTINCT ga_session_id) FROM w GROUP BY ALL
  UNION ALL SELECT 'engagement_ms', user_pseudo_id, week, coalesce(sum(engagement_time_msec), 0) FROM w GROUP BY ALL),
pairs AS (SELECT signal, user_pseudo_id, coalesce(sum(n) FILTER (WHERE week = 'prior'), 0) AS prior,
                 coalesce(sum(n) FILTER (WHERE week = 'earlier'), 0) AS earlier FROM signals GROUP BY ALL),
changes AS (SELECT signal, CAST(prior AS DOUBLE) / earlier - 1 AS change, recent_amount < prior_amount AS declined
            FROM pairs JOIN money USING (user_pseudo_id) WHERE prior_amount > 0 AND earlier > 0),
totals AS (SELECT signal, count(*) AS users, count(*) FILTER (WHERE declined) AS declining FROM changes GROUP BY 1),
cuts AS (SELECT t.signal, t.change, count(*) AS below, count(*) FILTER (WHERE c.declined) AS declining_below
         FROM (SELECT DISTINCT signal, change FROM changes WHERE change < 0) t JOIN changes c ON c.signal = t.signal AND c.change <= t.change
         GROUP BY ALL),
best AS (SELECT cuts.*, declining_below * (users - declining) - (below - declining_below) * declining AS gap
         FROM cuts JOIN totals USING (signal) WHERE gap > 0
         QUALIFY row_number() OVER (PARTITION BY signal ORDER BY gap DESC, change) = 1)
SELECT signal, coalesce(users, 0) AS users, coalesce(declining, 0) AS declining_users, change AS drop_threshold,
       declining_below / declining - (below - declining_below) / (users - declining) AS separation,
       below AS users_below, declining_below
FROM (VALUES ('logins'), ('sessions'), ('engagement_ms')) names(signal) LEFT JOIN totals USING (signal) LEFT JOIN best USING (signal)"""

NET_DEPOSITS_BY_COUNTRY_DAY_SQL = f"""WITH {DISTINCT_FLAT},
{_DEP}
SELECT {_UTC_DAY} AS event_day, country, count(*) AS deposits,
       CAST(sum(coalesce(deposit_amount_usd, 0)) AS BIGINT) AS amount,
       count(DISTINCT user_pseudo_id) AS depositors
FROM dep GROUP BY 1, 2"""

DEPOSIT_FUNNEL_SQL = f"""WITH {DISTINCT_FLAT},
stages(stage) AS (VALUES ('view_yield_rates'), ('initiate_crypto_buy'), ('start_kyc_verification'), ('deposit_money')),
firsts AS (SELECT user_pseudo_id, fintech_event_name AS stage, min(event_timestamp) AS first_at
           FROM flat WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2),
lastdep AS (SELECT user_pseudo_id, max(event_timestamp) AS last_dep FROM flat
            WHERE user_pseudo_id IS NOT NULL AND fintech_event_name = 'deposit_money' GROUP BY 1),
c AS (SELECT f.stage, count(*) AS users, count(*) FILTER (WHERE l.last_dep >= f.first_at) AS converted_users
      FROM firsts f LEFT JOIN lastdep l USING (user_pseudo_id) GROUP BY 1)
SELECT s.stage, coalesce(c.users, 0) AS users, coalesce(c.converted_users, 0) AS converted_users,
       CASE WHEN coalesce(c.users, 0) > 0 THEN c.converted_users / c.users END AS conversion_rate
FROM stages s LEFT JOIN c USING (stage)"""

KYC_DROPOFF_USERS_SQL = f"""WITH {DISTINCT_FLAT},
k AS (SELECT user_pseudo_id, min(event_timestamp) AS first_kyc, count(*) AS kyc_events FROM flat
      WHERE user_pseudo_id IS NOT NULL AND fintech_event_name = 'start_kyc_verification' GROUP BY 1)
SELECT user_pseudo_id, make_timestamp(first_kyc) AS first_kyc_at, kyc_events FROM k
WHERE NOT EXISTS (SELECT 1 FROM flat d WHERE d.user_pseudo_id = k.user_pseudo_id
                  AND d.fintech_event_name = 'deposit_money' AND d.event_timestamp >= k.first_kyc)"""

LOGIN_FREQUENCY_SQL = f"""WITH {DISTINCT_FLAT}
SELECT user_pseudo_id, CAST(date_trunc('week', {_UTC_DAY}) AS DATE) AS week_start,
       count(*) AS logins, count(DISTINCT {_UTC_DAY}) AS login_days
FROM flat WHERE user_pseudo_id IS NOT NULL AND event_name = 'login' GROUP BY 1, 2"""

CUSTOMERS_CTE = """links AS (SELECT DISTINCT user_pseudo_id AS device, user_id AS account FROM flat WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL),
neighbours AS (SELECT DISTINCT a.device, b.device AS other FROM links a JOIN links b USING (account)),
reach AS (SELECT DISTINCT user_pseudo_id AS device, user_pseudo_id AS other FROM flat WHERE user_pseudo_id IS NOT NULL
          UNION SELECT reach.device, neighbours.other FROM reach JOIN neighbours ON neighbours.device = reach.other),
named AS (SELECT device, min(other) AS customer_id, count(*) AS customer_devices FROM reach GROUP BY 1)"""

LINK_CUSTOMERS_SQL = f"""WITH RECURSIVE {ALL_FLAT},
{CUSTOMERS_CTE},
accounts AS (SELECT customer_id, count(DISTINCT account) AS customer_accounts FROM named JOIN links USING (device) GROUP BY 1),
seen AS (SELECT user_pseudo_id AS device, max(event_timestamp) AS last_seen FROM flat WHERE user_pseudo_id IS NOT NULL GROUP BY 1),
together AS (SELECT customer_id, max(event_timestamp) AS last_seen FROM (
               SELECT customer_id, event_timestamp FROM named JOIN flat ON user_pseudo_id = device
               UNION ALL SELECT customer_id, event_timestamp FROM (SELECT DISTINCT customer_id, account FROM named JOIN links USING (device)) JOIN flat ON user_id = account)
             GROUP BY 1),
e AS (SELECT max(event_timestamp) - {2 * DAY} AS c FROM flat)
SELECT device AS user_pseudo_id, customer_id, customer_devices, coalesce(customer_accounts, 0) AS customer_accounts,
       seen.last_seen <= c AS device_silent, together.last_seen <= c AS customer_silent
FROM named JOIN seen USING (device) JOIN together USING (customer_id) LEFT JOIN accounts USING (customer_id), e"""

CUSTOMER_GROWTH_ACCOUNTING_SQL = f"""WITH RECURSIVE {DISTINCT_FLAT},
{CUSTOMERS_CTE},
owners AS (SELECT account, min(customer_id) AS customer_id FROM named JOIN links USING (device) GROUP BY 1),
last AS (SELECT max({_UTC_DAY}) AS day FROM flat),
paid AS (SELECT coalesce(named.customer_id, owners.customer_id, 'account ' || user_id) AS customer,
                (last.day - {_UTC_DAY}) // 7 AS ago, coalesce(deposit_amount_usd, 0) AS amount
         FROM flat LEFT JOIN named ON user_pseudo_id = device LEFT JOIN owners ON user_id = account AND user_pseudo_id IS NULL, last
         WHERE fintech_event_name = 'deposit_money' AND (user_pseudo_id IS NOT NULL OR user_id IS NOT NULL)),
weeks AS (SELECT unnest(range(0, (SELECT max(ago) + 1 FROM paid))) AS ago),
grid AS (SELECT customer, weeks.ago, count(amount) AS deposits, coalesce(sum(amount), 0) AS a
         FROM (SELECT DISTINCT customer FROM paid) CROSS JOIN weeks LEFT JOIN paid USING (customer, ago) GROUP BY 1, 2),
pairs AS (SELECT *, coalesce(lag(a) OVER w, 0) AS b, coalesce(max(CAST(a != 0 AS INTEGER)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS paid_before
          FROM grid WINDOW w AS (PARTITION BY customer ORDER BY ago DESC)),
sums AS (SELECT ago, count(*) FILTER (WHERE deposits > 0) AS depositors, sum(a) AS deposit_amount,
                sum(CASE WHEN b = 0 AND paid_before = 0 THEN a ELSE 0 END) AS new_amount,
                sum(CASE WHEN b = 0 AND paid_before = 1 THEN a ELSE 0 END) AS resurrected_amount,
                sum(CASE WHEN b != 0 AND a != 0 AND a > b THEN a - b ELSE 0 END) AS expansion_amount,
                sum(CASE WHEN b != 0 AND a != 0 AND a < b THEN b - a ELSE 0 END) AS contraction_amount,
                sum(CASE WHEN b != 0 AND a = 0 THEN b ELSE 0 END) AS lost_amount
         FROM pairs GROUP BY 1)
SELECT last.day - CAST(ago * 7 + 6 AS INTEGER) AS week_start, * EXCLUDE (ago, day),
       (new_amount + resurrected_amount + expansion_amount) / nullif(contraction_amount + lost_amount, 0) AS quick_ratio
FROM sums, last"""

ACCOUNT_DEVICES_SQL = f"""WITH {ALL_FLAT}
SELECT user_id, count(DISTINCT user_pseudo_id) AS devices, count(*) AS events,
       make_timestamp(min(event_timestamp)) AS first_seen_at, make_timestamp(max(event_timestamp)) AS last_seen_at
FROM flat WHERE user_id IS NOT NULL GROUP BY 1"""

DAILY_ACTIVE_USERS_SQL = f"""WITH {ALL_FLAT}
SELECT {_UTC_DAY} AS event_day, count(DISTINCT user_pseudo_id) AS active_devices,
       count(DISTINCT user_id) AS signed_in_accounts, count(*) AS events
FROM flat GROUP BY 1"""

EVENTS_PER_HOUR_SQL = f"""WITH {ALL_FLAT}
SELECT make_timestamp(event_timestamp - event_timestamp % {HOUR}) AS hour, fintech_event_name,
       count(*) AS events, count(DISTINCT user_pseudo_id) AS devices
FROM flat GROUP BY 1, 2"""

ENGAGEMENT_BY_COUNTRY_SQL = f"""WITH {ALL_FLAT}
SELECT country, count(DISTINCT user_pseudo_id) AS devices, count(*) AS events,
       CAST(sum(engagement_time_msec) AS BIGINT) AS engagement_ms, avg(engagement_time_msec) AS avg_engagement_ms
FROM flat GROUP BY 1"""

TOP_DEVICES_BY_EVENTS_SQL = f"""WITH {ALL_FLAT},
d AS (SELECT user_pseudo_id, count(*) AS events FROM flat WHERE user_pseudo_id IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS total FROM flat WHERE user_pseudo_id IS NOT NULL),
r AS (SELECT user_pseudo_id, events, events / total AS share,
             CAST(row_number() OVER (ORDER BY events DESC, user_pseudo_id) AS INTEGER) AS rank FROM d, t)
SELECT * FROM r WHERE rank <= 20"""

SESSIONS_PER_USER_HISTOGRAM_SQL = f"""WITH {ALL_FLAT},
d AS (SELECT user_pseudo_id, count(DISTINCT ga_session_id) AS sessions FROM flat
      WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT sessions, count(*) AS devices FROM d GROUP BY 1"""

COHORT_RETENTION_SQL = f"""WITH {ALL_FLAT},
days AS (SELECT DISTINCT user_pseudo_id, {_UTC_DAY} AS day FROM flat WHERE user_pseudo_id IS NOT NULL),
coh AS (SELECT user_pseudo_id, min(day) AS cohort_date FROM days GROUP BY 1),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM coh GROUP BY 1),
lastday AS (SELECT max(day) AS d FROM days),
grid AS (SELECT cohort_date, cohort_users, unnest(range(0, (lastday.d - cohort_date) + 1)) AS day_offset
         FROM sizes, lastday),
act AS (SELECT c.cohort_date, days.day - c.cohort_date AS day_offset, count(*) AS active_users
        FROM days JOIN coh c USING (user_pseudo_id) GROUP BY 1, 2)
SELECT g.cohort_date, CAST(g.day_offset AS INTEGER) AS day_offset, g.cohort_users,
       coalesce(a.active_users, 0) AS active_users, coalesce(a.active_users, 0) / g.cohort_users AS retention
FROM grid g LEFT JOIN act a ON a.cohort_date = g.cohort_date AND a.day_offset = g.day_offset"""

# ------------------------------------------------------------- feature store
_NUMERIC_STORE = [c for c in _STORE_COLS if c != "primary_country"]

FEATURE_STORE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"min(CAST({c} AS DOUBLE)) AS min_value, max(CAST({c} AS DOUBLE)) AS max_value, "
    f"avg(CAST({c} AS DOUBLE)) AS mean_value FROM feature_store"
    for c in _NUMERIC_STORE
)

VALIDATE_FEATURE_STORE_SQL = """
SELECT user_pseudo_id, 'seen_order' AS rule FROM feature_store WHERE first_seen > last_seen
UNION ALL SELECT user_pseudo_id, 'session_counts' FROM feature_store
  WHERE purchase_sessions > total_sessions OR cart_sessions > total_sessions
UNION ALL SELECT user_pseudo_id, 'tenure_floor' FROM feature_store WHERE days_since_first_visit < 1
UNION ALL SELECT user_pseudo_id, 'tenure_recency' FROM feature_store WHERE days_since_first_visit <= days_since_last_visit
UNION ALL SELECT user_pseudo_id, 'rate_nulls' FROM feature_store
  WHERE ((purchase_rate IS NULL OR cart_rate IS NULL) AND total_sessions > 0)
     OR ((purchase_rate IS NOT NULL OR cart_rate IS NOT NULL) AND total_sessions = 0)
UNION ALL SELECT user_pseudo_id, 'label_domain' FROM feature_store WHERE churned NOT IN (0, 1)
UNION ALL SELECT user_pseudo_id, 'page_count' FROM feature_store WHERE unique_pages_viewed > total_events"""

CHURN_BY_COUNTRY_SQL = """
SELECT coalesce(primary_country, 'Unknown') AS primary_country, count(*) AS users,
       count(*) FILTER (WHERE churned = 1) AS churned_users,
       count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate
FROM feature_store GROUP BY 1"""

CHURN_BY_RECENCY_SQL = """
WITH o AS (SELECT count(*) FILTER (WHERE churned = 1) / count(*) AS r FROM feature_store),
g AS (SELECT days_since_last_visit, count(*) AS users, count(*) FILTER (WHERE churned = 1) AS churned_users
      FROM feature_store GROUP BY 1)
SELECT g.*, churned_users / users AS churn_rate, (churned_users / users) / o.r AS lift FROM g, o"""

CHURN_BY_BUCKET_SQL = """
WITH edges(lo, hi) AS (VALUES (0.0, 0.25), (0.25, 0.5), (0.5, 1.0), (1.0, 2.0), (2.0, 4.0), (4.0, 'inf'::DOUBLE)),
o AS (SELECT count(*) FILTER (WHERE churned = 1) / count(*) AS r FROM feature_store),
x AS (SELECT f.churned, e.lo, e.hi FROM feature_store f
      LEFT JOIN edges e ON f.sessions_per_day >= e.lo AND f.sessions_per_day < e.hi),
g AS (SELECT lo AS bucket_low, hi AS bucket_high, count(*) AS users,
             count(*) FILTER (WHERE churned = 1) AS churned_users FROM x GROUP BY 1, 2)
SELECT 'sessions_per_day' AS feature, bucket_low, bucket_high, users, churned_users,
       churned_users / users AS churn_rate, (churned_users / users) / o.r AS lift FROM g, o"""

_DURATIONS = f"""d AS (
  SELECT user_pseudo_id, coalesce(primary_country, 'Unknown') AS primary_country, churned,
         CASE WHEN churned = 1 THEN (last_seen - first_seen) // {DAY} + 1
              ELSE greatest(days_since_first_visit, 1) END AS t
  FROM feature_store),
pp AS (SELECT user_pseudo_id, primary_country, churned, t, unnest(range(1, t + 1)) AS period FROM d)"""

PERSON_PERIODS_SQL = f"""WITH {_DURATIONS}
SELECT user_pseudo_id, CAST(period AS INTEGER) AS period,
       CAST(CASE WHEN churned = 1 AND period = t THEN 1 ELSE 0 END AS INTEGER) AS event
FROM pp"""

HAZARD_CURVE_SQL = f"""WITH {_DURATIONS},
h AS (SELECT period, count(*) AS at_risk, count(*) FILTER (WHERE churned = 1 AND period = t) AS events
      FROM pp GROUP BY 1)
SELECT CAST(period AS INTEGER) AS period, at_risk, events, events / at_risk AS hazard,
       product(1 - events / at_risk) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM h"""

HAZARD_CURVE_BY_COUNTRY_SQL = f"""WITH {_DURATIONS},
h AS (SELECT primary_country, period, count(*) AS at_risk,
             count(*) FILTER (WHERE churned = 1 AND period = t) AS events
      FROM pp GROUP BY 1, 2)
SELECT primary_country, CAST(period AS INTEGER) AS period, at_risk, events, events / at_risk AS hazard,
       product(1 - events / at_risk) OVER (PARTITION BY primary_country ORDER BY period
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM h"""

# ------------------------------------------------------------ model and scores
RISK_FACTORS_REPORT_SQL = """
SELECT processed_input AS feature_name, coalesce(category, 'Numeric') AS feature_category,
       weight AS raw_log_odds, round(exp(weight), 4) AS odds_ratio,
       round((exp(weight) - 1) * 100, 2) AS percentage_impact_on_churn, round(p_value, 4) AS p_value,
       CASE WHEN p_value IS NULL THEN 'Reference Category / Intercept Baseline 📌'
            WHEN p_value < 0.05 THEN 'Statistically Significant ✅'
            ELSE 'Not Significant ❌' END AS significance_status
FROM model_weights WHERE processed_input IS NOT NULL"""

MODEL_ROUNDTRIP_SQL = "SELECT processed_input, category, weight, standard_error, p_value FROM model_weights"

_NUMERIC_COVARIATES = {
    "timeline_tenure_days": "CAST(greatest(days_since_first_visit, 1) AS DOUBLE)",
    "total_events": "CAST(total_events AS DOUBLE)",
    "unique_pages_viewed": "CAST(unique_pages_viewed AS DOUBLE)",
    "avg_session_duration_seconds": "coalesce(avg_session_duration_seconds, 0.0)",
    "purchase_rate": "coalesce(purchase_rate, 0.0)",
    "cart_rate": "coalesce(cart_rate, 0.0)",
    "sessions_per_day": "coalesce(sessions_per_day, 0.0)",
}

_SCORES = (
    "scores AS (\n  SELECT user_pseudo_id, log_odds, 1 / (1 + exp(-log_odds)) AS churn_probability FROM (\n"
    "    SELECT f.user_pseudo_id,\n"
    "      coalesce((SELECT sum(weight) FROM model_weights WHERE processed_input IS NULL), 0)\n"
    + "".join(
        f"      + coalesce((SELECT sum(weight) FROM model_weights WHERE processed_input = '{n}' AND category IS NULL), 0) * {e}\n"
        for n, e in _NUMERIC_COVARIATES.items()
    )
    + "      + coalesce((SELECT sum(weight) FROM model_weights m WHERE m.processed_input = 'primary_country'\n"
    "                  AND m.category = coalesce(f.primary_country, 'Unknown')), 0) AS log_odds\n"
    "    FROM feature_store f))"
)

SCORE_USERS_SQL = f"WITH {_SCORES}\nSELECT * FROM scores"

TOP_AT_RISK_DEPOSITORS_SQL = f"""WITH {_SCORES},
{flat_cte(None, None, distinct=True)},
tot AS (SELECT user_pseudo_id, CAST(sum(coalesce(deposit_amount_usd, 0)) AS BIGINT) AS deposit_amount
        FROM flat WHERE fintech_event_name = 'deposit_money' AND user_pseudo_id IS NOT NULL GROUP BY 1),
j AS (SELECT s.user_pseudo_id, s.churn_probability, t.deposit_amount,
             s.churn_probability * t.deposit_amount AS at_risk_value
      FROM scores s JOIN tot t USING (user_pseudo_id) WHERE t.deposit_amount > 0),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY at_risk_value DESC, user_pseudo_id) AS INTEGER) AS rank FROM j)
SELECT * FROM r WHERE rank <= 100"""

# --------------------------------------------------------------- stream results
STREAM_USER_ACTIVITY_SQL = f"""WITH {ALL_FLAT}
SELECT user_pseudo_id, count(*) AS events, make_timestamp(min(event_timestamp)) AS first_event_at,
       make_timestamp(max(event_timestamp)) AS last_event_at,
       count(*) FILTER (WHERE fintech_event_name = 'deposit_money') AS deposits,
       CAST(coalesce(sum(coalesce(deposit_amount_usd, 0)) FILTER (WHERE fintech_event_name = 'deposit_money'), 0) AS BIGINT) AS deposit_amount
FROM flat WHERE user_pseudo_id IS NOT NULL GROUP BY 1"""

STREAM_DAILY_DEPOSITS_SQL = f"""WITH {DISTINCT_FLAT}
SELECT {_UTC_DAY} AS event_day, count(*) AS deposits,
       CAST(sum(coalesce(deposit_amount_usd, 0)) AS BIGINT) AS amount
FROM flat WHERE fintech_event_name = 'deposit_money' GROUP BY 1"""


DEPOSIT_VELOCITY_BY_COHORT_SQL = f"""WITH {DISTINCT_FLAT},
dev AS (SELECT * FROM flat WHERE user_pseudo_id IS NOT NULL),
coh AS (SELECT user_pseudo_id, min({_UTC_DAY}) AS cohort_date FROM dev GROUP BY 1),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM coh GROUP BY 1),
lastday AS (SELECT max({_UTC_DAY}) AS d FROM dev),
grid AS (SELECT cohort_date, cohort_users, unnest(range(0, (lastday.d - cohort_date) + 1)) AS day_offset
         FROM sizes, lastday),
dep AS (SELECT c.cohort_date, {_UTC_DAY} - c.cohort_date AS day_offset, dev.user_pseudo_id,
               coalesce(deposit_amount_usd, 0) AS amt
        FROM dev JOIN coh c USING (user_pseudo_id) WHERE fintech_event_name = 'deposit_money'),
per AS (SELECT cohort_date, day_offset, count(DISTINCT user_pseudo_id) AS depositors, count(*) AS deposits,
               sum(amt) AS amount FROM dep GROUP BY 1, 2),
f AS (SELECT g.cohort_date, g.day_offset, g.cohort_users, coalesce(p.depositors, 0) AS depositors,
             coalesce(p.deposits, 0) AS deposits, coalesce(p.amount, 0) AS amount
      FROM grid g LEFT JOIN per p ON p.cohort_date = g.cohort_date AND p.day_offset = g.day_offset)
SELECT cohort_date, CAST(day_offset AS INTEGER) AS day_offset, cohort_users, CAST(depositors AS BIGINT) AS depositors,
       CAST(deposits AS BIGINT) AS deposits, CAST(amount AS BIGINT) AS amount,
       CAST(sum(amount) OVER w AS BIGINT) AS cumulative_amount,
       sum(amount) OVER w / cohort_users AS cumulative_amount_per_user
FROM f WINDOW w AS (PARTITION BY cohort_date ORDER BY day_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CHURN_RISK_TIERS_SQL = f"""WITH {_SCORES},
{flat_cte(None, None, distinct=True)},
tot AS (SELECT user_pseudo_id, sum(coalesce(deposit_amount_usd, 0)) AS deposit_amount
        FROM flat WHERE fintech_event_name = 'deposit_money' AND user_pseudo_id IS NOT NULL GROUP BY 1),
r AS (SELECT s.churn_probability, fs.churned, coalesce(t.deposit_amount, 0) AS amount,
             CASE WHEN s.churn_probability < 0.25 THEN 'low' WHEN s.churn_probability < 0.5 THEN 'medium'
                  WHEN s.churn_probability < 0.75 THEN 'high' ELSE 'critical' END AS risk_tier
      FROM scores s JOIN feature_store fs USING (user_pseudo_id) LEFT JOIN tot t USING (user_pseudo_id))
SELECT risk_tier, count(*) AS devices, avg(churn_probability) AS mean_probability,
       avg(CAST(churned AS DOUBLE)) AS observed_churn_rate, count(*) FILTER (WHERE amount > 0) AS depositors,
       CAST(sum(amount) AS BIGINT) AS deposit_amount, sum(churn_probability * amount) AS expected_amount_at_risk
FROM r GROUP BY 1"""


LOGIN_DORMANCY_SIGNAL_SQL = f"""WITH {DISTINCT_FLAT},
e AS (SELECT max(event_timestamp // 86400000000) AS end_day FROM flat),
l AS (SELECT user_pseudo_id, event_timestamp // 86400000000 AS d, end_day FROM flat, e
      WHERE user_pseudo_id IS NOT NULL AND event_name = 'login' AND event_timestamp // 86400000000 < end_day),
f AS (SELECT user_pseudo_id, min(d) AS first_day, greatest(0, (any_value(end_day) - 7 - min(d)) // 7) AS prior_weeks FROM l GROUP BY 1),
p AS (SELECT l.user_pseudo_id, first_day, prior_weeks,
             count(*) FILTER (WHERE d >= end_day - 7 - 7 * prior_weeks AND d < end_day - 7) AS prior_logins,
             count(*) FILTER (WHERE d >= end_day - 7) AS latest_week_logins
      FROM l JOIN f USING (user_pseudo_id) GROUP BY 1, 2, 3)
SELECT user_pseudo_id, DATE '1970-01-01' + CAST(first_day AS INTEGER) AS first_login_day, CAST(prior_weeks AS INTEGER) AS prior_weeks,
       CASE WHEN prior_weeks > 0 THEN prior_logins / prior_weeks END AS usual_weekly_logins,
       latest_week_logins,
       CASE WHEN prior_weeks > 0 AND prior_logins > 0
            THEN 1 - latest_week_logins / (prior_logins / prior_weeks) END AS login_drop
FROM p"""


SESSION_DEPTH_TREND_SQL = f"""WITH {ALL_FLAT},
{SESSIONS_CTE},
s AS (SELECT user_pseudo_id, CAST(date_trunc('week', session_start) AS DATE) AS week, total_events
      FROM sessions WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL),
b AS (SELECT user_pseudo_id, min(week) AS first_week, max(week) AS last_week FROM s GROUP BY 1),
p AS (SELECT s.user_pseudo_id, b.first_week, b.last_week,
             avg(total_events) FILTER (WHERE week = b.first_week) AS first_week_depth,
             avg(total_events) FILTER (WHERE week = b.last_week) AS last_week_depth
      FROM s JOIN b USING (user_pseudo_id) GROUP BY 1, 2, 3)
SELECT *, CASE WHEN first_week < last_week THEN last_week_depth / first_week_depth - 1 END AS depth_change FROM p"""


def result_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL of its complete result."""
    return {
        "flatten_events": FLATTEN_EVENTS_SQL,
        "sessionize_events": SESSIONIZE_EVENTS_SQL,
        "full_feature_snapshot": FULL_FEATURE_SNAPSHOT_SQL,
        "full_feature_snapshot_6h": FULL_FEATURE_SNAPSHOT_6H_SQL,
        "user_features_incremental": USER_FEATURES_INCREMENTAL_SQL,
        "features_as_of": FEATURES_AS_OF_SQL,
        "refresh_feature_store": REFRESH_FEATURE_STORE_SQL,
        "store_change_summary": STORE_CHANGE_SUMMARY_SQL,
        "time_bounds": TIME_BOUNDS_SQL,
        "changed_users": CHANGED_USERS_SQL,
        "primary_country": PRIMARY_COUNTRY_SQL,
        "validate_raw_events": VALIDATE_RAW_EVENTS_SQL,
        "dedupe_raw_events": DEDUPE_RAW_EVENTS_SQL,
        "shard_profile": SHARD_PROFILE_SQL,
        "param_slot_profile": PARAM_SLOT_PROFILE_SQL,
        "daily_session_metrics": DAILY_SESSION_METRICS_SQL,
        "session_metrics_by_source": SESSION_METRICS_BY_SOURCE_SQL,
        "landing_page_bounce_rates": LANDING_PAGE_BOUNCE_RATES_SQL,
        "deposits_by_first_touch": DEPOSITS_BY_FIRST_TOUCH_SQL,
        "dormancy_gaps": DORMANCY_GAPS_SQL,
        "user_deposit_totals": USER_DEPOSIT_TOTALS_SQL,
        "deposit_velocity": DEPOSIT_VELOCITY_SQL,
        "deposit_trend_by_user": DEPOSIT_TREND_BY_USER_SQL,
        "deposit_decline_thresholds": DEPOSIT_DECLINE_THRESHOLDS_SQL,
        "link_customers": LINK_CUSTOMERS_SQL,
        "customer_growth_accounting": CUSTOMER_GROWTH_ACCOUNTING_SQL,
        "net_deposits_by_country_day": NET_DEPOSITS_BY_COUNTRY_DAY_SQL,
        "deposit_funnel": DEPOSIT_FUNNEL_SQL,
        "kyc_dropoff_users": KYC_DROPOFF_USERS_SQL,
        "login_frequency": LOGIN_FREQUENCY_SQL,
        "account_devices": ACCOUNT_DEVICES_SQL,
        "daily_active_users": DAILY_ACTIVE_USERS_SQL,
        "events_per_hour": EVENTS_PER_HOUR_SQL,
        "engagement_by_country": ENGAGEMENT_BY_COUNTRY_SQL,
        "top_devices_by_events": TOP_DEVICES_BY_EVENTS_SQL,
        "sessions_per_user_histogram": SESSIONS_PER_USER_HISTOGRAM_SQL,
        "cohort_retention": COHORT_RETENTION_SQL,
        "feature_store_profile": FEATURE_STORE_PROFILE_SQL,
        "validate_feature_store": VALIDATE_FEATURE_STORE_SQL,
        "churn_by_country": CHURN_BY_COUNTRY_SQL,
        "churn_by_recency": CHURN_BY_RECENCY_SQL,
        "churn_by_bucket": CHURN_BY_BUCKET_SQL,
        "person_periods": PERSON_PERIODS_SQL,
        "hazard_curve": HAZARD_CURVE_SQL,
        "hazard_curve_by_country": HAZARD_CURVE_BY_COUNTRY_SQL,
        "risk_factors_report": RISK_FACTORS_REPORT_SQL,
        "model_roundtrip": MODEL_ROUNDTRIP_SQL,
        "score_users": SCORE_USERS_SQL,
        "top_at_risk_depositors": TOP_AT_RISK_DEPOSITORS_SQL,
        "daily_deposits": STREAM_DAILY_DEPOSITS_SQL,
        "user_activity": STREAM_USER_ACTIVITY_SQL,
        "deposit_velocity_by_cohort": DEPOSIT_VELOCITY_BY_COHORT_SQL,
        "churn_risk_tiers": CHURN_RISK_TIERS_SQL,
        "login_dormancy_signal": LOGIN_DORMANCY_SIGNAL_SQL,
        "session_depth_trend": SESSION_DEPTH_TREND_SQL,
    }
