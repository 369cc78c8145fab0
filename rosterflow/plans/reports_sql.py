"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``reports``."""

from rosterflow.plans import fields_sql as sql
from rosterflow.plans.incremental_sql import UPDATE_MEMBER_TABLE
from rosterflow.plans.members_sql import MEMBER_VIEWS
from rosterflow.plans.signups_sql import CALLS, REGISTRATIONS

_DAY = 86_400_000_000

SIGNUP_FUNNEL = f"""
WITH calls AS ({CALLS}
), applicants AS (
    SELECT {sql.to_utc_sql("arg_min(ts, seq)")}::DATE AS utc_day, max(member_id) AS id, min(seq) FILTER (admitted) AS admission
    FROM calls WHERE {sql.email_code_sql("email")} = 'OK' GROUP BY email
), journeys AS (
    SELECT *, (SELECT min(seq) FROM calls WHERE member_id = id AND kind = 'onboard' AND code = 'OK') AS onboarding
    FROM applicants
)
SELECT utc_day, count(*) AS applicants, count(id) AS admitted,
       count(*) FILTER (EXISTS (FROM calls WHERE member_id = id AND kind = 'onboard' AND seq > admission))
           AS tried_onboarding,
       count(onboarding) AS onboarded,
       count(*) FILTER (EXISTS (FROM calls WHERE member_id = id AND kind = 'fetch' AND seq > onboarding)) AS came_back
FROM journeys GROUP BY utc_day"""

REQUEST_OUTCOMES_DAILY = f"""
WITH days AS (
    SELECT *, requests / sum(requests) OVER (PARTITION BY utc_day, kind) AS share
    FROM (SELECT {sql.to_utc_sql("ts")}::DATE AS utc_day, kind, code, count(*) AS requests FROM ({CALLS}) GROUP BY ALL)
)
SELECT *, (SELECT max(if(was.code = now.code, was.share, 0))
           FROM days was WHERE was.kind = now.kind AND was.utc_day = now.utc_day - 1) AS previous_share
FROM days now"""

REJECTION_SPIKES = f"""
WITH counts AS (
    SELECT date_trunc('hour', {sql.to_utc_sql("ts")}) AS start, code, count(*) AS calls FROM ({REGISTRATIONS}) GROUP BY ALL
), hours AS (
    SELECT timezone('UTC', start) AS hour_start, coalesce(sum(calls), 0)::BIGINT AS requests,
           coalesce(sum(calls) FILTER (code <> 'OK'), 0)::BIGINT AS refused,
           first(code ORDER BY calls DESC, code) FILTER (code <> 'OK') AS top_code
    FROM (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 HOUR)) AS start FROM counts)
    LEFT JOIN counts USING (start) GROUP BY start
)
SELECT *, if(count(*) OVER earlier = 24, sum(refused) OVER earlier / 24, NULL) AS baseline,
       coalesce(refused >= 10 AND refused > 5 * baseline, false) AS is_spike
FROM hours WINDOW earlier AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)"""

REGISTRATION_RETRIES = f"""
SELECT email, count(*) AS attempts, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT full_name) AS distinct_names, max(member_id) AS member_id,
       count(*) FILTER (NOT is_member) AS refused_before, count(*) FILTER (is_member AND NOT admitted) AS refused_after,
       arg_max(code, seq) AS last_code
FROM (SELECT *, bool_or(admitted) OVER (PARTITION BY email ORDER BY seq) AS is_member FROM ({REGISTRATIONS}))
WHERE email IS NOT NULL GROUP BY email HAVING attempts > 1"""

STALLED_MEMBERS = f"""
SELECT id, email, (epoch_us(TIMESTAMP '2026-07-01') - epoch_us(registered_at)) // {_DAY} AS days_waiting,
       coalesce(attempts, 0) AS failed_attempts, last_code, last_attempt_at
FROM ({UPDATE_MEMBER_TABLE})
LEFT JOIN (SELECT member_id, count(*) AS attempts, arg_max(code, seq) AS last_code, arg_max(ts, seq) AS last_attempt_at
           FROM ({CALLS}) WHERE kind = 'onboard' GROUP BY member_id) ON member_id = id
WHERE status = 'REGISTERED' AND days_waiting >= 7"""

MEMBER_GROWTH_DAILY = f"""
WITH steps AS (
    SELECT {sql.to_utc_sql("registered_at")}::DATE AS utc_day, true AS registers FROM members
    UNION ALL SELECT {sql.to_utc_sql("onboarded_at")}::DATE, false FROM members
), days AS (
    SELECT utc_day, count(*) FILTER (registers) AS registered, count(*) FILTER (NOT registers) AS onboarded
    FROM (SELECT unnest(generate_series(min(utc_day), max(utc_day), INTERVAL 1 DAY))::DATE AS utc_day FROM steps)
    LEFT JOIN steps USING (utc_day) GROUP BY utc_day
)
SELECT *, (sum(registered) OVER (ORDER BY utc_day))::BIGINT AS total_registered,
       (sum(onboarded) OVER (ORDER BY utc_day))::BIGINT AS total_onboarded,
       total_registered - total_onboarded AS waiting,
       (sum(registered) OVER (ORDER BY utc_day ROWS 6 PRECEDING))::BIGINT AS registered_7d
FROM days"""

_WAITS = f"""
SELECT {sql.to_utc_sql("registered_at")} AS registered, epoch_us(TIMESTAMP '2026-06-01') - epoch_us(registered_at) AS observed,
       if(status = 'ONBOARDED', epoch_us(onboarded_at) - epoch_us(registered_at), NULL) AS delay
FROM members"""

ONBOARDING_COHORTS = f"""
SELECT date_trunc('week', registered)::DATE AS cohort_week, horizon_days, count(*) AS member_count,
       count(*) FILTER (observed >= horizon_days * {_DAY}) AS eligible,
       count(*) FILTER (observed >= horizon_days * {_DAY} AND delay BETWEEN 0 AND horizon_days * {_DAY}) AS converted,
       converted / nullif(eligible, 0) AS conversion_rate
FROM (SELECT *, unnest([1, 7, 30]) AS horizon_days FROM ({_WAITS})) GROUP BY cohort_week, horizon_days"""

ONBOARDING_SURVIVAL = f"""
WITH waits AS (
    SELECT date_trunc('quarter', registered)::DATE AS quarter_start, delay BETWEEN 0 AND observed AS converts,
           if(converts, delay, observed) // {_DAY} AS wait_days,
           count(*) OVER (PARTITION BY quarter_start ORDER BY wait_days DESC) AS at_risk
    FROM ({_WAITS}) WHERE observed > 0
)
SELECT *, product(1 - converted / at_risk) OVER (PARTITION BY quarter_start ORDER BY wait_days) AS still_waiting
FROM (SELECT quarter_start, wait_days, at_risk, count(*) AS converted FROM waits WHERE converts GROUP BY ALL)"""

MEMBERS_WITH_VALID_EMAIL = f"""
SELECT *, split_part(email, '@', 2) AS mail_domain
FROM (SELECT * REPLACE ({sql.clean_email_sql("email")} AS email) FROM members) WHERE {sql.email_code_sql("email")} = 'OK'"""

TOP_EMAIL_DOMAINS = f"""
SELECT month_start, (rank() OVER (PARTITION BY month_start ORDER BY member_count DESC, mail_domain))::INT AS place,
       mail_domain, member_count, member_count / sum(member_count) OVER (PARTITION BY month_start) AS share,
       onboarded / member_count AS onboarded_rate
FROM (SELECT date_trunc('month', {sql.to_utc_sql("registered_at")})::DATE AS month_start, mail_domain,
             count(*) AS member_count, count(*) FILTER (status = 'ONBOARDED') AS onboarded
      FROM ({MEMBERS_WITH_VALID_EMAIL}) GROUP BY ALL)
QUALIFY place <= 10"""

GOAL_AGE_CUBE = f"""
WITH choices AS (
    SELECT id, {sql.to_utc_sql("registered_at")} AS registered, year(registered) || '-Q' || quarter(registered) AS joined_in,
           date_sub('year', date_of_birth, DATE '2026-06-01') AS age, unnest(goals) AS chosen,
           CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under_18' WHEN age < 30 THEN '18_29'
                WHEN age < 45 THEN '30_44' WHEN age < 60 THEN '45_59' ELSE '60_plus' END AS band
    FROM ({MEMBER_VIEWS})
)
SELECT *, member_count / max(member_count) FILTER (goal = 'ALL') OVER (PARTITION BY cohort, age_band) AS share
FROM (SELECT coalesce(joined_in, 'ALL') AS cohort, coalesce(band, 'ALL') AS age_band, coalesce(chosen, 'ALL') AS goal,
             count(DISTINCT id) AS member_count
      FROM choices GROUP BY CUBE (joined_in, band, chosen) HAVING member_count > 0)"""

GOAL_ASSOCIATION_RULES = f"""
WITH RECURSIVE subsets AS (
    SELECT goals, []::VARCHAR[] AS given, 0 AS reached FROM ({MEMBER_VIEWS}) WHERE len(goals) > 0
    UNION ALL
    SELECT goals, list_append(given, goals[place]), place
    FROM (SELECT *, unnest(generate_series(reached + 1, len(goals))) AS place FROM subsets)
), holders AS (SELECT given, count(*) AS holding FROM subsets GROUP BY given
), rules AS (
    SELECT given, consequent, count(*) AS member_count FROM (SELECT given, unnest(goals) AS consequent FROM subsets)
    WHERE len(given) > 0 AND NOT list_contains(given, consequent) GROUP BY ALL
)
SELECT array_to_string(rules.given, ',') AS antecedent, consequent, member_count,
       member_count / (SELECT max(holding) FROM holders) AS support, member_count / of_given.holding AS confidence,
       confidence / (of_goal.holding / (SELECT max(holding) FROM holders)) AS lift
FROM rules JOIN holders of_given USING (given) JOIN holders of_goal ON of_goal.given = [consequent]"""
