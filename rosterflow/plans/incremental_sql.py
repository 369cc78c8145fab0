"""DuckDB reference queries for the final results of the jobs in ``incremental``, computed over the full input."""

from rosterflow.plans import chats_sql, members_sql, signups_sql
from rosterflow.plans import fields_sql as sql


def truncate_to_hour(timestamp: str) -> str:
    return f"timezone('UTC', date_trunc('hour', {sql.to_utc_sql(timestamp)}))"


UPDATE_MEMBER_TABLE = f"""
WITH accepted AS (FROM ({signups_sql.CALLS}) WHERE code = 'OK')
SELECT id, was.email, was.full_name, coalesce(now.member_status, status) AS status,
       coalesce(now.goals, was.goals) AS goals, if(seq IS NULL, was.date_of_birth, now.date_of_birth) AS date_of_birth,
       was.registered_at, coalesce(now.onboarded_at, was.onboarded_at) AS onboarded_at
FROM (FROM members UNION ALL BY NAME
      SELECT member_id AS id, email, full_name, member_status AS status, registered_at FROM accepted WHERE admitted) was
LEFT JOIN (FROM accepted WHERE kind = 'onboard') now ON member_id = id"""

PUBLISH_EVENTS = f"""
SELECT seq, if(kind = 'register', 'MemberRegistered', 'MemberOnboarded') AS event_type, member_id, email, goals,
       ts AS occurred_at
FROM ({signups_sql.CALLS}) WHERE code = 'OK' AND kind <> 'fetch'"""

STREAM_COMMANDS = f"""
SELECT seq, kind, member_id, code, status AS final_status
FROM ({signups_sql.REPLAY_REQUESTS}) LEFT JOIN ({UPDATE_MEMBER_TABLE}) ON id = member_id WHERE kind <> 'fetch'"""

STREAM_AGENT_TASKS = signups_sql.select_created_members(
    signups_sql.AGENT_TASKS, "seq AS task_seq"
)

STREAM_INTAKE = f"""
SELECT * EXCLUDE (missing_info), missing_info = '' AS is_complete, {chats_sql.follow_up_question_sql("missing_info")} AS follow_up
FROM ({chats_sql.EXTRACT_INTENTS})"""

STREAM_IDLE_CHATS = f"""
SELECT conv_id, turn, ts + INTERVAL 10 MINUTES AS deadline,
       CASE WHEN answered_at IS NULL THEN 'silent' WHEN quits THEN 'quit' ELSE 'resumed' END AS outcome,
       full_name, email, goals, date_of_birth, missing_info
FROM (SELECT conv_id, turn, ts, lead(ts) OVER chat AS answered_at, lead(ended) OVER chat AS quits
      FROM ({chats_sql.MARKED_TURNS}) WHERE speaker = 'user' WINDOW chat AS (PARTITION BY conv_id ORDER BY turn))
JOIN ({chats_sql.EXTRACT_INTENTS}) USING (conv_id, turn)
WHERE missing_info <> '' AND coalesce(answered_at, (SELECT max(ts) FROM chat_turns)) > deadline"""

STREAM_MEMBER_COMMITS = members_sql.COMMIT_MEMBER_SAVES

STREAM_MEMBER_UPSERTS = (
    f"SELECT * EXCLUDE (merge_action) FROM ({members_sql.UPSERT_MEMBERS})"
)

STREAM_EVENT_PROJECTION = f"""
SELECT member_id, max(email) AS email, if(count(goals) > 0, 'ONBOARDED', 'REGISTERED') AS status, max(goals) AS goals,
       max(occurred_at) FILTER (event_type = 'MemberRegistered') AS registered_at,
       max(occurred_at) FILTER (event_type = 'MemberOnboarded') AS onboarded_at
FROM (SELECT DISTINCT ON (member_id, event_type) * FROM ({members_sql.LOGGED_EVENTS}) ORDER BY occurred_at, line_id)
GROUP BY member_id"""

STREAM_EVENT_COUNTS = f"""
SELECT {truncate_to_hour("occurred_at")} AS hour_start, event_type, count(*) AS event_count
FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM ({members_sql.LOGGED_EVENTS})) GROUP BY ALL"""

STREAM_WELCOME_MESSAGES = f"""
SELECT member_id, line_id, email, {members_sql.welcome("member_id", "replace(logged_goals, ',', ', ')")} AS welcome
FROM (SELECT member_id, min(line_id) AS line_id, arg_min(goals, line_id) AS logged_goals
      FROM ({members_sql.LOGGED_EVENTS}) WHERE event_type = 'MemberOnboarded' GROUP BY member_id)
JOIN ({members_sql.MEMBER_VIEWS}) ON id = member_id"""

STREAM_ONBOARDING_DEADLINES = f"""
WITH logged AS ({members_sql.LOGGED_EVENTS}
), started AS (
    SELECT member_id, min(occurred_at) AS registered_at, registered_at + to_hours(24) AS deadline
    FROM logged WHERE event_type = 'MemberRegistered' GROUP BY member_id
)
SELECT member_id, registered_at, deadline,
       min(occurred_at) FILTER (goals IS NOT NULL AND occurred_at BETWEEN registered_at AND deadline) AS onboarded_at,
       CASE WHEN onboarded_at IS NOT NULL THEN 'on_time'
            WHEN deadline < (SELECT max(occurred_at) FROM logged) THEN 'overdue' ELSE 'pending' END AS verdict
FROM started JOIN logged USING (member_id) GROUP BY member_id, registered_at, deadline"""

STREAM_REQUEST_BURSTS = f"""
WITH calls AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY member_id ORDER BY ts, seq) AS pause
    FROM ({sql.CLEAN_MEMBER_IDS}) JOIN (SELECT DISTINCT seq, ts, kind FROM api_requests) USING (seq) WHERE code = 'OK'
)
SELECT member_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests,
       count(*) FILTER (kind = 'onboard') AS onboard_requests
FROM (SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY member_id ORDER BY ts, seq) AS burst FROM calls)
GROUP BY member_id, burst HAVING requests >= 5"""
