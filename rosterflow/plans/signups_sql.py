"""DuckDB SQL equivalents of the signup jobs."""

from rosterflow.plans import chats_sql
from rosterflow.plans import fields_sql as sql
from rosterflow.plans.members_sql import STORED_COLUMNS

_REGISTRATION_CODE = sql.first_error_code_sql(
    "MALFORMED_JSON INTENT_INCOMPLETE EMAIL_BLANK NAME_BLANK EMAIL_INVALID NAME_TOO_LONG EMAIL_TOO_LONG",
    "code",
    sql.email_code_sql("email"),
    sql.name_code_sql("full_name"),
)
_PROFILE_CODE = sql.first_error_code_sql(
    "GOAL_UNKNOWN DOB_INVALID DOB_NOT_PAST",
    sql.goals_code_sql("goals"),
    sql.birth_date_code_sql("date_of_birth"),
)
_PROFILE = f"{sql.joined(sql.goal_set('goals'))} AS sent_goals, {sql.parse_date_sql('date_of_birth')} AS born"
_ACCEPTED_PROFILE = """if(code = 'OK', sent_goals, NULL) AS goals, if(code = 'OK', born, NULL) AS date_of_birth,
    if(code = 'OK', ts, NULL) AS onboarded_at"""
_NEW_ID = "md5('member:' || email)::UUID::VARCHAR"
_FREE_ID_BY_TAKEN_ID = """
    WITH RECURSIVE tries(taken_id, free_id) AS (
        SELECT id, id FROM members
        UNION ALL SELECT taken_id, md5('member:' || id)::UUID::VARCHAR FROM tries JOIN members ON id = free_id
    ) FROM tries WHERE free_id NOT IN (SELECT id FROM members)"""
_TASK_OUTCOME = (
    "task_state, failed_step, code, member_id, member_status, goals, date_of_birth"
)


def registrations(requests_sql: str, order: str = "seq") -> str:
    return f"""
    WITH cleaned AS (
        SELECT * REPLACE ({sql.clean_email_sql("email")} AS email, {sql.trim_to_null_sql("full_name")} AS full_name)
        FROM ({requests_sql})
    ), checked AS (SELECT * REPLACE ({_REGISTRATION_CODE} AS code) FROM cleaned
    ), ranked AS (
        SELECT *, code = 'OK' AND email NOT IN (SELECT email FROM members)
                  AND row_number() OVER (PARTITION BY email, code ORDER BY {order}) = 1 AS admitted
        FROM checked
    )
    SELECT ranked.* REPLACE (if(code = 'OK' AND NOT admitted, 'EMAIL_TAKEN', code) AS code),
           if(admitted, coalesce(free_id, {_NEW_ID}), NULL) AS member_id, if(admitted, ts, NULL) AS registered_at
    FROM ranked LEFT JOIN ({_FREE_ID_BY_TAKEN_ID}) ON taken_id = {_NEW_ID}"""


def onboardings(known_members_sql: str, order: str = "seq") -> str:
    """Build the query that validates onboarding requests against known members.

    ``known_members_sql`` must return ``id``, ``status`` and ``since``, the ``order`` value from which the member
    exists.
    """
    return f"""
    WITH sent AS (
        SELECT seq, ts, code, {sql.canonical_id_sql("member_id")} AS member_id, {_PROFILE} FROM ({sql.INGEST_ONBOARDINGS})
    ), checked AS (
        SELECT sent.* REPLACE (
            CASE WHEN code <> 'OK' THEN code WHEN member_id IS NULL THEN 'ID_INVALID'
                 WHEN id IS NULL OR (since IS NOT NULL AND {order} < since) THEN 'MEMBER_NOT_FOUND'
                 WHEN born >= {sql.to_utc_sql("ts")}::DATE THEN 'DOB_NOT_PAST'
                 WHEN status = 'ONBOARDED' THEN 'ALREADY_ONBOARDED' ELSE 'OK' END AS code)
        FROM sent LEFT JOIN ({known_members_sql}) ON id = member_id
    ), ranked AS (
        SELECT * REPLACE (if(code = 'OK' AND row_number() OVER (PARTITION BY member_id, code ORDER BY {order}) > 1,
                             'ALREADY_ONBOARDED', code) AS code)
        FROM checked
    )
    SELECT seq, ts, member_id, code, {_ACCEPTED_PROFILE} FROM ranked"""


def tasks(intents_sql: str, order: str = "seq") -> str:
    return f"""
    WITH registered AS (
        SELECT * EXCLUDE (goals, date_of_birth), {_PROFILE}, {_PROFILE_CODE} AS profile_code
        FROM ({registrations(intents_sql, order)})
    )
    SELECT *, {_ACCEPTED_PROFILE}, if(code = 'OK', 'completed', 'failed') AS task_state,
           CASE WHEN code IN ('MALFORMED_JSON', 'INTENT_INCOMPLETE') THEN 'intent' WHEN NOT admitted THEN 'register'
                WHEN code <> 'OK' THEN 'onboard' END AS failed_step,
           CASE WHEN code = 'OK' THEN 'ONBOARDED' WHEN admitted THEN 'REGISTERED' END AS member_status
    FROM (SELECT * REPLACE (if(admitted, profile_code, code) AS code) FROM registered)"""


def hand_offs(complete_turns_sql: str) -> str:
    return f"""
    SELECT conv_id, turn, ts, full_name, email, goals, date_of_birth,
           if({sql.missing_fields()} = '', 'OK', 'INTENT_INCOMPLETE') AS code
    FROM {complete_turns_sql}"""


def select_created_members(task_outcomes_sql: str, *extra_columns: str) -> str:
    return f"""
    SELECT {", ".join((STORED_COLUMNS, *extra_columns))}
    FROM (SELECT *, member_id AS id, member_status AS status FROM ({task_outcomes_sql}) WHERE admitted)"""


REGISTRATIONS = registrations(sql.INGEST_REGISTRATIONS)
AGENT_TASKS = tasks(sql.INGEST_INTENTS)

REGISTER_MEMBERS = f"SELECT seq, email, full_name, code, member_id, registered_at FROM ({REGISTRATIONS})"

COMPLETE_ONBOARDING = f"""
SELECT * EXCLUDE (ts) FROM ({onboardings("SELECT id, status, NULL::BIGINT AS since FROM members")})"""

CALLS = f"""
WITH registering AS ({REGISTRATIONS}
), known AS (
    SELECT id, status, NULL AS since FROM members
    UNION ALL SELECT member_id, 'REGISTERED', seq FROM registering WHERE admitted
), onboarding AS ({onboardings("FROM known")}
), fetching AS (
    SELECT asked.*, if(done.seq < asked.seq, 'ONBOARDED', status) AS status_then,
           CASE WHEN asked.member_id IS NULL THEN 'ID_INVALID'
                WHEN id IS NULL OR asked.seq < since THEN 'MEMBER_NOT_FOUND' ELSE 'OK' END AS code
    FROM (SELECT DISTINCT seq, ts, {sql.canonical_id_sql("member_id")} AS member_id
          FROM api_requests WHERE kind = 'fetch') asked
    LEFT JOIN known ON id = asked.member_id
    LEFT JOIN (FROM onboarding WHERE code = 'OK') done ON done.member_id = asked.member_id
)
SELECT *, if(code = 'OK', status_then, NULL) AS member_status,
       CASE WHEN code = 'OK' THEN if(kind = 'register', 201, 200) WHEN code = 'MEMBER_NOT_FOUND' THEN 404
            WHEN code IN ('EMAIL_TAKEN', 'ALREADY_ONBOARDED') THEN 409 ELSE 400 END AS http_status
FROM (SELECT *, 'register' AS kind, 'REGISTERED' AS status_then FROM registering
      UNION ALL BY NAME SELECT *, 'onboard' AS kind, 'ONBOARDED' AS status_then FROM onboarding
      UNION ALL BY NAME SELECT *, 'fetch' AS kind FROM fetching)"""

REPLAY_REQUESTS = (
    f"SELECT seq, ts, kind, member_id, code, http_status, member_status FROM ({CALLS})"
)

REJECTION_REPORT = f"""
SELECT seq, kind, code, http_status,
       CASE code
           WHEN 'EMAIL_BLANK' THEN 'Email must not be blank'
           WHEN 'EMAIL_INVALID' THEN 'Email ''' || email || ''' is not a valid email address'
           WHEN 'NAME_BLANK' THEN 'Full name must not be blank'
           WHEN 'NAME_TOO_LONG' THEN 'Full name must be at most 120 characters'
           WHEN 'EMAIL_TAKEN' THEN 'Email ' || email || ' is already registered'
           WHEN 'GOALS_EMPTY' THEN 'Onboarding requires at least one wellness goal'
           WHEN 'DOB_NOT_PAST' THEN 'Date of birth must be in the past'
           WHEN 'MEMBER_NOT_FOUND' THEN 'Member ' || if(kind = 'onboard', sent_id, member_id) || ' was not found'
           WHEN 'ALREADY_ONBOARDED' THEN 'Member ' || member_id || ' has already completed onboarding'
       END AS detail, body
FROM ({CALLS}) JOIN (SELECT DISTINCT seq, member_id AS sent_id, body FROM api_requests) USING (seq)
WHERE code <> 'OK'"""

REGISTER_AND_ONBOARD = f"SELECT seq, {_TASK_OUTCOME} FROM ({AGENT_TASKS})"

REPAIR_STRANDED_SIGNUPS = f"""
WITH outcomes AS ({AGENT_TASKS}), again AS (FROM outcomes WHERE code = 'EMAIL_TAKEN')
SELECT member_id, email, seq AS failed_seq, code AS failed_code,
       (SELECT count(*) FROM again WHERE again.email = outcomes.email) AS retries, repair.* EXCLUDE (email)
FROM outcomes
LEFT JOIN (SELECT DISTINCT ON (email) email, seq AS repair_seq, sent_goals AS goals, born AS date_of_birth
           FROM again WHERE profile_code = 'OK' ORDER BY seq) repair USING (email)
WHERE failed_step = 'onboard'"""

_MODEL_HAND_OFFS = hand_offs(f"({chats_sql.ROUTED_TURNS}) WHERE route = 'hand_off'")
_RULE_HAND_OFFS = hand_offs(f"({chats_sql.RULE_INTENTS}) WHERE missing_info = ''")
_CHAT_ORDER = "ts, conv_id, turn"

CHAT_SIGNUP = f"SELECT conv_id, turn, {_TASK_OUTCOME} FROM ({tasks(_MODEL_HAND_OFFS, _CHAT_ORDER)})"

CHAT_SIGNUP_BY_RULES = select_created_members(
    tasks(_RULE_HAND_OFFS, _CHAT_ORDER), "conv_id", "turn"
)

_ALL_SIGN_UPS = f"""
SELECT *, 'api' AS channel, [epoch_us(ts), 0, seq] AS place FROM ({sql.INGEST_REGISTRATIONS}) UNION ALL BY NAME
SELECT *, 'agent' AS channel, [epoch_us(ts), 1, seq] AS place FROM ({sql.INGEST_INTENTS}) UNION ALL BY NAME
SELECT *, 'chat' AS channel, [epoch_us(ts), 2, conv_id, turn] AS place FROM ({_MODEL_HAND_OFFS})"""

MERGE_SIGNUP_CHANNELS = f"""
WITH sign_ups AS (
    SELECT *, code = 'OK' AND channel <> 'api' AS at_once FROM ({tasks(_ALL_SIGN_UPS, "place")})
), known AS (
    SELECT id, status, NULL AS since FROM members
    UNION ALL SELECT member_id, if(at_once, 'ONBOARDED', 'REGISTERED'), place FROM sign_ups WHERE admitted
), profiles AS (
    SELECT member_id, goals, onboarded_at, channel FROM sign_ups WHERE at_once
    UNION ALL SELECT member_id, goals, onboarded_at, 'api'
    FROM ({onboardings("FROM known", "[epoch_us(ts), 0, seq]")}) WHERE code = 'OK'
)
SELECT member_id AS id, email, if(profiles.goals IS NULL, 'REGISTERED', 'ONBOARDED') AS status, profiles.goals,
       registered_at, profiles.onboarded_at, won.channel AS registered_via, profiles.channel AS onboarded_via,
       (SELECT count(*) FROM sign_ups lost WHERE lost.email = won.email AND lost.code = 'EMAIL_TAKEN') AS taken_refusals
FROM sign_ups won LEFT JOIN profiles USING (member_id) WHERE admitted"""

CONVERSATION_OUTCOMES = f"""
SELECT conv_id, count(route) AS live_turns, count(*) FILTER (route = 'follow_up') AS follow_ups,
       min(live_number) FILTER (route = 'hand_off') AS turns_to_hand_off,
       arg_max({sql.joined("missing_info", ", ")}, turn) FILTER (missing_info IS NOT NULL) AS last_missing,
       CASE WHEN bool_or(task_state = 'completed') THEN 'onboarded' WHEN count(member_id) > 0 THEN 'registered_only'
            WHEN count(task_state) > 0 THEN 'refused' WHEN bool_or(ended) THEN 'quit' ELSE 'abandoned' END AS outcome
FROM ({chats_sql.MARKED_TURNS})
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn) AS live_number
           FROM ({chats_sql.ROUTED_TURNS})) USING (conv_id, turn)
LEFT JOIN ({CHAT_SIGNUP}) USING (conv_id, turn)
GROUP BY conv_id"""
