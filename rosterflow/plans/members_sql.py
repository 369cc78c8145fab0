"""DuckDB SQL reference queries for the jobs in ``members``."""

from rosterflow.plans import fields_sql as sql

_VALUES = (
    "email",
    "full_name",
    "status",
    "goals",
    "date_of_birth",
    "registered_at",
    "onboarded_at",
)
STORED_COLUMNS = ", ".join(("id", *_VALUES))


def labels(**conditions: str) -> str:
    """Build a SQL expression that emits one row for each label whose condition is true."""
    cases = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return f"unnest(list_filter([{cases}], lambda label: label IS NOT NULL))"


def welcome(member_id: str, goals: str) -> str:
    return f"'Welcome, ' || full_name || '! Member ' || {member_id} || ' is now ONBOARDED. Goals: ' || {goals} || '.'"


SCAN_MEMBERS = f"SELECT {STORED_COLUMNS} FROM members"

DECODE_MEMBERS = f"""
WITH cleaned AS (
    SELECT * REPLACE ({sql.clean_email_sql("email")} AS email, {sql.trim_to_null_sql("full_name")} AS full_name),
           list_filter(list_transform(string_split({sql.trim_to_null_sql("goals")}, ','), lambda it: {sql.trim_sql("it")}),
                       lambda it: it <> '') AS pieces
    FROM members
), checked AS (
    SELECT * REPLACE (if(pieces IS NULL, NULL, {sql.goal_set("pieces")}) AS goals,
                      if(pieces IS NULL, NULL, date_of_birth) AS date_of_birth),
           CASE WHEN pieces IS NOT NULL AND {sql.goals_code_sql("pieces")} <> 'OK' THEN {sql.goals_code_sql("pieces")}
                WHEN pieces IS NOT NULL AND date_of_birth >= DATE '2026-06-01' THEN 'DOB_NOT_PAST'
                WHEN {sql.canonical_id_sql("id")} IS NULL THEN 'ID_INVALID'
                ELSE coalesce(nullif({sql.email_code_sql("email")}, 'OK'), nullif({sql.name_code_sql("full_name")}, 'OK'),
                              if(status IN ('REGISTERED', 'ONBOARDED'), 'OK', 'ROW_CORRUPT')) END AS code
    FROM cleaned
)
SELECT id, {", ".join(f"if(code = 'OK', {name}, NULL) AS {name}" for name in _VALUES)}, code FROM checked"""

MEMBER_VIEWS = f"""
SELECT * EXCLUDE (code) REPLACE (coalesce(goals, []) AS goals) FROM ({DECODE_MEMBERS}) WHERE code = 'OK'"""

_FLAT_VIEWS = f"SELECT * REPLACE ({sql.joined('goals')} AS goals) FROM ({MEMBER_VIEWS})"

EXPORT_MEMBERS = f"""
SELECT id, json_object(
    'id', id, 'email', email, 'fullName', full_name, 'status', status, 'goals', goals, 'dateOfBirth', date_of_birth,
    'registeredAt', strftime({sql.to_utc_sql("registered_at")}, '%Y-%m-%dT%H:%M:%S.%fZ'),
    'onboardedAt', strftime({sql.to_utc_sql("onboarded_at")}, '%Y-%m-%dT%H:%M:%S.%fZ'))::VARCHAR AS document
FROM ({MEMBER_VIEWS})"""

MEMBER_SUMMARIES = f"""
SELECT id, split_part(full_name, ' ', 1) AS first_name, lower(replace(codes, '_', ' ')) AS goal_labels,
       {welcome("id", "codes")} AS welcome
FROM (SELECT *, {sql.joined("goals", ", ")} AS codes FROM ({MEMBER_VIEWS}) WHERE status = 'ONBOARDED')"""

FETCH_MEMBERS = f"""
SELECT seq, member_id,
       CASE WHEN member_id IS NULL THEN 'ID_INVALID' WHEN view.id IS NOT NULL THEN 'OK'
            WHEN member_id IN (SELECT id FROM members) THEN 'ROW_CORRUPT' ELSE 'MEMBER_NOT_FOUND' END AS code,
       view.* EXCLUDE (id)
FROM (SELECT DISTINCT seq, {sql.canonical_id_sql("member_id")} AS member_id FROM api_requests WHERE kind = 'fetch')
LEFT JOIN ({_FLAT_VIEWS}) view ON view.id = member_id"""

LOOKUP_BY_EMAIL = f"""
SELECT asked.*, if(code = 'OK', member_id IS NOT NULL, NULL) AS is_taken, member_id, full_name, status, goals
FROM ({sql.CLEAN_EMAILS}) asked
LEFT JOIN (SELECT email, 'OK' AS code, min(id) AS member_id FROM members GROUP BY email) USING (email, code)
LEFT JOIN ({_FLAT_VIEWS}) view ON view.id = member_id"""

FETCH_MEMBERS_INDEXED = FETCH_MEMBERS

LOOKUP_BY_EMAIL_INDEXED = LOOKUP_BY_EMAIL

_SAVES = f"""
SELECT DISTINCT seq, ts, id, email, full_name, status, {sql.joined("profile.goals")} AS goals,
       profile.date_of_birth AS date_of_birth, registered_at, onboarded_at
FROM member_saves"""

_STATES = f"""
SELECT *, struct_pack({STORED_COLUMNS}) AS state, lag(state) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS was
FROM ({SCAN_MEMBERS} UNION ALL BY NAME {_SAVES})"""

ENCODE_MEMBERS = f"SELECT * EXCLUDE (ts) FROM ({_SAVES})"

UPSERT_MEMBERS = f"""
SELECT {STORED_COLUMNS}, seq AS last_seq,
       CASE WHEN seq IS NULL THEN 'kept' WHEN id IN (SELECT id FROM members) THEN 'replaced'
            ELSE 'inserted' END AS merge_action
FROM ({_STATES}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1"""

UPSERT_MEMBERS_INDEXED = f"""
SELECT {STORED_COLUMNS}, id = min(id) OVER (PARTITION BY email) AS holds_email FROM ({UPSERT_MEMBERS})"""

COMMIT_MEMBER_SAVES = f"""
WITH RECURSIVE checked AS (
    SELECT seq, {sql.canonical_id_sql("id")} AS member_id, email,
           CASE WHEN member_id IS NULL THEN 'ID_INVALID' WHEN length(email) > 320 THEN 'EMAIL_TOO_LONG'
                WHEN length(full_name) > 120 THEN 'FULL_NAME_TOO_LONG' WHEN length(status) > 20 THEN 'STATUS_TOO_LONG'
                WHEN length(goals) > 255 THEN 'GOALS_TOO_LONG' END AS fault
    FROM ({_SAVES})
), claims AS MATERIALIZED (SELECT row_number() OVER (ORDER BY seq) AS step, * FROM checked WHERE fault IS NULL
), replay(step, seq, held_by, holders) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, list(struct_pack(id, email))
    FROM members WHERE email IN (SELECT email FROM claims)
    UNION ALL
    SELECT step, seq, rival,
           if(rival IS NOT NULL, holders,
              list_append([h FOR h IN holders IF h.id <> member_id], struct_pack(id := member_id, email)))
    FROM (SELECT claims.*, holders,
                 list_min([h.id FOR h IN holders IF h.email = claims.email AND h.id <> member_id]) AS rival
          FROM replay JOIN claims ON claims.step = replay.step + 1)
), coded AS (
    SELECT seq, member_id AS id, coalesce(fault, if(held_by IS NULL, 'OK', 'EMAIL_TAKEN')) AS code, held_by
    FROM checked LEFT JOIN replay USING (seq)
)
SELECT seq, id, code,
       CASE WHEN code <> 'OK' THEN NULL WHEN id IN (SELECT id FROM members) THEN 'replaced'
            WHEN seq > min(seq) OVER (PARTITION BY id, code) THEN 'replaced' ELSE 'inserted' END AS merge_action,
       held_by
FROM coded"""

MEMBER_HISTORY = f"""
SELECT {STORED_COLUMNS}, row_number() OVER versions AS version_no, seq AS from_seq, lead(seq) OVER versions AS to_seq,
       ts AS saved_at, to_seq IS NULL AS is_current
FROM ({_STATES}) WHERE state IS DISTINCT FROM was
WINDOW versions AS (PARTITION BY id ORDER BY seq NULLS FIRST)"""

_SAVE_VIOLATIONS = labels(
    EMAIL_CHANGED="email <> was.email",
    NAME_CHANGED="full_name <> was.full_name",
    REGISTERED_AT_CHANGED="registered_at <> was.registered_at",
    STATUS_REVERTED="was.status = 'ONBOARDED' AND status <> 'ONBOARDED'",
    PROFILE_OVERWRITTEN="""was.status = 'ONBOARDED' AND status = 'ONBOARDED'
        AND (goals, date_of_birth, onboarded_at) IS DISTINCT FROM (was.goals, was.date_of_birth, was.onboarded_at)""",
    EMAIL_REUSED="reused",
)

AUDIT_MEMBER_SAVES = f"""
WITH states AS ({_STATES})
SELECT seq, id, {_SAVE_VIOLATIONS} AS violation
FROM (SELECT *, EXISTS (FROM states other WHERE other.email = own.email AND other.id <> own.id
                                            AND (other.seq IS NULL OR other.seq < own.seq)) AS reused
      FROM states own WHERE seq IS NOT NULL)"""

_ROW_FAULTS = {
    **{
        f"{name.upper()}_NULL": f"{name} IS NULL"
        for name in ("id", "email", "full_name", "status", "registered_at")
    },
    "EMAIL_TOO_LONG": "length(email) > 320",
    "FULL_NAME_TOO_LONG": "length(full_name) > 120",
    "STATUS_TOO_LONG": "length(status) > 20",
    "GOALS_TOO_LONG": "length(goals) > 255",
}

AUDIT_MEMBERS = f"""
SELECT id, email, {labels(**_ROW_FAULTS, ID_REPEATED="ids > 1", EMAIL_REPEATED="emails > 1")} AS violation
FROM (SELECT *, count(id) OVER (PARTITION BY lower(id)) AS ids, count(email) OVER (PARTITION BY email) AS emails
      FROM member_dump)"""

_LIFECYCLE_VIOLATIONS = labels(
    ONBOARDED_WITHOUT_GOALS="status = 'ONBOARDED' AND NOT has_goals",
    ONBOARDED_WITHOUT_TIME="status = 'ONBOARDED' AND onboarded_at IS NULL",
    PROFILE_TOO_EARLY="status = 'REGISTERED' AND (has_goals OR date_of_birth IS NOT NULL OR onboarded_at IS NOT NULL)",
    ONBOARDED_BEFORE_REGISTERED="onboarded_at < registered_at",
    BIRTH_NOT_PAST=f"date_of_birth >= {sql.to_utc_sql('onboarded_at')}::DATE",
    EMAIL_NOT_NORMAL="address <> email",
    EMAIL_SHARED="holders > 1",
)

AUDIT_LIFECYCLE = f"""
SELECT id, {_LIFECYCLE_VIOLATIONS} AS violation
FROM (SELECT *, {sql.trim_to_null_sql("goals")} IS NOT NULL AS has_goals, {sql.clean_email_sql("email")} AS address,
             count(address) OVER (PARTITION BY address) AS holders
      FROM members)"""

_DIFFERING = ", ".join(
    f"if(was.{name} IS DISTINCT FROM now.{name}, '{name}', NULL)" for name in _VALUES
)

DIFF_MEMBER_DUMP = f"""
SELECT DISTINCT id,
       CASE WHEN versions > 1 THEN 'AMBIGUOUS' WHEN was.id IS NULL THEN 'ADDED' WHEN now.id IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS change_kind,
       if(change_kind = 'CHANGED', concat_ws(',', {_DIFFERING}), NULL) AS changed_columns,
       change_kind = 'ADDED' OR coalesce(was.status = 'REGISTERED' AND now.status = 'ONBOARDED'
           AND NOT regexp_matches(changed_columns, 'email|full_name|registered_at'), false) AS is_expected
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions
      FROM (SELECT DISTINCT * FROM member_dump WHERE id IS NOT NULL)) was
FULL JOIN members now USING (id)
WHERE changed_columns IS DISTINCT FROM ''"""

RESTORE_MEMBER_DUMP = f"""
WITH checked AS (
    SELECT DISTINCT *, coalesce({" OR ".join(_ROW_FAULTS.values())} OR {sql.canonical_id_sql("id")} IS NULL, false) AS invalid
    FROM member_dump
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY invalid, lower(id)
        ORDER BY onboarded_at DESC NULLS LAST, id, email, full_name, status, goals NULLS FIRST,
                 date_of_birth NULLS FIRST, registered_at) > 1 AS superseded
    FROM checked
)
SELECT {STORED_COLUMNS},
       CASE WHEN invalid THEN 'INVALID' WHEN superseded THEN 'SUPERSEDED'
            WHEN row_number() OVER (PARTITION BY invalid, superseded, email ORDER BY registered_at, id) > 1
            THEN 'EMAIL_TAKEN' ELSE 'RESTORED' END AS verdict
FROM ranked"""

MEMBER_EVENTS = f"""
WITH sound AS ({_FLAT_VIEWS})
SELECT 'MemberRegistered' AS event_type, id AS member_id, email, NULL AS goals, registered_at AS occurred_at FROM sound
UNION ALL
SELECT 'MemberOnboarded', id, NULL, nullif(goals, ''), onboarded_at
FROM sound WHERE status = 'ONBOARDED' AND onboarded_at IS NOT NULL"""

_EVENT = (
    r"^(\w+)\[memberId=([0-9a-f-]{36}), (?:email=([^ \t-\r]+)|goals=\[(.+)\]), "
    r"occurredAt=(.{10})T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?)Z\]$"
)

PARSE_EVENT_LOG = f"""
WITH lines AS (
    SELECT DISTINCT line_id, unnest(regexp_extract(log_text[strpos(log_text, 'Domain event: ') + 14:], '{_EVENT}',
                                                   ['event_type', 'member_id', 'email', 'listed', 'day', 'clock']))
    FROM service_logs WHERE contains(log_text, 'Domain event: ')
), parsed AS (
    SELECT line_id, event_type, member_id, nullif(email, '') AS email, nullif(replace(listed, ' ', ''), '') AS goals,
           try_cast(day || ' ' || clock[:15] || '+00' AS TIMESTAMPTZ) AS occurred_at
    FROM lines
    WHERE {sql.canonical_id_sql("member_id")} IS NOT NULL AND {sql.parse_date_sql("day")} IS NOT NULL
      AND (event_type = 'MemberRegistered' AND email <> ''
           OR event_type = 'MemberOnboarded' AND {sql.all_allowed_sql("string_split(listed, ', ')", sql.CATALOGUE)})
)
SELECT line_id, if(occurred_at IS NULL, 'UNPARSEABLE', 'OK') AS code, parsed.* EXCLUDE (line_id)
FROM lines LEFT JOIN parsed USING (line_id)"""

LOGGED_EVENTS = f"SELECT * EXCLUDE (code) FROM ({PARSE_EVENT_LOG}) WHERE code = 'OK'"

_LOG_ISSUES = labels(
    REGISTRATION_NOT_LOGGED="registrations = 0",
    REGISTRATION_DIFFERS="registrations > 0 AND same_registration IS NOT true",
    ONBOARDING_NOT_LOGGED="status = 'ONBOARDED' AND onboardings = 0",
    ONBOARDING_NOT_STORED="status <> 'ONBOARDED' AND onboardings > 0",
    ONBOARDING_DIFFERS="status = 'ONBOARDED' AND onboardings > 0 AND same_onboarding IS NOT true",
    ONBOARDED_TWICE="onboardings > 1",
)

RECONCILE_EVENT_LOG = f"""
WITH logged AS (SELECT DISTINCT * EXCLUDE (line_id) FROM ({LOGGED_EVENTS}))
SELECT id AS member_id, {_LOG_ISSUES} AS issue
FROM (SELECT id, status, count(logged.email) AS registrations, count(logged.goals) AS onboardings,
             bool_or(logged.email = members.email AND occurred_at = registered_at) AS same_registration,
             bool_or(logged.goals = members.goals AND occurred_at = onboarded_at) AS same_onboarding
      FROM members LEFT JOIN logged ON member_id = id GROUP BY id, status)
UNION ALL
SELECT DISTINCT member_id, 'UNKNOWN_MEMBER' FROM logged ANTI JOIN members ON member_id = id"""
