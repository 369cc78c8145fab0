"""DuckDB reference queries for the jobs in ``chats``."""

from rosterflow.plans import fields_sql as sql

_SO_FAR = "(PARTITION BY conv_id ORDER BY turn ROWS UNBOUNDED PRECEDING)"

MARKED_TURNS = rf"""
SELECT *, bool_or(speaker = 'user' AND regexp_full_match(coalesce(text, ''), '(?i)(exit)?')) OVER {_SO_FAR} AS ended
FROM (SELECT DISTINCT conv_id, turn, ts, speaker,
             if(speaker = 'user', regexp_replace(utterance, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                utterance) AS text
      FROM chat_turns)"""

_LIVE_TURNS = f"SELECT conv_id, turn, ts, text FROM ({MARKED_TURNS}) WHERE speaker = 'user' AND NOT ended"

CONVERSATION_CONTEXTS = f"""
SELECT conv_id, turn,
       list(struct_pack(role := if(speaker = 'assistant', 'model', 'user'), text)) OVER {_SO_FAR} AS history
FROM ({MARKED_TURNS}) WHERE NOT ended QUALIFY speaker = 'user'"""

_MENTIONS = {
    "full_name": r"(?:I''m|I am|[Mm]y name is) (\p{Lu}[\pL''-]*(?: \p{Lu}[\pL''-]*)*)",
    "email": r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
    "date_of_birth": r"(?:^|[^\pL\p{Nd}_])([0-9]{4}-[0-9]{2}-[0-9]{2})(?:$|[^\pL\p{Nd}_])",
}
_LATEST_MENTIONS = ", ".join(
    f"last_value(nullif(regexp_extract(text, '{pattern}', 1), '') IGNORE NULLS) OVER {_SO_FAR} AS {name}"
    for name, pattern in _MENTIONS.items()
)
_GOALS_NAMED = ", ".join(
    f"if(bool_or(contains(wording, '{phrase}')) OVER {_SO_FAR}, upper(replace('{phrase}', ' ', '_')), NULL)"
    for phrase in (
        "sleep better",
        "move more",
        "eat well",
        "stress less",
        "build strength",
    )
)

RULE_INTENTS = f"""
WITH worded AS (
    SELECT *, replace(replace({sql.lowered("text")}, 'get stronger', 'build strength'), 'eat healthier', 'eat well')
              AS wording
    FROM ({_LIVE_TURNS})
), gathered AS (
    SELECT conv_id, turn, ts, {_LATEST_MENTIONS}, [{_GOALS_NAMED}] AS named FROM worded
)
SELECT * EXCLUDE (named), {sql.goal_set("named")} AS goals, {sql.missing_fields()} AS missing_info FROM gathered"""

EXTRACT_INTENTS = f"""
SELECT conv_id, turn, full_name, email, {sql.joined("goals")} AS goals, date_of_birth, missing_info
FROM ({RULE_INTENTS})"""

_REPLIES = f"""
WITH replies AS (
    SELECT DISTINCT conv_id, turn, ts AS replied_at, {sql.json_object("reply")} AS doc FROM model_replies
), typed AS (
    SELECT conv_id, turn, doc ->> 'full_name' AS full_name, doc ->> 'email' AS email, doc ->> '$.goals[*]' AS goals,
           doc ->> 'date_of_birth' AS date_of_birth, doc ->> '$.missing_info[*]' AS missing_info,
           json_type(doc, ['$.full_name', '$.email', '$.date_of_birth']) AS text_types,
           json_type(doc, ['$.goals', '$.missing_info']) AS list_types
    FROM replies
), usable AS (
    SELECT * EXCLUDE (text_types, list_types) FROM typed
    WHERE list_has_all(['NULL', 'VARCHAR'], text_types) AND list_has_all(['ARRAY'], list_types)
      AND {sql.all_allowed_sql("goals", sql.CATALOGUE)} AND {sql.all_allowed_sql("missing_info", "['full_name', 'email', 'goals']")}
)
SELECT conv_id, turn, replied_at, if(goals IS NULL, 'EXTRACTION_FAILED', 'OK') AS code, usable.* EXCLUDE (conv_id, turn)
FROM replies LEFT JOIN usable USING (conv_id, turn)"""

VALIDATE_MODEL_REPLIES = f"SELECT * EXCLUDE (replied_at) FROM ({_REPLIES})"

ROUTED_TURNS = f"""
SELECT *, CASE WHEN code IS NULL THEN 'no_reply' WHEN code <> 'OK' THEN 'failed'
               WHEN len(missing_info) > 0 THEN 'follow_up' ELSE 'hand_off' END AS route
FROM ({_LIVE_TURNS}) LEFT JOIN ({_REPLIES}) USING (conv_id, turn)"""


def follow_up_question_sql(missing_fields: str) -> str:
    return f"'I still need your ' || nullif({missing_fields}, '') || ' before I can register you.'"


ROUTE_INTENTS = f"""
SELECT conv_id, turn, route, {follow_up_question_sql(sql.joined("missing_info", ", "))} AS follow_up,
       if(route = 'hand_off', to_json(struct_pack(full_name, email, goals, date_of_birth))::VARCHAR, NULL) AS payload
FROM ({ROUTED_TURNS})"""

FOLLOW_UP_EFFECT = f"""
WITH turns AS (
    SELECT *, lead(route) OVER {_SO_FAR} AS next_route, lead(missing_info) OVER {_SO_FAR} AS next_missing
    FROM ({ROUTED_TURNS})
), numbered AS (
    SELECT *, least(row_number() OVER (PARTITION BY conv_id, field_name ORDER BY turn), 5)::INT AS ask_number
    FROM (SELECT *, unnest(list_distinct(missing_info)) AS field_name FROM turns)
)
SELECT field_name, ask_number, count(*) AS asks,
       count(*) FILTER (NOT list_contains(next_missing, field_name)) AS supplied,
       count(*) FILTER (list_contains(next_missing, field_name)) AS still_missing,
       count(*) FILTER (next_route IN ('no_reply', 'failed')) AS undecided,
       count(*) FILTER (next_route IS NULL) AS walked_away, supplied / asks AS supplied_rate
FROM numbered GROUP BY field_name, ask_number"""

_FIELD_VALUES = f"""conv_id, turn, ts, unnest(['full_name', 'email', 'goals', 'date_of_birth']) AS field_name,
    nullif(unnest([full_name, {sql.lowered("email")}, {sql.joined(sql.goal_set("goals"))}, date_of_birth]), '')"""

EXTRACTOR_AGREEMENT = f"""
SELECT {sql.to_utc_sql("ts")}::DATE AS utc_day, field_name,
       count(*) FILTER (rules IS NULL AND model IS NULL) AS both_absent,
       count(rules) FILTER (model IS NULL) AS rules_only, count(model) FILTER (rules IS NULL) AS model_only,
       count(*) FILTER (rules = model) AS agreed, count(*) FILTER (rules <> model) AS differed,
       (both_absent + agreed) / count(*) AS agreement
FROM (SELECT {_FIELD_VALUES} AS rules FROM ({RULE_INTENTS}))
JOIN (SELECT {_FIELD_VALUES} AS model FROM ({ROUTED_TURNS}) WHERE code = 'OK') USING (conv_id, turn, ts, field_name)
GROUP BY utc_day, field_name"""

UNGROUNDED_MODEL_VALUES = f"""
WITH turns AS (SELECT *, {sql.lowered("text")} AS typed FROM ({ROUTED_TURNS}))
SELECT * FROM (SELECT conv_id, turn, unnest(['full_name', 'email']) AS field_name,
                      unnest([full_name, email]) AS model_value, route = 'hand_off' AS handed_off FROM turns) report
WHERE model_value <> '' AND NOT EXISTS (
    FROM turns
    WHERE turns.conv_id = report.conv_id AND turns.turn <= report.turn AND contains(typed, {sql.lowered("model_value")})
)"""

MODEL_REPLY_HEALTH = f"""
SELECT * EXCLUDE (waits), waits[(len(waits) + 1) // 2] AS median_wait_us,
       waits[(95 * len(waits) + 99) // 100] AS p95_wait_us
FROM (SELECT {sql.to_utc_sql("ts")}::DATE AS utc_day, count(*) AS live_turns,
             count(*) FILTER (route = 'no_reply') AS unanswered, count(*) FILTER (route = 'failed') AS failed,
             list_sort(list(epoch_us(replied_at) - epoch_us(ts)) FILTER (route <> 'no_reply')) AS waits
      FROM ({ROUTED_TURNS}) GROUP BY utc_day)"""
