"""DuckDB reference queries for the jobs in ``fields``, run against views named after the tables.

The ``_sql`` modules are an independent implementation that the tests compare results against. No job uses them.
Lowercase functions return SQL expressions, and uppercase constants hold complete queries.
"""

CATALOGUE = "['SLEEP_BETTER', 'MOVE_MORE', 'EAT_WELL', 'STRESS_LESS', 'BUILD_STRENGTH']"
_JAVA_SPACE = r"\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}"


def trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def trim_to_null_sql(text: str) -> str:
    return rf"if(regexp_full_match({text}, '[\x00-\x20]*|[{_JAVA_SPACE}]*'), NULL, {trim_sql(text)})"


def lowered(text: str) -> str:
    """Apply full Unicode lowercasing. DuckDB's ``lower`` handles neither the dotted capital I nor the final sigma."""
    final_sigma = r"([\p{Lu}\p{Ll}][.'':]*)Σ([.'':]*(?:[^\p{Lu}\p{Ll}.'':]|$))"
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '{final_sigma}', '\1ς\2', 'g'))"


def clean_email_sql(text: str) -> str:
    return lowered(trim_to_null_sql(text))


def email_code_sql(email: str) -> str:
    return rf"""CASE WHEN {email} IS NULL THEN 'EMAIL_BLANK'
        WHEN NOT regexp_full_match({email}, '[^@ \t-\r]+@[^@ \t-\r]+\.[^@ \t-\r]+') THEN 'EMAIL_INVALID'
        WHEN length({email}) > 320 THEN 'EMAIL_TOO_LONG' ELSE 'OK' END"""


def name_units(name: str) -> str:
    return rf"length({name}) + len(regexp_extract_all({name}, '[\x{{10000}}-\x{{10FFFF}}]'))"


def name_code_sql(name: str) -> str:
    return f"""CASE WHEN {name} IS NULL THEN 'NAME_BLANK'
        WHEN {name_units(name)} > 120 THEN 'NAME_TOO_LONG' ELSE 'OK' END"""


def canonical_id_sql(member_id: str) -> str:
    uuid_pattern = "[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}"
    return f"if(regexp_full_match({member_id}, '{uuid_pattern}'), lower({member_id}), NULL)"


def goal_set(goals: str) -> str:
    return f"list_filter({CATALOGUE}, lambda goal: list_contains({goals}, goal))"


def joined(values: str, separator: str = ",") -> str:
    return f"if({values} IS NULL, NULL, coalesce(list_aggregate({values}, 'string_agg', '{separator}'), ''))"


def all_allowed_sql(values: str, allowed: str) -> str:
    return f"len(list_filter({values}, lambda word: list_contains({allowed}, word))) = len({values})"


def goals_code_sql(goals: str) -> str:
    return f"""CASE WHEN coalesce(len({goals}), 0) = 0 THEN 'GOALS_EMPTY'
        WHEN {all_allowed_sql(goals, CATALOGUE)} THEN 'OK' ELSE 'GOAL_UNKNOWN' END"""


def to_utc_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_date_sql(text: str) -> str:
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"if(regexp_full_match({text}, '{date_pattern}') AND {text} >= '0001', try_cast({text} AS DATE), NULL)"


def birth_date_code_sql(text: str) -> str:
    return f"""CASE WHEN {text} <> '' AND {parse_date_sql(text)} IS NULL THEN 'DOB_INVALID'
        WHEN {parse_date_sql(text)} >= {to_utc_sql("ts")}::DATE THEN 'DOB_NOT_PAST' ELSE 'OK' END"""


def first_error_code_sql(order: str, *code_exprs: str) -> str:
    """Build SQL for the first code in the space-separated ``order`` that any expression returns, or OK if none."""
    return f"coalesce(list_filter({order.split()}, lambda it: list_contains([{', '.join(code_exprs)}], it))[1], 'OK')"


def json_object(text: str) -> str:
    """Keep the text only if it is a strict JSON object. DuckDB would also accept NaN, Infinity and trailing commas."""
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_strict_json = rf"json_valid({text}) AND NOT regexp_matches({masked_text}, '(?i)nan|inf|,\s*[\]}}]')"
    return rf"if({is_strict_json} AND regexp_matches({text}, '^\s*\{{'), {text}, NULL)"


def quote_json_numbers_sql(document: str) -> str:
    return rf"""regexp_replace({document}, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g')"""


def parse_bodies_sql(source: str, **json_keys: str) -> str:
    """Build a query for the distinct source rows with a ``readable`` flag and a column for each given JSON key."""
    checks, fields = ["doc IS NOT NULL"], []
    for name, key in json_keys.items():
        json_type = f"coalesce(json_type(doc, '$.{key}'), 'NULL')"
        if key == "goals":
            checks += [
                f"{json_type} IN ('NULL', 'ARRAY')",
                "NOT json_type(doc, '$.goals[*]') && ['ARRAY', 'OBJECT']",
            ]
            fields += [
                f"if(readable AND {json_type} = 'ARRAY', json_extract_string(doc, '$.goals[*]'), NULL) AS goals"
            ]
        else:
            checks += [f"{json_type} NOT IN ('ARRAY', 'OBJECT')"]
            fields += [
                f"if(readable, json_extract_string(doc, '$.{key}'), NULL) AS {name}"
            ]
    return f"""
    SELECT *, {", ".join(fields)}
    FROM (SELECT *, {" AND ".join(checks)} AS readable
          FROM (SELECT DISTINCT *, {quote_json_numbers_sql(json_object("body"))} AS doc FROM {source}))"""


def missing_fields() -> str:
    return """concat_ws(', ', if(full_name <> '', NULL, 'full_name'), if(email <> '', NULL, 'email'),
        if(len(goals) > 0, NULL, 'goals'))"""


INGEST_REGISTRATIONS = f"""
SELECT seq, ts, email, full_name,
       CASE WHEN NOT readable THEN 'MALFORMED_JSON' WHEN {trim_to_null_sql("email")} IS NULL THEN 'EMAIL_BLANK'
            WHEN {trim_to_null_sql("full_name")} IS NULL THEN 'NAME_BLANK' ELSE 'OK' END AS code
FROM ({parse_bodies_sql("api_requests WHERE kind = 'register'", email="email", full_name="fullName")})"""

INGEST_ONBOARDINGS = f"""
SELECT seq, ts, member_id, goals, date_of_birth,
       if(readable, {first_error_code_sql("GOAL_UNKNOWN DOB_INVALID GOALS_EMPTY", goals_code_sql("goals"), birth_date_code_sql("date_of_birth"))},
          'MALFORMED_JSON') AS code
FROM ({parse_bodies_sql("api_requests WHERE kind = 'onboard'", goals="goals", date_of_birth="dateOfBirth")})"""

INGEST_INTENTS = f"""
SELECT seq, ts, full_name, email, goals, date_of_birth, if(readable, {missing_fields()}, NULL) AS missing_fields,
       CASE WHEN NOT readable THEN 'MALFORMED_JSON' WHEN missing_fields = '' THEN 'OK'
            ELSE 'INTENT_INCOMPLETE' END AS code
FROM ({parse_bodies_sql("agent_tasks", full_name="full_name", email="email", goals="goals", date_of_birth="date_of_birth")})"""

CLEAN_EMAILS = f"""
SELECT *, {email_code_sql("email")} AS code FROM (SELECT check_id, {clean_email_sql("email")} AS email FROM email_checks)"""

CLEAN_NAMES = f"""
SELECT *, {name_units("full_name")} AS name_units, {name_code_sql("full_name")} AS code
FROM (SELECT seq, {trim_to_null_sql("full_name")} AS full_name FROM ({INGEST_REGISTRATIONS}) WHERE code <> 'MALFORMED_JSON')"""

CLEAN_MEMBER_IDS = f"""
SELECT *, if(member_id IS NULL, 'ID_INVALID', 'OK') AS code
FROM (SELECT DISTINCT seq, {canonical_id_sql("member_id")} AS member_id FROM api_requests WHERE kind IN ('onboard', 'fetch'))
"""

_READABLE_ONBOARDINGS = f"SELECT * EXCLUDE (code) FROM ({INGEST_ONBOARDINGS}) WHERE code <> 'MALFORMED_JSON'"

CLEAN_GOALS = f"""
SELECT seq, if(code = 'OK', {goal_set("sent")}, NULL) AS goals, code
FROM (SELECT seq, goals AS sent, {goals_code_sql("goals")} AS code FROM ({_READABLE_ONBOARDINGS}))"""

CHECK_BIRTH_DATES = f"""
SELECT seq, {parse_date_sql("sent")} AS date_of_birth, {birth_date_code_sql("sent")} AS code
FROM (SELECT seq, ts, date_of_birth AS sent FROM ({_READABLE_ONBOARDINGS}))"""
