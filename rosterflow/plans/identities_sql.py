"""Brute-force DuckDB reference queries for the exact jobs in ``identities``. Suitable for small tables only."""

from rosterflow.plans import fields_sql as sql
from rosterflow.plans.reports_sql import MEMBERS_WITH_VALID_EMAIL


def within_one_edit_sql(left: str, right: str) -> str:
    """Build a predicate for an edit distance of at most one.

    DuckDB's ``levenshtein`` counts bytes (up to four per code point), so it can only serve as a prefilter.
    """
    return f"""CASE WHEN abs(length({left}) - length({right})) > 1 THEN false
        WHEN levenshtein({left}, {right}) > 4 THEN false
        ELSE list_bool_or(list_transform(generate_series(0, length({left})), lambda kept:
            left({left}, kept) = left({right}, kept)
            AND ({left}[kept + 2:] IN ({right}[kept + 1:], {right}[kept + 2:])
                 OR {left}[kept + 1:] = {right}[kept + 2:]))) END"""


DUPLICATE_MEMBER_CLUSTERS = f"""
WITH RECURSIVE keyed AS (
    SELECT id, ['mailbox', replace(regexp_extract(email, '^[^+@]*'), '.', ''), mail_domain] AS link
    FROM ({MEMBERS_WITH_VALID_EMAIL})
    UNION ALL
    SELECT id, ['person', {sql.lowered(sql.trim_sql("full_name"))}, date_of_birth::VARCHAR]
    FROM members WHERE date_of_birth IS NOT NULL AND {sql.trim_to_null_sql("full_name")} IS NOT NULL
), links AS (SELECT DISTINCT one.id AS other, two.id AS further FROM keyed one JOIN keyed two USING (link)
), reached AS (SELECT id, id AS other FROM members UNION SELECT id, further FROM reached JOIN links USING (other))
SELECT reached.id, first(other ORDER BY registered_at, other) AS cluster_id, count(*) AS cluster_size
FROM reached JOIN members ON members.id = other GROUP BY reached.id"""

SIMILAR_EMAIL_PAIRS = f"""
WITH accounts AS (SELECT id, email, {sql.lowered(sql.trim_sql("full_name"))} AS name FROM ({MEMBERS_WITH_VALID_EMAIL}))
SELECT a.id AS id_a, b.id AS id_b, (a.email <> b.email)::INT AS distance, a.name = b.name AS same_name
FROM accounts a JOIN accounts b ON a.id < b.id WHERE {within_one_edit_sql("a.email", "b.email")}"""

MISTYPED_DOMAINS = f"""
WITH accounts AS ({MEMBERS_WITH_VALID_EMAIL}), sizes AS (SELECT mail_domain, count(*) AS size FROM accounts GROUP BY 1)
SELECT id, email, split_part(email, '@', 1) || '@' || meant.mail_domain AS suggested_email,
       typed.size AS domain_members, meant.size AS suggested_members
FROM accounts JOIN sizes typed USING (mail_domain) JOIN sizes meant ON meant.size >= 20 * typed.size
WHERE {within_one_edit_sql("typed.mail_domain", "meant.mail_domain")}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY meant.size DESC, meant.mail_domain) = 1"""
