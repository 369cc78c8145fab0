"""Brute-force reference implementations of the duplicate account detection jobs."""

from collections import Counter
from itertools import combinations
from os.path import commonprefix

from tests.plain import rules
from tests.plain.data import group_by
from tests.plain.reports import with_valid_email


def is_one_edit_apart(left, right):
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_len = len(commonprefix([left, right]))
    return (
        left[prefix_len + 1 :] in (right[prefix_len:], right[prefix_len + 1 :])
        or left[prefix_len:] == right[prefix_len + 1 :]
    )


def _match_keys(member):
    if email := rules.valid_email(member.email):
        local_part, domain = email.split("@")
        yield local_part.split("+")[0].replace(".", ""), domain
    if member.date_of_birth and not rules.is_blank(member.full_name):
        yield rules.trim(member.full_name).lower(), member.date_of_birth


def duplicate_member_clusters(data):
    key_index = group_by(
        ((key, member) for member in data.members for key in _match_keys(member)),
        lambda pair: pair[0],
    )
    visited = set()
    for root in sorted(
        data.members, key=lambda member: (member.registered_at, member.id)
    ):
        cluster, stack = [], [root]
        while stack:
            member = stack.pop()
            if member.id not in visited:
                visited.add(member.id)
                cluster.append(member.id)
                stack += [
                    neighbor
                    for key in _match_keys(member)
                    for _, neighbor in key_index.pop(key, ())
                ]
        yield from ((member_id, root.id, len(cluster)) for member_id in cluster)


def similar_email_pairs(data):
    for left, right in combinations(
        sorted(with_valid_email(data.members), key=lambda member: member.id), 2
    ):
        if left.email == right.email or is_one_edit_apart(left.email, right.email):
            same_name = (
                rules.trim(left.full_name).lower()
                == rules.trim(right.full_name).lower()
            )
            yield left.id, right.id, int(left.email != right.email), same_name


def mistyped_domains(data):
    accounts = with_valid_email(data.members)
    counts = Counter(member.domain for member in accounts)
    common_domains = sorted(
        (domain for domain in counts if counts[domain] >= 20),
        key=lambda domain: (-counts[domain], domain),
    )
    for member in accounts:
        count = counts[member.domain]
        if suggested_domain := next(
            (
                d
                for d in common_domains
                if counts[d] >= 20 * count and is_one_edit_apart(d, member.domain)
            ),
            None,
        ):
            yield member.id, member.email, member.email.split("@")[
                0
            ] + "@" + suggested_domain, count, counts[suggested_domain]
