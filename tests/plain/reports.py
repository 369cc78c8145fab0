"""Reference implementations of the traffic, growth and goal reports."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import combinations, product

from tests.plain import rules
from tests.plain.data import SNAPSHOT_AT, Row, group_by
from tests.plain.members import views_by_id
from tests.plain.service import replay

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def _inclusive_range(step, values):
    return (
        [min(values) + step * i for i in range((max(values) - min(values)) // step + 1)]
        if values
        else []
    )


def signup_funnel(data):
    outcomes, _ = replay(data)
    calls_by_member = group_by(outcomes, lambda call: call.member_id)
    attempts = [
        call
        for call in outcomes
        if call.kind == "register" and rules.valid_email(call.email)
    ]
    funnel_rows = []
    for requests in group_by(attempts, lambda call: call.email).values():
        registration = next((call for call in requests if call.code == "OK"), None)
        later_calls = (
            [
                call
                for call in calls_by_member[registration.member_id]
                if call.seq > registration.seq
            ]
            if registration
            else []
        )
        steps = [(call.kind, call.code) for call in later_calls]
        onboarded = ("onboard", "OK") in steps
        fetched_after_onboarding = (
            onboarded and ("fetch", "OK") in steps[steps.index(("onboard", "OK")) :]
        )
        attempted_onboarding = any(kind == "onboard" for kind, _ in steps)
        funnel_rows.append(
            (
                requests[0].ts.date(),
                (
                    1,
                    bool(registration),
                    attempted_onboarding,
                    onboarded,
                    fetched_after_onboarding,
                ),
            )
        )
    for day, cohort in group_by(funnel_rows, lambda row: row[0]).items():
        yield day, *map(sum, zip(*(steps for _, steps in cohort)))


def request_outcomes_daily(data):
    outcomes, _ = replay(data)
    code_counts = Counter((call.ts.date(), call.kind, call.code) for call in outcomes)
    kind_counts = Counter((call.ts.date(), call.kind) for call in outcomes)

    def compute_share(day, kind, code):
        return (
            code_counts[day, kind, code] / kind_counts[day, kind]
            if kind_counts[day, kind]
            else None
        )

    for (day, kind, code), count in code_counts.items():
        yield day, kind, code, count, compute_share(day, kind, code), compute_share(
            day - DAY, kind, code
        )


def rejection_spikes(data):
    by_hour = group_by(
        replay(data, "register")[0],
        lambda call: call.ts.replace(minute=0, second=0, microsecond=0),
    )
    history = []
    for hour in _inclusive_range(HOUR, list(by_hour)):
        rejections = Counter(call.code for call in by_hour[hour] if call.code != "OK")
        top_code = min(
            rejections, key=lambda code: (-rejections[code], code), default=None
        )
        rejected_count = rejections.total()
        baseline = sum(history[-24:]) / 24 if len(history) >= 24 else None
        is_spike = (
            baseline is not None
            and rejected_count >= 10
            and rejected_count > 5 * baseline
        )
        yield hour, len(by_hour[hour]), rejected_count, top_code, baseline, is_spike
        history.append(rejected_count)


def registration_retries(data):
    for email, calls in group_by(
        replay(data, "register")[0], lambda call: call.email
    ).items():
        if email is not None and len(calls) > 1:
            codes = [call.code for call in calls]
            timestamps = [call.ts for call in calls]
            success_index = [*codes, "OK"].index("OK")
            names = {call.full_name for call in calls} - {None}
            retry_summary = (
                [*calls, Row()][success_index].member_id,
                success_index,
                len(codes[success_index + 1 :]),
            )
            yield email, len(calls), min(timestamps), max(timestamps), len(
                names
            ), *retry_summary, codes[-1]


def stalled_members(data):
    outcomes, service = replay(data)
    attempts_by_member = group_by(
        (call for call in outcomes if call.kind == "onboard"),
        lambda call: call.member_id,
    )
    for member in service.members.values():
        days = (datetime(2026, 7, 1, tzinfo=UTC) - member.registered_at) // DAY
        if member.status == "REGISTERED" and days >= 7:
            attempts = attempts_by_member[member.id]
            yield member.id, member.email, days, len(attempts), *[Row(), *attempts][
                -1
            ].pick("code", "ts")


def member_growth_daily(data):
    registered = Counter(member.registered_at.date() for member in data.members)
    onboarded = Counter(
        member.onboarded_at.date() for member in data.members if member.onboarded_at
    )
    total_registered = total_onboarded = 0
    for day in _inclusive_range(DAY, [*registered, *onboarded]):
        total_registered = total_registered + registered[day]
        total_onboarded = total_onboarded + onboarded[day]
        registered_7d = sum(registered[day - DAY * lag] for lag in range(7))
        yield day, registered[day], onboarded[
            day
        ], total_registered, total_onboarded, total_registered - total_onboarded, registered_7d


def is_onboarded_by(member, deadline):
    in_window = (
        member.onboarded_at is not None
        and member.registered_at <= member.onboarded_at <= deadline
    )
    return member.status == "ONBOARDED" and in_window


def onboarding_cohorts(data):
    cohorts = group_by(
        data.members,
        lambda member: member.registered_at.date()
        - DAY * member.registered_at.weekday(),
    )
    for (week_start, cohort), days in product(cohorts.items(), (1, 7, 30)):
        eligible = [
            member
            for member in cohort
            if member.registered_at + DAY * days <= SNAPSHOT_AT
        ]
        converted = sum(
            is_onboarded_by(member, member.registered_at + DAY * days)
            for member in eligible
        )
        yield week_start, days, len(cohort), len(eligible), converted, (
            converted / len(eligible) if eligible else None
        )


def _quarter_start(member):
    return date(
        member.registered_at.year, (member.registered_at.month - 1) // 3 * 3 + 1, 1
    )


def onboarding_survival(data):
    observed = [member for member in data.members if member.registered_at < SNAPSHOT_AT]
    for quarter, cohort in group_by(observed, _quarter_start).items():
        outcomes = [(member, is_onboarded_by(member, SNAPSHOT_AT)) for member in cohort]
        durations = [
            (
                ((m.onboarded_at if onboarded else SNAPSHOT_AT) - m.registered_at)
                // DAY,
                onboarded,
            )
            for m, onboarded in outcomes
        ]
        survival_probability = 1.0
        for days, converted in sorted(
            Counter(duration for duration, onboarded in durations if onboarded).items()
        ):
            at_risk = sum(duration >= days for duration, _ in durations)
            survival_probability *= 1 - converted / at_risk
            yield quarter, days, at_risk, converted, survival_probability


def with_valid_email(members):
    cleaned = [(member, rules.valid_email(member.email)) for member in members]
    return [
        member.but(email=email, domain=email.split("@")[1])
        for member, email in cleaned
        if email
    ]


def top_email_domains(data):
    cohorts = group_by(
        with_valid_email(data.members),
        lambda member: member.registered_at.date().replace(day=1),
    )
    for month, cohort in cohorts.items():
        domains = sorted(
            group_by(cohort, lambda member: member.domain).items(),
            key=lambda d: (-len(d[1]), d[0]),
        )
        for rank, (domain, users) in enumerate(domains[:10], start=1):
            onboarded = sum(member.status == "ONBOARDED" for member in users)
            yield month, rank, domain, len(users), len(users) / len(
                cohort
            ), onboarded / len(users)


def age(view):
    birth_date = view.date_of_birth
    return birth_date and 2026 - birth_date.year - (
        (birth_date.month, birth_date.day) > (6, 1)
    )


def goal_age_cube(data):
    bands = (
        (18, "under_18"),
        (30, "18_29"),
        (45, "30_44"),
        (60, "45_59"),
        (10_000, "60_plus"),
    )
    counts = Counter()
    for view in views_by_id(data).values():
        if view.goals:
            cohort = f"{view.registered_at.year}-Q{(view.registered_at.month + 2) // 3}"
            band = (
                "unknown"
                if age(view) is None
                else next(name for limit, name in bands if age(view) < limit)
            )
            counts.update(product((cohort, "ALL"), (band, "ALL"), (*view.goals, "ALL")))
    return [
        (*key, count, count / counts[key[0], key[1], "ALL"])
        for key, count in counts.items()
    ]


def goal_association_rules(data):
    itemset_counts = Counter(
        frozenset(view.goals) for view in views_by_id(data).values() if view.goals
    )

    def count_support(*goals):
        return sum(
            count for itemset, count in itemset_counts.items() if itemset >= set(goals)
        )

    for antecedent in (
        antecedent
        for size in range(1, 5)
        for antecedent in combinations(rules.GOALS, size)
    ):
        for consequent in set(rules.GOALS) - set(antecedent):
            if count := count_support(*antecedent, consequent):
                confidence = count / count_support(*antecedent)
                lift = confidence / (count_support(consequent) / count_support())
                yield ",".join(
                    antecedent
                ), consequent, count, count / count_support(), confidence, lift
