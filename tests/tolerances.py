"""Invariant and tolerance checks for jobs with approximate, model-based or arrival-order-dependent results.

Each check is named after a job and takes the job's ``InputTables`` and output rows.
"""

import json
import math
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import pairwise, product

import numpy as np

from tests.helpers import assert_same_rows
from tests.plain import chats, members, reports, rules, signups
from tests.plain.data import SNAPSHOT_AT, group_by
from tests.plain.service import Service

TEST_MEMBERS_FROM = datetime(2026, 2, 1, tzinfo=UTC)


def area_under_curve(labels_and_scores):
    """Compute ROC AUC: the probability that a positive example outscores a negative one, counting ties as half."""
    by_label = group_by(labels_and_scores, lambda pair: pair[0])
    pos, neg = (
        np.sort([score for _, score in by_label[label]]) for label in (True, False)
    )
    return (
        (np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")).mean()
        / 2
        / len(neg)
    )


def approx_distinct_applicants(data, rows):
    applications = [
        ("api", call, rules.read_registration(call.body))
        for call in data.calls("register")
    ]
    applications += [
        ("agent", task, rules.read_intent(task.body)) for task in data.tasks
    ]
    applications += [
        ("chat", reply, chats.validate(reply.reply)) for reply in data.replies
    ]
    seen = set()
    for channel, source, payload in applications:
        if email := payload and rules.valid_email(payload.email):
            seen.update(
                product((str(source.ts.date()), "ALL"), (channel, "ALL"), [email])
            )
    exact_counts = Counter(entry[:2] for entry in seen)
    assert_same_rows([row[:2] for row in rows], exact_counts)
    for day, channel, estimate in rows:
        assert abs(estimate - exact_counts[day, channel]) <= max(
            2, 0.05 * exact_counts[day, channel]
        )


def approx_onboarding_delays(data, rows):
    onboarded = [
        member
        for member in data.members
        if reports.is_onboarded_by(member, datetime.max.replace(tzinfo=UTC))
    ]
    cohorts = group_by(onboarded, lambda m: f"{m.registered_at:%Y-%m}") | group_by(
        onboarded, lambda _: "ALL"
    )
    assert_same_rows([row[:2] for row in rows], product(cohorts, (50, 90, 99)))
    for cohort, percentile, count, estimate in rows:
        delays = sorted(
            (member.onboarded_at - member.registered_at).total_seconds()
            for member in cohorts[cohort]
        )
        min_rank = max(1, (percentile - 1) * count // 100)
        max_rank = math.ceil((percentile + 1) * count / 100)
        assert count == len(delays)
        assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def approx_hot_keys(data, rows):
    registrations = filter(
        None, (rules.read_registration(call.body) for call in data.calls("register"))
    )
    ids = (rules.check_id(call.member_id)[0] for call in data.calls("onboard", "fetch"))
    for key_type, keys in {
        "member_id": ids,
        "email": (rules.valid_email(reg.email) for reg in registrations),
    }.items():
        exact_counts = Counter(filter(None, keys))
        total, reported = exact_counts.total(), {
            row[1]: row[2:] for row in rows if row[0] == key_type
        }
        assert {
            key for key, count in exact_counts.items() if count * 200 >= total
        } <= set(reported)
        for key, (estimate, reported_total) in reported.items():
            assert (
                exact_counts[key] * 400
                >= total
                >= abs(estimate - exact_counts[key]) * 400
            )
            assert reported_total == total


def approx_email_taken(data, rows):
    valid_checks = [
        (check.check_id, email)
        for check in data.checks
        if (email := rules.valid_email(check.email))
    ]
    assert_same_rows([row[:2] for row in rows], valid_checks)
    member_emails = {member.email for member in data.members}
    results = {row[1:] for row in rows}
    assert len(results) == len(dict(results))
    assert all(
        maybe_taken is True for email, maybe_taken in results if email in member_emails
    )
    false_positive_flags = [
        maybe_taken for email, maybe_taken in results if email not in member_emails
    ]
    assert sum(false_positive_flags) <= max(5, 0.02 * len(false_positive_flags))


def stream_chat_signup(data, rows):
    turns = {
        (turn.conv_id, turn.turn): turn
        for turn in chats.route_turns(data)
        if turn.route == "hand_off"
    }
    created = [
        (task.member_id, task.email)
        for task in chats.sign_up(data, turns.values())[0]
        if task.member_id
    ]
    assert_same_rows([row[:2] for row in rows], created)
    for member_id, _, conv_id, turn, status, goals in rows:
        isolated_result = Service([]).run_task(
            turns[conv_id, turn], turns[conv_id, turn].ts
        )
        assert (member_id, status, goals) == isolated_result.pick(
            "member_id", "member_status", "goals"
        )


def _last_labelled_test_turns(rows):
    return {
        row[0]: row[3:]
        for row in sorted(rows, key=lambda row: row[:2])
        if row[2] and row[3] is not None
    }.values()


def _compute_goal_f1(rows):
    pairs = [
        [set(text.split(",")) - {""} for text in pair]
        for pair in _last_labelled_test_turns(rows)
    ]
    true_positives = sum(len(label & prediction) for label, prediction in pairs)
    return (
        2
        * true_positives
        / sum(len(label) + len(prediction) for label, prediction in pairs)
    )


def learn_goal_extraction(data, rows):
    def format_goals(turn):
        return (
            None
            if turn.goals is None
            else ",".join(rules.in_catalogue_order(turn.goals))
        )

    labelled = [
        (t.conv_id, t.turn, t.conv_id % 5 == 0, format_goals(t))
        for t in chats.route_turns(data)
    ]
    assert_same_rows([row[:4] for row in rows], labelled)
    assert all(row[4] == ",".join(rules.in_catalogue_order(row[4])) for row in rows)
    if len(_last_labelled_test_turns(rows)) >= 100:
        baseline = [
            (*row, format_goals(intent))
            for row, intent in zip(labelled, chats.rule_intents(data))
        ]
        assert _compute_goal_f1(rows) > max(0.85, _compute_goal_f1(baseline))
        return _compute_goal_f1(rows)


def learn_name_extraction(data, rows):
    turns = list(chats.route_turns(data))
    labelled = [
        (
            t.conv_id,
            t.turn,
            t.conv_id % 5 == 0,
            (t.full_name or "") if t.code == "OK" else None,
        )
        for t in turns
    ]
    assert_same_rows([row[:4] for row in rows], labelled)
    turns_by_conv = group_by(turns, lambda turn: turn.conv_id)
    for conv_id, turn, _, _, name in rows:
        assert any(name in t.text for t in turns_by_conv[conv_id] if t.turn <= turn)
    matches = [
        label == prediction for label, prediction in _last_labelled_test_turns(rows)
    ]
    if len(matches) >= 100:
        assert np.mean(matches) >= 0.75
        return np.mean(matches)


def compute_birth_date_matches(data, rows):
    """Return match flags for each test chat's last labelled turn: overall, and for chats with only a non-ISO date."""
    turns_by_conv = group_by(chats.route_turns(data), lambda turn: turn.conv_id)
    scored = {
        row[0]: row
        for row in sorted(row for row in rows if row[2] and row[3] is not None)
    }.values()
    non_iso = [
        row
        for row in scored
        if not any(row[3] in t.text for t in turns_by_conv[row[0]] if t.turn <= row[1])
    ]
    return [
        [label == prediction for *_, label, prediction in subset]
        for subset in (scored, non_iso)
    ]


def learn_birth_date_extraction(data, rows):
    labels = {
        (t.conv_id, t.turn): (t.date_of_birth or "") if t.code == "OK" else None
        for t in chats.route_turns(data)
    }
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, key[0] % 5 == 0, label) for key, label in labels.items()],
    )
    assert all(re.fullmatch(r"(\d{4}-\d\d-\d\d)?", row[4]) for row in rows)
    matches, non_iso_matches = compute_birth_date_matches(data, rows)
    assert len(matches) < 100 or np.mean(matches) >= (
        0.95 if len(matches) < 1000 else 0.98
    )
    assert len(non_iso_matches) < 30 or np.mean(non_iso_matches) >= 0.9


def compute_intent_field_matches(data, intents):
    """Return per-field match flags comparing each test chat's last valid reply with that turn's flattened intent."""
    predictions = {intent[:2]: intent[2:6] for intent in intents}
    latest = {
        turn.conv_id: turn
        for turn in chats.route_turns(data)
        if turn.code == "OK" and turn.conv_id % 5 == 0
    }
    replies = [
        turn.but(goals=",".join(rules.in_catalogue_order(turn.goals)))
        for turn in latest.values()
    ]
    return [
        [a == b for a, b in zip(predictions[r.conv_id, r.turn], r.pick(*chats.FIELDS))]
        for r in replies
    ]


def learn_intent_extraction(data, rows):
    baseline = list(chats.extract_intents(data))
    assert_same_rows(
        [(*row[:3], row[4]) for row in rows],
        [(*row[:2], row[0] % 5 == 0, row[3]) for row in baseline],
    )
    for row in rows:
        extracted_fields = dict(zip(chats.FIELDS, row[3:7]))
        assert row[7] == ", ".join(
            name for name in rules.REQUIRED if not extracted_fields[name]
        )
    matches = compute_intent_field_matches(data, [row[:2] + row[3:] for row in rows])
    if len(matches) >= 100:
        assert np.all(matches, axis=1).mean() > max(
            0.7, np.all(compute_intent_field_matches(data, baseline), axis=1).mean()
        )


def chat_signup_with_fallback(data, rows):
    """Check that the fallback models never override a valid reply and that outcomes match sequential sign-up."""
    fallback_intents = {
        row[:2]: json.loads(row[3]) for row in rows if row[2] == "small_models"
    }
    turns = {(turn.conv_id, turn.turn): turn for turn in chats.route_turns(data)}
    assert all(turns[key].code != "OK" for key in fallback_intents)
    turns |= {
        key: turns[key].but(**intent, missing_info=[])
        for key, intent in fallback_intents.items()
    }
    expected = [
        task.pick("conv_id", "turn", *signups.TASK_OUTCOME)
        for task in chats.sign_up(data, turns.values())[0]
    ]
    assert_same_rows([row[:2] + row[4:] for row in rows], expected)


def _assert_min_auc(rows, min_auc_by_size):
    assert all(0 <= row[3] <= 1 for row in rows)
    held_out = [row[2:] for row in rows if row[1] and row[2] is not None]
    if thresholds := [
        min_auc for size, min_auc in min_auc_by_size.items() if len(held_out) >= size
    ]:
        assert area_under_curve(held_out) >= max(thresholds)
        return area_under_curve(held_out)


def predict_onboarding(data, rows):
    def compute_label(member):
        deadline = member.registered_at + timedelta(weeks=1)
        return (
            reports.is_onboarded_by(member, deadline)
            if deadline <= SNAPSHOT_AT
            else None
        )

    labelled = [
        (m.id, m.registered_at >= TEST_MEMBERS_FROM, compute_label(m))
        for m in data.members
    ]
    assert_same_rows([row[:3] for row in rows], labelled)
    return _assert_min_auc(rows, {500: 0.6, 5000: 0.66})


def predict_chat_completion(data, rows):
    routes_by_conv = {
        conv_id: [t.route for t in turns]
        for conv_id, turns in chats.routed_turns_by_conversation(data).items()
    }
    labelled = [
        (conv, conv % 5 == 0, "hand_off" in routes)
        for conv, routes in routes_by_conv.items()
        if routes[0] == "follow_up"
    ]
    assert_same_rows([row[:3] for row in rows], labelled)
    return _assert_min_auc(rows, {100: 0.6, 1000: 0.72})


def segment_members(data, rows):
    views = [view for view in members.views_by_id(data).values() if view.goals]
    assert_same_rows(
        [row[:3] for row in rows],
        [(view.id, ",".join(view.goals), reports.age(view)) for view in views],
    )
    scaled_ages = [min(40 if row[2] is None else row[2], 100) / 50 for row in rows]
    features = [
        (*(goal in row[1] for goal in rules.GOALS), age)
        for row, age in zip(rows, scaled_ages)
    ]
    segments = [row[3] for row in rows]
    assert len(set(zip(features, segments))) == len(set(features))
    assert set(segments) <= {0, 1, 2, 3} and len(set(segments)) == min(
        4, len(set(features))
    )
    if len(rows) >= 100:
        features, segments = np.array(features), np.array(segments)
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(4)]
        )
        sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(rows)), segments]
        unexplained_variance_ratio = (
            assigned_sq_distances.sum()
            / ((features - features.mean(axis=0)) ** 2).sum()
        )
        assert unexplained_variance_ratio <= 0.65
        assert np.mean(assigned_sq_distances == sq_distances.min(axis=1)) >= 0.95
        return unexplained_variance_ratio


def suggest_goals(data, rows):
    views = [view for view in members.views_by_id(data).values() if view.goals]
    pairs = product(views, rules.GOALS)
    labelled = [
        (view.id, goal, view.registered_at >= TEST_MEMBERS_FROM, goal in view.goals)
        for view, goal in pairs
    ]
    assert_same_rows([row[:4] for row in rows], labelled)
    assert all(0 <= row[4] <= 1 for row in rows)
    for scored in group_by(rows, lambda row: row[0]).values():
        candidates = sorted(
            (row for row in scored if not row[3]),
            key=lambda row: (-row[4], rules.GOALS.index(row[1])),
        )
        assert [row for row in scored if row[5]] == candidates[:1]
    held_out = group_by((row for row in rows if row[2]), lambda row: row[1])
    if len(held_out[rules.GOALS[0]]) >= 300:
        macro_auc = np.mean(
            [
                area_under_curve([row[3:5] for row in scored])
                for scored in held_out.values()
            ]
        )
        assert macro_auc >= 0.68
        return macro_auc


def export_event_log(data, rows):
    assert_same_rows([row[1:] for row in rows], members.log_lines(data))
    assert all(
        prev[0] < curr[0] and prev[1] <= curr[1]
        for prev, curr in pairwise(sorted(rows))
    )


def export_model_requests(data, rows):
    routes = {
        (turn.conv_id, turn.turn): turn.route
        for turn in chats.route_turns(data)
        if turn.code != "OK"
    }
    expected = []
    for conv_id, turn, history in chats.conversation_contexts(data):
        if route := routes.get((conv_id, turn)):
            entries = (
                rules.to_json_text(["role", "parts"], [role, [{"text": text}]])
                for role, text in history
            )
            expected.append((conv_id, turn, route, f"[{','.join(entries)}]"))
    assert_same_rows([row[:4] for row in rows], expected)
    for instruction, schema in {row[4:] for row in rows}:
        assert all(
            word in instruction
            for word in (*rules.GOALS, *chats.FIELDS, "missing_info")
        )
        assert json.loads(schema)["properties"]["goals"]["items"]["enum"] == list(
            rules.GOALS
        )
