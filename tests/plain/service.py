"""An in-memory member service that processes commands sequentially."""

from tests.plain import rules
from tests.plain.data import Row


class Service:
    def __init__(self, members, load=lambda member: Row(code="OK")):
        self.faults = {member.id: load(member).code for member in members}
        self.members = {member.id: member.but() for member in members}
        corrupt_first = sorted(
            members, key=lambda member: (load(member).code == "OK", member.id)
        )
        self.emails = {member.email: member.id for member in reversed(corrupt_first)}

    def call(self, request):
        if request.kind == "register":
            outcome = self.register(rules.read_registration(request.body), request.ts)
        elif request.kind == "onboard":
            outcome = self.onboard(
                request.member_id, rules.read_onboarding(request.body), request.ts
            )
        else:
            outcome = self.find(request.member_id)
        member = self.members[outcome.member_id] if outcome.code == "OK" else Row()
        member_state = {"member": member, "member_status": member.status}
        return outcome.but(
            seq=request.seq,
            ts=request.ts,
            kind=request.kind,
            request=request,
            **member_state,
        )

    def register(self, payload, now):
        if payload is None:
            return Row(code="MALFORMED_JSON")
        (email, email_code), (name, name_code) = rules.check_email(
            payload.email
        ), rules.check_name(payload.full_name)
        precedence = "EMAIL_BLANK NAME_BLANK EMAIL_INVALID NAME_TOO_LONG EMAIL_TOO_LONG EMAIL_TAKEN"
        code = rules.highest_priority_code(
            precedence, email_code, name_code, email in self.emails and "EMAIL_TAKEN"
        )
        if code == "EMAIL_TAKEN" and (failure := self.failed_load(self.emails[email])):
            return failure
        if code != "OK":
            return Row(code=code, email=email, full_name=name)
        member_id = rules.new_id(email)
        while member_id in self.members:
            member_id = rules.new_id(member_id)
        self.emails[email] = member_id
        self.members[member_id] = Row(
            id=member_id,
            email=email,
            full_name=name,
            status="REGISTERED",
            registered_at=now,
        )
        return Row(
            code="OK",
            email=email,
            full_name=name,
            member_id=member_id,
            registered_at=now,
        )

    def failed_load(self, member_id):
        if (code := self.faults.get(member_id, "OK")) != "OK":
            return Row(code=code, corrupt=self.members[member_id])

    def find(self, raw_id):
        member_id, code = rules.check_id(raw_id)
        not_found = code == "OK" and member_id not in self.members
        return self.failed_load(member_id) or Row(
            member_id=member_id, code="MEMBER_NOT_FOUND" if not_found else code
        )

    def onboard(self, raw_id, payload, now):
        lookup = self.find(raw_id)
        if payload is None:
            return lookup.but(code="MALFORMED_JSON", corrupt=None)
        member = self.members.get(lookup.member_id, Row())
        goals, goals_code = rules.check_goals(payload.goals)
        birth_date, date_code = rules.check_birth_date(payload.date_of_birth, now)
        if lookup.corrupt:
            payload_code = rules.highest_priority_code(
                "GOAL_UNKNOWN DOB_INVALID GOALS_EMPTY", goals_code, date_code
            )
            return lookup if payload_code == "OK" else Row(code=payload_code)
        precedence = "GOAL_UNKNOWN DOB_INVALID GOALS_EMPTY ID_INVALID MEMBER_NOT_FOUND DOB_NOT_PAST ALREADY_ONBOARDED"
        conflict_code = member.status == "ONBOARDED" and "ALREADY_ONBOARDED"
        if (
            code := rules.highest_priority_code(
                precedence, goals_code, date_code, lookup.code, conflict_code
            )
        ) != "OK":
            return lookup.but(code=code)
        profile = {
            "goals": ",".join(goals),
            "date_of_birth": birth_date,
            "onboarded_at": now,
        }
        self.members[member.id] = member.but(status="ONBOARDED", **profile)
        return lookup.but(**profile)

    def run_task(self, intent, now):
        if intent is None or rules.missing_fields(intent):
            code = "INTENT_INCOMPLETE" if intent else "MALFORMED_JSON"
            return Row(task_state="failed", failed_step="intent", code=code)
        registration = self.register(intent, now)
        if registration.code != "OK":
            return registration.but(task_state="failed", failed_step="register")
        outcome = registration.but(
            **vars(self.onboard(registration.member_id, intent, now))
        )
        if outcome.code != "OK":
            return outcome.but(
                task_state="failed", failed_step="onboard", member_status="REGISTERED"
            )
        return outcome.but(task_state="completed", member_status="ONBOARDED")


def replay(data, *kinds):
    """Replay requests of the given kinds and return their outcomes and the service in its final state."""
    service = Service(data.members)
    return [
        service.call(request)
        for request in data.calls(*kinds or ("register", "onboard", "fetch"))
    ], service
