"""Explicit schemas for the input tables. Schema inference is never used."""

# Storage schema of the member table, in column order.
MEMBER_TYPES = {
    "id": "string",
    "email": "string",
    "full_name": "string",
    "status": "string",
    "goals": "string",
    "date_of_birth": "date",
    "registered_at": "timestamp",
    "onboarded_at": "timestamp",
}
MEMBER_COLUMNS = tuple(MEMBER_TYPES)
MEMBERS = ", ".join(f"{name} {data_type}" for name, data_type in MEMBER_TYPES.items())

MEMBER_SAVES = (
    "seq bigint, ts timestamp, id string, email string, full_name string, status string, "
    "profile struct<goals: array<string>, date_of_birth: date>, registered_at timestamp, onboarded_at timestamp"
)
API_REQUESTS = "seq bigint, ts timestamp, kind string, member_id string, body string"
AGENT_TASKS = "seq bigint, ts timestamp, body string"
EMAIL_CHECKS = "check_id bigint, ts timestamp, email string"
CHAT_TURNS = (
    "conv_id bigint, turn bigint, ts timestamp, speaker string, utterance string"
)
MODEL_REPLIES = "conv_id bigint, turn bigint, ts timestamp, reply string"
SERVICE_LOGS = "line_id bigint, logged_at timestamp, log_text string"

# Composite key that identifies a chat turn and joins it to its model reply.
TURN_KEY = ("conv_id", "turn")

EVENT_COLUMNS = ("event_type", "member_id", "email", "goals", "occurred_at")
EVENTS = "event_type string, member_id string, email string, goals string, occurred_at timestamp"
