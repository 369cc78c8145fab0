"""Reason codes. Invalid rows never fail a job: they are kept, with the rejection reason in the ``code`` column."""

OK = "OK"

# Parsing and extraction errors.
MALFORMED_JSON = "MALFORMED_JSON"
INTENT_INCOMPLETE = "INTENT_INCOMPLETE"
EXTRACTION_FAILED = "EXTRACTION_FAILED"
UNPARSEABLE = "UNPARSEABLE"

# Field validation errors.
EMAIL_BLANK = "EMAIL_BLANK"
EMAIL_INVALID = "EMAIL_INVALID"
EMAIL_TOO_LONG = "EMAIL_TOO_LONG"
NAME_BLANK = "NAME_BLANK"
NAME_TOO_LONG = "NAME_TOO_LONG"
GOAL_UNKNOWN = "GOAL_UNKNOWN"
GOALS_EMPTY = "GOALS_EMPTY"
DOB_INVALID = "DOB_INVALID"
DOB_NOT_PAST = "DOB_NOT_PAST"
ID_INVALID = "ID_INVALID"

# Errors caused by the current state of the member table.
EMAIL_TAKEN = "EMAIL_TAKEN"
MEMBER_NOT_FOUND = "MEMBER_NOT_FOUND"
ALREADY_ONBOARDED = "ALREADY_ONBOARDED"
ROW_CORRUPT = "ROW_CORRUPT"
