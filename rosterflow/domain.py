"""Domain constants for the membership service: goals, statuses, limits and identifiers."""

# The goal catalogue. Sets of goals are always shown in this order.
GOALS = ("SLEEP_BETTER", "MOVE_MORE", "EAT_WELL", "STRESS_LESS", "BUILD_STRENGTH")

# Member statuses and their corresponding event types.
REGISTERED = "REGISTERED"
ONBOARDED = "ONBOARDED"
MEMBER_REGISTERED = "MemberRegistered"
MEMBER_ONBOARDED = "MemberOnboarded"

# Maximum column lengths in the member table.
MAX_LENGTHS = {"email": 320, "full_name": 120, "status": 20, "goals": 255}

# Web API request kinds.
REGISTER = "register"
ONBOARD = "onboard"
FETCH = "fetch"

# Sign-up channels. Commands with the same timestamp are applied in this order.
API = "api"
AGENT = "agent"
CHAT = "chat"
CHANNELS = (API, AGENT, CHAT)

# Roles in a sign-up chat.
USER = "user"
ASSISTANT = "assistant"

# Sign-up intent fields and the required subset.
INTENT_FIELDS = ("full_name", "email", "goals", "date_of_birth")
REQUIRED_FIELDS = ("full_name", "email", "goals")

# New member ids are a hash of this prefix and the email. Pass a secret prefix where ids must not be guessable.
ID_PREFIX = "member:"
