"""Property-based tests that compare Spark operators with the reference implementation on Hypothesis-generated inputs."""

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from rosterflow.operators import cleaning, ingest, lifecycle, routing
from tests import builders as make
from tests.helpers import assert_same_rows, collect_tuples
from tests.plain import chats, rules
from tests.plain.data import MEMBER_COLUMNS, Row
from tests.plain.fields import ingest_intents
from tests.plain.service import Service

# A Spark job takes seconds, so run only a few examples, each a whole table, and disable shrinking.
few_examples = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)

texts = st.text(
    st.sampled_from("aZ@.+ \t\n\v\x00\x1c\x85\xa0 \u2007\u2028İΣ😀"), max_size=8
)
addresses = st.one_of(
    st.none(), texts, st.builds("{}@{}.{}".format, texts, texts, texts)
)

emails = st.sampled_from(["a@x.test", "A@x.test ", "b@x.test", "c@x.test", "nope"])
ids = emails.map(rules.new_id)
calls = st.one_of(
    st.builds(make.register, emails, st.sampled_from(["Ada", "Bo", " "])),
    st.builds(
        make.onboard,
        st.lists(st.sampled_from(rules.GOALS)),
        st.sampled_from([None, "1990-01-01", "2999-01-01"]),
        ids,
    ),
    st.builds(make.fetch, ids),
)


@few_examples
@given(values=st.lists(addresses, min_size=100, max_size=200))
def test_email_and_name_cleaning_matches_reference_rules(spark, values):
    df = make.make_df(spark, "email_checks", [{"email": value} for value in values])
    assert collect_tuples(cleaning.clean_emails(df), "email", "code") == list(
        map(rules.check_email, values)
    )
    assert collect_tuples(cleaning.clean_names(df, "email"), "email", "code") == list(
        map(rules.check_name, values)
    )


@st.composite
def damaged_documents(draw):
    """Generate possibly malformed JSON by replacing a random substring of a valid object."""
    text = '{"email": "a\\"1,", "n": [-1.50e+3, 0], "goals": ["EAT_WELL"], "full_name": null, "date_of_birth": "7"}'
    start = draw(st.integers(0, len(text)))
    return (
        text[:start]
        + draw(st.text("\"\\',:[]{ \n01.e-", max_size=2))
        + text[start + draw(st.integers(0, 3)) :]
    )


@few_examples
@given(documents=st.lists(damaged_documents(), min_size=200, max_size=200))
def test_malformed_json_handling_matches_strict_parser(spark, documents):
    tasks = make.with_sequence_numbers(*({"body": text} for text in documents))
    replies = [make.reply(turn, text) for turn, text in enumerate(documents)]
    data = Row(
        tasks=[Row(**task) for task in tasks],
        replies=[Row(**reply) for reply in replies],
    )

    ingested_df = ingest.ingest_intents(make.make_df(spark, "agent_tasks", tasks))
    validated_df = routing.validate_model_replies(
        make.make_df(spark, "model_replies", replies)
    )
    assert_same_rows(
        collect_tuples(
            ingested_df, "seq", "ts", *chats.FIELDS, "missing_fields", "code"
        ),
        ingest_intents(data),
    )
    assert_same_rows(
        collect_tuples(validated_df, "conv_id", "turn", "code", *routing.REPLY_FIELDS),
        chats.validate_model_replies(data),
    )


@few_examples
@given(log=st.lists(calls, min_size=20, max_size=40))
def test_batch_replay_matches_sequential_processing(spark, log):
    member_rows = [make.member("c@x.test")]
    requests = make.with_sequence_numbers(*log)
    members = make.make_df(spark, "members", member_rows)
    result = lifecycle.replay_requests(
        members, make.make_df(spark, "api_requests", requests)
    )

    service = Service([Row(**row) for row in member_rows])
    columns = ("seq", "code", "member_id", "member_status")
    expected_outcomes = [
        service.call(Row(**request)).pick(*columns) for request in requests
    ]
    assert_same_rows(collect_tuples(result.outcomes, *columns), expected_outcomes)
    assert_same_rows(
        collect_tuples(result.members()),
        [row.pick(*MEMBER_COLUMNS) for row in service.members.values()],
    )
