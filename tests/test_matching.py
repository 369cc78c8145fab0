"""Test the matching algorithms against brute force, and record linkage against ground truth."""

import random
import string
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rosterflow.matching import linkage, match_model
from rosterflow.matching.components import connected_components
from rosterflow.matching.edits import find_one_edit_pairs, find_candidate_edit_positions
from rosterflow.matching.linkage import link_people
from rosterflow.matching.substrings import find_first_occurrences
from rosterflow.plans.identities import link_people_across_channels
from tests.awkward import EdgeCaseGenerator, write_tables
from tests.helpers import assert_same_rows, collect_tuples
from tests.plain.data import InputTables, group_by
from tests.plain.identities import is_one_edit_apart


def table(spark, columns, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    )


def test_one_edit_pairs_match_brute_force_for_all_short_words(spark):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product("aé😀", repeat=size)
    ]
    actual = collect_tuples(
        find_one_edit_pairs(table(spark, "word", zip(words)), "word")
    )
    assert_same_rows(
        map(sorted, actual),
        [sorted(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)],
    )


def test_connected_components_of_long_paths_stars_and_cycles(large_scale_spark):
    shuffled = random.Random(1).sample(range(1000, 1300), 300)
    edges = [(node, node + 1) for node in range(200)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2999, leaf) for leaf in range(2000, 2500)] + [
        (5000, 5001),
        (5001, 5002),
        (5002, 5000),
        (5001, 5000),
    ]
    components_df = connected_components(
        table(large_scale_spark, "one other", [*edges, (7000, 7000)])
    )
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(
        collect_tuples(components_df),
        [(node, node // 1000 * 1000) for node in nodes if node % 1000],
    )


def test_finds_first_occurrences_of_substrings_of_any_length(large_scale_spark):
    rng = random.Random(2)

    def make_word(max_length):
        return "".join(rng.choices("a😀", k=rng.randint(1, max_length)))

    texts = [(pos % 3, pos, make_word(30)) for pos in range(60)]
    needles = {(rng.randrange(4), make_word(13)) for _ in range(300)}
    texts += [(key, 60, "é" * key + "across blocks") for key in range(498, 515)] + [
        (0, 61, "")
    ]
    needles |= {(key, "across blocks") for key in range(498, 515)}
    texts_df = table(large_scale_spark, "key place text", texts)
    result_df = find_first_occurrences(
        table(large_scale_spark, "key needle", needles), texts_df, "key", "place"
    )
    expected = [
        (
            key,
            needle,
            min(
                (
                    pos
                    for text_key, pos, text in texts
                    if text_key == key and needle in text
                ),
                default=None,
            ),
        )
        for key, needle in needles
    ]
    assert_same_rows(collect_tuples(result_df), expected)


def test_recovers_exact_counts_from_cumulative_counts():
    exact = np.arange(24).reshape(4, 3, 2)
    cumulative = np.flip(np.flip(exact).cumsum(0).cumsum(1).cumsum(2))
    assert (match_model.cumulative_to_exact_counts(cumulative) == exact).all()


def make_synthetic_records(num_people):
    """Yield synthetic (source, record id, email, name, birth date) rows, with ids prefixed by the true person id."""
    rng = random.Random(3)

    def make_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    first_names = [make_word() for _ in range(40)]
    last_names = [make_word() for _ in range(60)]
    for person_id in range(num_people):
        email = f"{make_word()}@example.com"
        first = rng.choice(first_names)
        last = rng.choice(last_names)
        dob = date(1950, 1, 1) + timedelta(days=rng.randrange(20_000))
        for source in rng.sample(
            ["member", "api", "agent", "chat"], rng.choice([1, 1, 2, 3])
        ):
            emails = [email] * 6 + [
                email.upper(),
                email.replace("@", "+x@"),
                email[1:],
                f"{make_word()}@example.org",
            ]
            names = [f"{first} {last}"] * 6 + [
                f"{last}, {first}",
                f"{first} X {last}".replace("e", "é"),
                None,
            ]
            names += [f"{first}x {last}"]
            record_email = rng.choice([*emails, "nobody@example.com"])
            yield source, f"{person_id}/{source}", record_email, rng.choice(names), (
                None if source == "api" else dob
            )


def test_unsupervised_linkage_has_high_precision_and_recall_despite_placeholders(spark):
    records = list(make_synthetic_records(1500))
    df = table(spark, "source record_id email full_name date_of_birth", records)
    sources = {
        name: df.where(F.col("source") == name)
        for name in ("member", "api", "agent", "chat")
    }
    person_ids = dict(
        collect_tuples(link_people(sources).people, "record_id", "person_id")
    )

    def get_cluster_pairs(key_fn):
        return {
            pair
            for group in group_by(sorted(person_ids), key_fn).values()
            for pair in combinations(group, 2)
        }

    predicted_pairs = get_cluster_pairs(person_ids.get)
    true_pairs = get_cluster_pairs(lambda record_id: record_id.split("/")[0])
    assert len(person_ids) == len(records)
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) > 0.99
    assert len(predicted_pairs & true_pairs) / len(true_pairs) > 0.8


def test_shared_values_cause_no_false_merges_or_splits_at_any_frequency(spark):
    rng = random.Random(4)
    records = list(make_synthetic_records(1000))

    def make_word():
        return "".join(rng.choices(string.ascii_lowercase, k=9))

    for num_users in (12, 50, 51, 400):
        shared_email = f"{make_word()}@example.com"
        shared_name = f"{make_word()} {make_word()}"
        for user in range(num_users):
            records.append(
                (
                    "agent",
                    f"name {num_users} {user}/1",
                    f"{make_word()}@example.com",
                    shared_name,
                    date(1900, 1, 1),
                )
            )
            records.append(
                (
                    "api",
                    f"bare {num_users} {user}/1",
                    shared_email,
                    f"{make_word()} {make_word()}",
                    None,
                )
            )
            person = (
                shared_email,
                f"{make_word()} {make_word()}",
                date(1950, 1, 1) + timedelta(days=rng.randrange(20_000)),
            )
            records += [
                (source, f"mailbox {num_users} {user}/{source}", *person)
                for source in ("agent", "chat")
            ]
    df = table(spark, "source record_id email full_name date_of_birth", records)
    linked = link_people(
        {
            name: df.where(F.col("source") == name)
            for name in ("member", "api", "agent", "chat")
        }
    )
    injected = collect_tuples(
        linked.people.where("record_id LIKE '% %'"), "record_id", "person_id"
    )
    assert all(
        record_id.split("/")[0] == person_id.split(":")[1].split("/")[0]
        for record_id, person_id in injected
    )
    assert len({person_id for _, person_id in injected}) == 3 * (12 + 50 + 51 + 400)
    assert (
        linked.patterns.where("name_level IN (3, 4) AND pairs > 0")
        .select("name_level")
        .distinct()
        .count()
        == 2
    )


def test_assigns_person_id_to_every_record_in_every_channel(spark, tmp_path):
    data_dir = write_tables(tmp_path, **EdgeCaseGenerator(4).tables())
    data = InputTables(data_dir)
    records = [("member", row.id) for row in data.members] + [
        ("agent", str(task.seq)) for task in data.tasks
    ]
    records += [("api", str(call.seq)) for call in data.calls("register")]
    records += {("chat", str(row.conv_id)) for row in data.replies}
    people = link_people_across_channels(spark, data_dir).where(
        F.isnotnull("person_id")
    )
    assert_same_rows(collect_tuples(people, "source", "record_id"), records)


def test_finds_one_edit_pairs_at_every_position_and_length(large_scale_spark):
    rng, words = random.Random(3), set()
    for length in range(1, 18):
        for pos in range(length):
            for replacement in ("", "😀"):
                word = "".join(rng.choices(string.ascii_lowercase + "é", k=length))
                words |= {word, word[:pos] + replacement + word[pos + 1 :]}
    actual = collect_tuples(
        find_one_edit_pairs(table(large_scale_spark, "word", zip(words)), "word")
    )
    assert_same_rows(
        map(sorted, actual),
        [sorted(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)],
    )


def test_shared_domain_alone_yields_no_candidate_edit_positions(spark):
    # Synthetic email addresses.
    texts = [
        "ada.lindqvist@example.com",
        "eda.lindqvist@example.com",
        "bo.andersson7@example.com",
    ]
    candidates = collect_tuples(
        find_candidate_edit_positions(
            table(spark, "fingerprint text", enumerate(texts))
        )
    )
    assert_same_rows(
        candidates, [(0, (1, 2, 3, 4, 5, 6, 7)), (1, (1, 2, 3, 4, 5, 6, 7))]
    )


def test_records_without_shared_values_are_not_compared(large_scale_spark, monkeypatch):
    rng = random.Random(4)
    compared_counts = []
    build_edges = linkage.edges_by_shared_keys

    def make_word():
        return "".join(rng.choices(string.ascii_lowercase, k=9))

    def build_edges_spy(df, *args):
        compared_counts.append(df.count())
        return build_edges(df, *args)

    # Synthetic person records.
    people = [
        (
            n,
            f"{make_word()}@example.com",
            f"{make_word()} {make_word()}",
            date(1970, 1, 1) + timedelta(n),
        )
        for n in range(200)
    ]
    columns = "record_id email full_name date_of_birth"
    monkeypatch.setattr(linkage, "edges_by_shared_keys", build_edges_spy)
    sources = {
        "a": table(large_scale_spark, columns, people),
        "b": table(large_scale_spark, columns, people[:30]),
    }
    linked = link_people(sources).people
    assert_same_rows(
        collect_tuples(linked, "record_id", "person_id"),
        [(str(n), f"a:{n}") for n in [*range(200), *range(30)]],
    )
    assert compared_counts == [60]
