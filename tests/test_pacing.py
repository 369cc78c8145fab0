"""Tests for rate limiting and retries against a slow, flaky language model stub. Chats and responses are synthetic."""

import time
from collections import Counter
from itertools import pairwise

import pytest

from rosterflow.operators.model_calls import extract_intents_with_model
from rosterflow.operators.pacing import TaskRateLimiter, RateLimitConfig
from tests.builders import chat, make_df
from tests.helpers import collect_tuples


def test_concurrent_calls_respect_rate_limit_and_reuse_cached_responses(
    spark, tmp_path
):
    log_path = str(tmp_path / "calls.log")
    rate_limit = 100
    seconds_per_call = 0.4
    chats = make_df(
        spark,
        "chat_turns",
        [turn for n in range(240) for turn in chat(str(n), conv_id=n)],
    )

    def flaky_model(instructions, history, schema):
        conv_id = int(history[-1]["text"])
        with open(log_path, "a+") as log_file:
            log_file.write(f"{conv_id} {time.time()}\n")
            log_file.seek(0)
            attempt = sum(line.startswith(f"{conv_id} ") for line in log_file)
        time.sleep(seconds_per_call)
        if conv_id == 7 or conv_id % 10 == 0 and attempt < 3:
            raise TimeoutError("busy")
        return "{}"

    def run_extraction():
        config = RateLimitConfig(
            calls_per_task=16,
            calls_per_second=rate_limit,
            attempts=3,
            backoff_seconds=0.01,
        )
        responses = extract_intents_with_model(
            chats,
            flaky_model,
            str(tmp_path / "store"),
            120,
            config,
            installments_at_once=2,
        )
        assert Counter(collect_tuples(responses, "error")) == {
            (None,): 239,
            ("TimeoutError: busy",): 1,
        }
        with open(log_path) as log_file:
            return [
                (int(conv_id), float(start))
                for conv_id, start in map(str.split, log_file)
            ]

    calls = run_extraction()
    assert Counter(conv_id for conv_id, _ in calls) == {
        n: 3 if n == 7 or n % 10 == 0 else 1 for n in range(240)
    }

    def max_calls_in_window(seconds):
        return max(
            sum(start <= other_start < start + seconds for _, other_start in calls)
            for _, start in calls
        )

    assert max_calls_in_window(seconds_per_call) > 20
    # Allow some tolerance, since a thread may wake slightly after its scheduled time.
    assert max_calls_in_window(1) <= 1.15 * rate_limit
    assert [conv_id for conv_id, _ in run_extraction()[len(calls) :]] == [7, 7, 7]


def test_task_limiter_runs_calls_concurrently_and_preserves_order():
    start_time = time.monotonic()
    outcomes = TaskRateLimiter(RateLimitConfig(calls_per_task=10), 0, 1).call_all(
        lambda n: time.sleep(0.3 - n / 100) or str(n), range(10)
    )
    assert (
        outcomes == [(str(n), None) for n in range(10)]
        and time.monotonic() - start_time < 1.5
    )


def test_retries_back_off_exponentially_and_honor_retry_after():
    start_times = []

    def raise_overloaded(_):
        start_times.append(time.monotonic())
        error = ConnectionError("overloaded")
        error.retry_after = 0.3 if len(start_times) == 1 else None
        raise error

    limiter = TaskRateLimiter(RateLimitConfig(attempts=4, backoff_seconds=0.02), 0, 1)
    assert limiter.call_all(raise_overloaded, [1]) == [
        (None, "ConnectionError: overloaded")
    ]
    assert all(
        b - a >= min_delay
        for (a, b), min_delay in zip(
            pairwise(start_times), (0.3, 0.04, 0.08), strict=True
        )
    )


@pytest.mark.parametrize("setting", ["calls_per_task", "calls_per_second", "attempts"])
def test_rate_limit_config_rejects_zero_values(setting):
    with pytest.raises(ValueError, match=f"{setting}=0"):
        RateLimitConfig(**{setting: 0})
