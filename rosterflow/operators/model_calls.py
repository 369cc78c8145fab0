"""Extract the intent at each live turn with a user-supplied language model, and persist its replies."""

import json
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.domain import GOALS, REQUIRED_FIELDS
from rosterflow.functions.documents import to_json_text, to_json_document
from rosterflow.operators.conversations import (
    build_conversation_contexts,
    is_user_turn,
    get_live_turns,
)
from rosterflow.operators.frames import with_column_no_pushdown
from rosterflow.operators.pacing import TaskRateLimiter, RateLimitConfig
from rosterflow.operators.routing import (
    FAILED,
    NO_REPLY,
    REPLY_FIELDS,
    REPLY_SCHEMA,
    validate_model_replies,
)
from rosterflow.schemas import TURN_KEY
from rosterflow.sources.batches import BatchLog
from rosterflow.sources.folders import discarding_intermediates, materialize

# Takes the instructions, a history of {"role", "text"} entries and the reply's JSON Schema; returns the raw reply.
Model = Callable[[str, list[dict[str, str | None]], dict], str | None]

INSTRUCTIONS = (
    "Read this whole sign-up chat and give the applicant's sign-up intent as one JSON object and nothing else. "
    "full_name, email and at least one goal are required; date_of_birth (YYYY-MM-DD) is optional. Each text is a "
    f"string or null. goals is a list of the best fits among {', '.join(GOALS)}. missing_info is a list of those "
    f"among {', '.join(REQUIRED_FIELDS)} that the applicant has yet to give."
)
CALLS_PER_BATCH = 5_000

_CALLS_SCHEMA = "conv_id bigint, turn bigint, ts timestamp, reply string, error string"


def extract_intents_with_model(
    turns: DataFrame,
    model: Model,
    store_path: str,
    calls_per_batch: int = CALLS_PER_BATCH,
    rate_limit: RateLimitConfig = RateLimitConfig(),
    installments_at_once: int = 1,
) -> DataFrame:
    """Return the model's validated intent for each live turn, caching replies in the directory ``store_path``.

    Calls cost money and may be nondeterministic, so a turn with a cached reply is never resent. Pending turns are
    sent within ``rate_limit``, in batches of about ``calls_per_batch`` that are committed separately. Up to
    ``installments_at_once`` batches run concurrently, so a slow call need only block part of the cluster. A crash loses
    at most that many. A call whose final attempt raises is stored with its ``error`` and retried on the next run.
    """
    spark, keys = turns.sparkSession, list(TURN_KEY)
    call_log = BatchLog(spark, store_path, _CALLS_SCHEMA)
    live_turns = materialize(get_live_turns(turns.where(is_user_turn())).select(*keys))
    with discarding_intermediates(spark):
        pending_turns = materialize(
            live_turns.join(call_log.read().where(F.isnull("error")), keys, "left_anti")
        )
        num_batches = math.ceil(pending_turns.count() / calls_per_batch)
        batch_column = F.pmod(F.xxhash64(*keys), max(num_batches, 1)).alias(
            "installment"
        )
        # Sort so that each batch scans only its own range of the table.
        contexts = materialize(
            build_conversation_contexts(turns, pending_turns)
            .select("*", batch_column)
            .orderBy("installment")
        )
        first_batch_id = max(call_log.batches(), default=-1) + 1

        def send_batch(batch_index: int, worker_id: int) -> None:
            replies = _call_model(
                contexts.where(F.col("installment") == batch_index),
                model,
                rate_limit,
                worker_id,
                installments_at_once,
            )
            call_log.append(
                first_batch_id + batch_index,
                replies.withColumn("ts", F.current_timestamp()),
            )

        _send_concurrently(send_batch, num_batches, installments_at_once)

    latest_call = F.max_by(F.struct("reply", "error"), "batch").alias("call")
    stored_calls = call_log.load(call_log.batches().values()).join(
        live_turns, keys, "left_semi"
    )
    replies = stored_calls.groupBy(*keys).agg(latest_call).select(*keys, "call.*")
    return validate_model_replies(replies).select(*keys, "code", *REPLY_FIELDS, "error")


def build_model_requests(turns: DataFrame, routed_turns: DataFrame) -> DataFrame:
    """Build a self-contained batch inference request, as one JSON line, for each routed turn without a valid reply."""
    pending_turns = materialize(
        routed_turns.where(F.col("route").isin(NO_REPLY, FAILED)).select(
            *TURN_KEY, "route"
        )
    )
    contents = F.transform(
        "history",
        lambda message: F.struct(
            message.role, F.array(F.struct(message.text)).alias("parts")
        ),
    )
    request = F.struct(
        contents.alias("contents"),
        F.lit(INSTRUCTIONS).alias("instruction"),
        F.lit("application/json").alias("response_mime_type"),
        F.parse_json(F.lit(json.dumps(REPLY_SCHEMA))).alias("response_schema"),
    )
    contexts = build_conversation_contexts(turns, pending_turns).join(
        pending_turns, list(TURN_KEY)
    )
    return contexts.select(
        to_json_document(*TURN_KEY, "route", request.alias("request")).alias("line")
    )


def read_model_requests(lines: DataFrame) -> DataFrame:
    """Parse the output of ``build_model_requests``, leaving ``contents`` and ``response_schema`` as JSON strings."""
    contents_schema = "array<struct<role: string, parts: array<struct<text: string>>>>"
    request_schema = f"struct<contents: {contents_schema}, instruction: string, response_schema: string>"
    parsed_line = F.from_json(
        "line", f"conv_id bigint, turn bigint, route string, request {request_schema}"
    )
    requests = (
        with_column_no_pushdown(lines, "parsed", parsed_line)
        .select("parsed.*")
        .select(*TURN_KEY, "route", "request.*")
    )
    return requests.withColumn("contents", to_json_text("contents"))


def _send_concurrently(
    send_batch: Callable[[int, int], None], parts: int, num_workers: int
) -> None:
    """Distribute ``parts`` batches round-robin across threads. No new batch starts after a failure or interrupt."""
    stop_event = Event()

    def run_worker(worker_id: int) -> None:
        try:
            for batch_index in range(worker_id, parts, num_workers):
                if not stop_event.is_set():
                    send_batch(batch_index, worker_id)
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(num_workers) as pool:
        try:
            list(pool.map(run_worker, range(num_workers)))
        finally:
            stop_event.set()


def _call_model(
    contexts: DataFrame,
    model: Model,
    rate_limit: RateLimitConfig,
    worker_id: int,
    num_workers: int,
) -> DataFrame:
    """Call the model for each context, splitting cores across worker threads and the rate limit across their tasks."""
    num_tasks = math.ceil(
        contexts.sparkSession.sparkContext.defaultParallelism / num_workers
    )

    def invoke_model(history: list[dict]) -> str | None:
        return model(INSTRUCTIONS, history, REPLY_SCHEMA)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        limiter = TaskRateLimiter(
            rate_limit,
            worker_id * num_tasks + TaskContext.get().partitionId(),
            lanes=num_workers * num_tasks,
        )
        for batch in filter(len, batches):
            outcomes = zip(
                *limiter.call_all(invoke_model, batch["history"].to_pylist()),
                strict=True,
            )
            replies, errors = (pa.array(values, pa.string()) for values in outcomes)
            yield batch.select(TURN_KEY).append_column("reply", replies).append_column(
                "error", errors
            )

    repartitioned_df = contexts.repartition(num_tasks, *TURN_KEY)
    return repartitioned_df.mapInArrow(
        process_partition, "conv_id bigint, turn bigint, reply string, error string"
    )
