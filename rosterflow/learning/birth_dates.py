"""Birth date extraction from applicant messages, trained on stored language model replies.

The grammar in ``date_mentions`` generates candidate dates, which are labelled against the dates the model reported.
Training learns month names, the field order for each shape, the century for two-digit years, and the contexts that
indicate a birth date. Individual dates are not memorized, so the extractor generalizes to unseen ones.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.learning.classifier import Classifier
from rosterflow.learning.date_mentions import (
    DATE_ORDERS,
    extract_date_mentions,
    is_plausible,
    parse_date_mention,
)
from rosterflow.operators import sequences
from rosterflow.operators.conversations import with_conversation_aggregates
from rosterflow.operators.frames import with_column_no_pushdown
from rosterflow.operators.skew import skew_join
from rosterflow.schemas import TURN_KEY
from rosterflow.sources.folders import materialize, write_table

# English month names. These and their three-letter abbreviations are recognized without training examples.
_MONTHS = "january february march april may june july august september october november december".split()
# Thresholds for mapping any other word to a month: minimum number of chats, and minimum share of the word's uses.
_CHATS_PER_WORD, _AGREEMENT = 2, 0.8
_USUAL_BIRTH_YEAR = 1980


@dataclass(frozen=True)
class BirthDateExtractor:
    """Birth date model: a ``months`` lookup keyed by ``word``, vote counts for the field ``orders`` keyed by ``shape``,
    the start of the two-digit year window, and a classifier for each mention's ``context``.
    """

    months: DataFrame
    orders: DataFrame
    first_year: int
    context: Classifier

    @classmethod
    def train(cls, turns: DataFrame) -> Self:
        """Train on live turns with ``text`` and ``model_date`` columns (empty for no date, null if unlabelled)."""
        labelled = turns.where(F.isnotnull("model_date")).select(
            *TURN_KEY, "text", "model_date"
        )
        (mean_year,) = labelled.agg(
            F.avg(F.regexp_substr("model_date", F.lit("^[0-9]{4}(?=-)")).cast("int"))
        ).first()
        first_year = round(mean_year or _USUAL_BIRTH_YEAR) - 50
        mentions = materialize(extract_date_mentions(labelled))
        months = materialize(_learn_month_words(mentions, first_year))
        match_flags = {
            order: F.equal_null(order, "model_date") for order in DATE_ORDERS
        }
        flagged = materialize(
            _with_candidate_dates(mentions, months, first_year).withColumns(match_flags)
        )
        order_votes = flagged.groupBy("shape").agg(
            *(F.count_if(order).alias(f"{order}_votes") for order in DATE_ORDERS)
        )
        examples = flagged.withColumn("label", reduce(or_, map(F.col, DATE_ORDERS)))
        return cls(
            months, order_votes, first_year, Classifier.train(examples, shrinkage=0.3)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an extractor written by ``save``."""
        months, order_votes, century = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("months", "orders", "century")
        )
        return cls(
            months,
            order_votes,
            century.first().first_year,
            Classifier.load(f"{path}/context"),
        )

    def save(self, path: str) -> None:
        """Save the extractor to ``path``, which must not already exist."""
        century = self.months.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.first_year).alias("first_year")
        )
        for name, table in {
            "months": self.months,
            "orders": self.orders,
            "century": century,
        }.items():
            write_table(table, f"{path}/{name}")
        self.context.save(f"{path}/context")

    def extract(self, live_turns: DataFrame) -> DataFrame:
        """Add ``predicted_date``: the latest birth date as of each live turn (yyyy-MM-dd), or empty if there is none.

        Plausible candidates outrank implausible ones, so 25/03 parses as March regardless of the learned field order.
        """
        mentions = _with_candidate_dates(
            extract_date_mentions(live_turns.select(*TURN_KEY, "text")),
            self.months,
            self.first_year,
        )
        with_votes = skew_join(
            materialize(mentions), self.orders, ["shape"], spread_by=TURN_KEY
        )
        birth_mentions = self.context.score(with_votes).where("probability > 0.5")
        turn_dates = birth_mentions.groupBy(*TURN_KEY).agg(
            F.max_by(_best_candidate_date(), "place").alias("predicted_date")
        )
        latest_date = {"predicted_date": sequences.latest(F.col("predicted_date"))}
        return with_conversation_aggregates(
            live_turns.join(turn_dates, list(TURN_KEY), "left"), latest_date
        ).fillna("", "predicted_date")


def date_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row of accuracy metrics, evaluated on the last labelled turn of each chat.

    The ``worded`` metrics cover chats in which the applicant never typed the date as yyyy-MM-dd.
    """
    last_turn = F.max_by(
        F.struct("turn", "model_date", "predicted_date"), "turn"
    ).alias("final")
    last_labelled = (
        predictions.where(F.isnotnull("model_date")).groupBy("conv_id").agg(last_turn)
    )
    turns = skew_join(
        predictions.select(*TURN_KEY, "text"),
        last_labelled,
        ["conv_id"],
        spread_by=["turn"],
        how="inner",
    )
    is_non_iso = ~F.bool_or(F.contains("text", "final.model_date"))
    chats = (
        turns.where("turn <= final.turn")
        .groupBy("conv_id", "final")
        .agg(is_non_iso.alias("is_worded"))
    )
    is_correct = (F.col("final.predicted_date") == F.col("final.model_date")).cast(
        "int"
    )
    return chats.agg(
        F.count("*").alias("chats"),
        F.avg(is_correct).alias("accuracy"),
        F.count_if("is_worded").alias("worded_chats"),
        F.avg(F.when(F.col("is_worded"), is_correct)).alias("worded_accuracy"),
    )


def _learn_month_words(mentions: DataFrame, first_year: int) -> DataFrame:
    """Build the ``word`` to ``month`` lookup. A word votes for a month when the other fields match the reported date."""
    month = F.substring("model_date", 6, 2)
    matches_label = F.col("model_date").isin(
        *(parse_date_mention(order, month, first_year) for order in DATE_ORDERS)
    )
    matched = mentions.where(
        F.isnotnull("word") & F.col("shape").contains("Y") & matches_label
    )
    votes = matched.groupBy("word", month.alias("month")).agg(
        F.count_distinct("conv_id").alias("chats")
    )
    meets_thresholds = (F.max("chats") >= _CHATS_PER_WORD) & (
        F.max("chats") >= _AGREEMENT * F.sum("chats")
    )
    learned_months = (
        votes.groupBy("word")
        .agg(F.when(meets_thresholds, F.max_by("month", "chats")).alias("month"))
        .dropna()
    )

    month_by_word = {
        word: f"{n:02}"
        for n, name in enumerate(_MONTHS, 1)
        for word in (name, name[:3])
    } | {"sept": "09"}
    entries = F.explode(
        F.map_from_arrays(
            F.lit(list(month_by_word)), F.lit(list(month_by_word.values()))
        )
    ).alias("word", "month")
    english_months = mentions.sparkSession.range(1, numPartitions=1).select(entries)
    return english_months.union(
        learned_months.where(~F.col("word").isin(*month_by_word))
    )


def _with_candidate_dates(
    mentions: DataFrame, months: DataFrame, first_year: int
) -> DataFrame:
    """Add one candidate date column per field order, dropping mentions that do not parse in any order."""
    with_month = skew_join(mentions, months, ["word"], spread_by=[*TURN_KEY, "place"])
    candidates = F.struct(
        *(
            parse_date_mention(order, F.col("month"), first_year).alias(order)
            for order in DATE_ORDERS
        )
    )
    parsed = with_column_no_pushdown(with_month, "readings", candidates).select(
        *mentions.columns, "readings.*"
    )
    return parsed.dropna(how="all", subset=list(DATE_ORDERS))


def _best_candidate_date() -> Column:
    def build_sort_key(index: int, order: str) -> Column:
        criteria = (
            is_plausible(F.col(order)),
            F.zeroifnull(f"{order}_votes"),
            F.lit(-index),
            F.col(order),
        )
        return F.struct(*criteria).cast(
            "struct<is_plausible: boolean, votes: bigint, precedence: int, date: string>"
        )

    return F.greatest(
        *(build_sort_key(index, order) for index, order in enumerate(DATE_ORDERS))
    )["date"]
