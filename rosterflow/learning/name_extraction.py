"""Name extraction from applicant messages, trained on stored language model replies.

Each token is classified by its shape and surrounding words, so the model generalizes to unseen names.
Each turn yields its highest-scoring span of name tokens, and the latest name in a chat takes precedence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.checks import first_matching_label, is_ok
from rosterflow.functions.text import trim
from rosterflow.learning.classifier import Classifier, feature
from rosterflow.learning.tokens import normalize_text, tokenize_with_whitespace
from rosterflow.operators import sequences
from rosterflow.operators.conversations import with_conversation_aggregates
from rosterflow.schemas import TURN_KEY

_CONTEXT_WINDOW = 3


def train_name_extractor(paired: DataFrame) -> Classifier:
    """Train on live turns paired with their replies, labelling the tokens of the reported name as positive."""
    name_position = F.position("full_name", "text")
    start_index = F.when(
        name_position > 0,
        F.array_size(tokenize_with_whitespace(F.left("text", name_position - 1))),
    )
    turns = paired.where(is_ok()).select(
        "text",
        start_index.alias("first"),
        F.array_size(tokenize_with_whitespace("full_name")).alias("length"),
    )
    is_name_token = (F.col("place") - F.col("first")).between(0, F.col("length") - 1)
    examples = _explode_tokens(turns).withColumn(
        "label", F.coalesce(is_name_token, F.lit(False))
    )
    return Classifier.train(examples, shrinkage=0.3, hash_bits=15)


def extract_names(classifier: Classifier, live_turns: DataFrame) -> DataFrame:
    """Add ``predicted_name``: the latest name as of each live turn, copied verbatim, or empty if there is none."""
    name_tokens = classifier.score(
        _explode_tokens(live_turns.select(*TURN_KEY, "text"))
    ).where("probability > 0.5")
    # Gaps and islands: position minus row number is constant within a span of consecutive tokens.
    span_id = F.col("place") - F.row_number().over(
        Window.partitionBy(*TURN_KEY).orderBy("place")
    )
    span_text = trim(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", "piece")))["piece"], ""
        )
    )
    turn_names = (
        name_tokens.withColumn("run", span_id)
        .groupBy(*TURN_KEY, "run")
        .agg(
            span_text.alias("name"),
            F.struct(F.sum("probability"), F.min("place")).alias("conviction"),
        )
        .groupBy(*TURN_KEY)
        .agg(F.max_by("name", "conviction").alias("predicted_name"))
    )
    latest_name = {"predicted_name": sequences.latest(F.col("predicted_name"))}
    return with_conversation_aggregates(
        live_turns.join(turn_names, list(TURN_KEY), "left"), latest_name
    ).fillna("", "predicted_name")


def _explode_tokens(turns: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per token, with its position (``place``), raw text (``piece``) and features."""
    padding = F.array_repeat(
        F.struct(
            *(F.lit(-1).alias(attribute) for attribute in ("word", "shape", "size"))
        ),
        _CONTEXT_WINDOW,
    )
    tokenized = turns.withColumn("pieces", tokenize_with_whitespace("text")).withColumn(
        "tokens",
        F.concat(
            padding,
            F.zip_with("pieces", F.transform("pieces", trim), _token_attributes),
            padding,
        ),
    )
    # Zip shifted copies of the token array to build each token's context window in linear time.
    num_tokens = F.array_size("pieces")
    shifted = (
        F.slice("tokens", shift + 1, num_tokens).alias(f"_{shift}")
        for shift in range(2 * _CONTEXT_WINDOW + 1)
    )
    positions = F.transform("pieces", lambda _, index: index).alias("place")
    windows = F.arrays_zip(positions, F.col("pieces").alias("piece"), *shifted)

    def context_cols(attribute: str, *offsets: int) -> list[str]:
        return [f"_{_CONTEXT_WINDOW + offset}.{attribute}" for offset in offsets]

    feature_templates = {
        "word": context_cols("word", 0),
        "word before": context_cols("word", -1),
        "words before": context_cols("word", -2, -1),
        "word after": context_cols("word", 1),
        "shapes": context_cols("shape", -1, 0, 1),
        "shape": context_cols("shape", 0),
        "first of a name": context_cols("word", -2, -1) + context_cols("size", 0),
        "second of a name": context_cols("word", -3, -2) + context_cols("size", -1, 0),
        "second after a cue": context_cols("word", -2) + context_cols("size", -1, 0),
        "third after a cue": context_cols("word", -3) + context_cols("size", -2, -1, 0),
        "last of a name": context_cols("size", -1, 0) + context_cols("word", 1),
        "last but one": context_cols("size", 0, 1) + context_cols("word", 2),
        "last but two": context_cols("size", 0, 1, 2) + context_cols("word", 3),
    }
    passthrough_cols = [name for name in turns.columns if name != "text"]
    features = F.array(
        *(feature(name, *cols) for name, cols in feature_templates.items())
    )
    return tokenized.select(*passthrough_cols, F.inline(windows)).select(
        *passthrough_cols, "place", "piece", features.alias("features")
    )


def _token_attributes(piece: Column, token: Column) -> Column:
    """Return a struct of the token's word hash, shape hash and length bucket (single character, short or long)."""
    patterns = {
        "capital": r"\A\s*\p{Lu}",
        "small": r"\A\s*\p{Ll}",
        "letter": r"\p{L}",
        "number": "[0-9]",
    }
    shape_conditions = {"email": piece.contains("@")} | {
        name: piece.rlike(pattern) for name, pattern in patterns.items()
    }
    shape = first_matching_label(shape_conditions, otherwise=token)
    word = F.when(piece.rlike("[@0-9]"), normalize_text(token)).otherwise(
        F.lower(token)
    )
    length_bucket = (
        F.when(F.length(token) > 5, 2).when(F.length(token) > 1, 1).otherwise(0)
    )
    return F.struct(
        F.hash(word).alias("word"),
        F.hash(shape).alias("shape"),
        length_bucket.alias("size"),
    )
