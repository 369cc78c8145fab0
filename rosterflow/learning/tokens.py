"""Unicode-aware tokenization of chat text."""

from pyspark.ml.feature import NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import ColumnOrName
from rosterflow.learning.classifier import feature
from rosterflow.operators.extraction import EMAIL_MENTION_PATTERN

# Matches an email address, a word (including internal apostrophes and hyphens), or any other non-whitespace character.
_TOKEN = rf"{EMAIL_MENTION_PATTERN}|[\p{{L}}\p{{M}}\p{{N}}]++(?:['’-][\p{{L}}\p{{M}}\p{{N}}]++)*+|\S"


def tokenize_with_whitespace(text: ColumnOrName) -> Column:
    """Tokenize text, keeping leading whitespace so that adjacent tokens concatenate to a substring of the input."""
    return F.regexp_extract_all(text, F.lit(rf"\s*+(?:{_TOKEN})"), 0)


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text and replace emails with ``@`` and numbers with ``0``, since their exact values are irrelevant."""
    return F.lower(
        F.regexp_replace(
            F.regexp_replace(text, EMAIL_MENTION_PATTERN, "@"), "[0-9]+", "0"
        )
    )


def with_ngram_features(df: DataFrame, longest: int) -> DataFrame:
    """Replace ``text`` with ``phrases``: one feature per distinct n-gram of up to ``longest`` normalized tokens."""
    ngram_sizes = range(1, longest + 1)
    df = df.withColumn(
        "_runs_1", F.regexp_extract_all(normalize_text("text"), F.lit(_TOKEN), 0)
    )
    for n in ngram_sizes[1:]:
        df = NGram(n=n, inputCol="_runs_1", outputCol=f"_runs_{n}").transform(df)
    ngram_cols = [f"_runs_{n}" for n in ngram_sizes]
    phrases = F.transform(
        F.array_distinct(F.concat(*ngram_cols)),
        lambda phrase: feature("phrase", phrase),
    )
    return df.withColumn("phrases", phrases).drop("text", *ngram_cols)
