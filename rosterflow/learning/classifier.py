"""A binary classifier over hashed features, shared by all the learning jobs.

Each feature is the hash of a name and its values, such as domain=example.com. Feature hashing requires no vocabulary,
keeps the model size fixed, and needs no special handling for values not seen in training.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.functions.text import ColumnOrName
from rosterflow.operators.frames import with_column_no_pushdown
from rosterflow.sources.folders import new_intermediate_path, write_table


def feature(name: str, *values: ColumnOrName) -> Column:
    """Hash ``name`` and its values into a single feature."""
    return F.hash(F.lit(name), *values)


@dataclass(frozen=True)
class Classifier:
    """Logistic regression over a ``features`` column containing an array of feature hashes."""

    model: LogisticRegressionModel

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        shrinkage: float,
        hash_bits: int = 14,
        max_iter: int = 20,
    ) -> Self:
        """Fit on ``features`` and a boolean ``label``, ignoring rows with a null label.

        ``shrinkage`` is the L2 regularization strength. It is divided by the example count, so its effect decreases with
        more data. Duplicate examples are first aggregated into weighted rows. One featureless example per class is
        added so that the fit is well defined on empty or single-class data.
        """
        labelled = examples.where(F.isnotnull("label")).select(
            "features", F.col("label").cast("double")
        )
        prior = examples.sparkSession.range(2, numPartitions=1).select(F.array(), "id")
        weighted_examples = _vectorize_features(
            labelled.union(prior).groupBy("features", "label").count(), 1 << hash_bits
        )
        regression = LogisticRegression(
            featuresCol="_vector",
            weightCol="count",
            rawPredictionCol="",
            predictionCol="",
            probabilityCol="_probabilities",
            regParam=shrinkage / weighted_examples.agg(F.sum("count")).first()[0],
            standardization=False,
            maxIter=max_iter,
            tol=1e-4,
        )
        return cls(regression.fit(weighted_examples))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a classifier written by ``save``."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to ``path``, which must not already exist."""
        self.model.save(path)

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Replace ``features`` with the predicted probability of the positive class."""
        weights = self.model.coefficients.toArray()
        intercept = self.model.intercept

        def predict_probabilities(indices: pa.Array) -> pa.Array:
            row_ids = np.repeat(
                np.arange(len(indices)), indices.value_lengths().fill_null(0).to_numpy()
            )
            flat_indices = np.sort(
                row_ids * len(weights) + indices.flatten().to_numpy()
            )
            row_ids, distinct_indices = np.divmod(
                flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(weights)
            )
            margins = (
                np.bincount(row_ids, weights[distinct_indices], len(indices))
                + intercept
            )
            with np.errstate(over="ignore"):
                return pa.array(1 - 1 / (1 + np.exp(margins)))

        probability = F.arrow_udf(predict_probabilities, "double")(
            _feature_indices(len(weights))
        )
        return with_column_no_pushdown(
            df.withColumn(output_col, probability).drop("features"),
            output_col,
            F.col(output_col),
        )


def _feature_indices(num_features: int) -> Column:
    """Map a row's features to weight vector indices. Matches ``HashingTF`` at a fraction of the cost."""
    return F.transform(
        "features",
        lambda feature_hash: F.pmod(F.hash(feature_hash), F.lit(num_features)),
    )


def _vectorize_features(weighted_examples: DataFrame, num_features: int) -> DataFrame:
    """Materialize the examples with features as a sparse ``_vector`` to avoid rehashing on each training pass."""
    spark = weighted_examples.sparkSession
    path = new_intermediate_path(weighted_examples.sparkSession)
    ones = F.array_repeat(F.lit(1.0), F.array_size("indices")).alias("values")
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(num_features).alias("size"),
        "indices",
        ones,
    )
    indexed = weighted_examples.withColumn(
        "indices", F.sort_array(F.array_distinct(_feature_indices(num_features)))
    )
    write_table(indexed.select("label", "count", sparse_vector.alias("_vector")), path)
    schema = (
        StructType()
        .add("label", "double")
        .add("count", "long")
        .add("_vector", VectorUDT())
    )
    return spark.read.schema(schema).parquet(path)
