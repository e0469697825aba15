"""Bag-of-tokens logistic regression shared by the two title models."""

from dataclasses import dataclass
from math import ceil

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, transform

from shelfspark.sources.workspace import materialize

NUM_HASH_FEATURES = 1 << 20
EXAMPLES_PER_TASK = 200_000


def _with_feature_indices(df: DataFrame) -> DataFrame:
    indices = f"sort_array(transform(tokens, token -> string(pmod(xxhash64(token), {NUM_HASH_FEATURES}))))"
    return df.withColumn("slots", expr(indices))


@dataclass(frozen=True)
class TokenClassifier:
    """Classifier that predicts class probabilities from a ``tokens`` array column."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, examples: DataFrame) -> "TokenClassifier | None":
        """Train on ``tokens`` and a zero-based ``label``. Return None if there are no examples.

        Tokens are hashed into buckets, and every non-empty bucket gets a weight, however rare.
        The penalty is 50% L1, which puts weight on the predictive token, not on co-occurring ones.
        Duplicate examples are merged into one weighted row to keep optimiser iterations cheap.
        """
        weighted = materialize(
            _with_feature_indices(examples).groupBy("slots", "label").count()
        )
        num_examples = weighted.agg(F.sum("count")).first()[0]
        if not num_examples:
            return None
        vectorizer = CountVectorizer(
            vocabSize=NUM_HASH_FEATURES, inputCol="slots", outputCol="features"
        )
        vectorizer_model = vectorizer.fit(weighted)
        # Partitioning and sorting depend only on the data, so the summation order is deterministic.
        weighted = weighted.repartition(ceil(num_examples / EXAMPLES_PER_TASK), "slots")
        weighted = materialize(
            vectorizer_model.transform(weighted.sortWithinPartitions("slots", "label"))
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / num_examples,
            elasticNetParam=0.5,
            standardization=False,
            maxIter=60,
            tol=1e-5,
        )
        return cls(PipelineModel([vectorizer_model, regression.fit(weighted)]))

    @classmethod
    def load(cls, path: str) -> "TokenClassifier":
        """Load a saved classifier."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to ``path``, which must not already exist."""
        self.pipeline.save(path)

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, indexed by label and rounded to six decimals so refits agree."""
        rounded = transform(
            vector_to_array(col("probability")), lambda p: F.round(p, 6)
        )
        scored = self.pipeline.transform(_with_feature_indices(df))
        return scored.select(*df.columns, rounded.alias("probabilities"))
