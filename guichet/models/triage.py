"""Predict the request type and urgency of new tickets.

Both models use naive Bayes over hashed words: training is a single counting pass, the model size
is fixed, and scoring the text needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.functions.priorities import has_known_priority, is_urgent
from guichet.functions.routing import KNOWN_TYPES
from guichet.functions.text import words
from guichet.operators.joins import Lookup
from guichet.operators.tickets import filter_not_null
from guichet.storage import Workspace

_HASH_BUCKETS = 2**16
# Kept small because nearly all buckets are empty and each adds this much to every class's total.
_SMOOTHING = 0.001
# Prior strength: a client's history outweighs the base rate once it exceeds this many tickets.
_PRIOR_TICKETS = 10


@dataclass(frozen=True)
class TermClassifier:
    """A naive Bayes classifier over arrays of terms, with zero-based class labels."""

    model: NaiveBayesModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, terms: Column, label: Column, nb_classes: int
    ) -> Self:
        """Fit the classifier, splitting each example's unit weight across its distinct terms.

        Weights are pre-aggregated by class and term, so only the vocabulary is vectorised.
        """
        labelled = train_df.select(F.array_distinct(terms), label.cast("double"))
        # Add one empty example per class so that classes missing from the data stay in the model.
        placeholders = train_df.sparkSession.range(nb_classes, numPartitions=1).select(
            F.array().cast("array<string>"), F.col("id").cast("double")
        )
        vocabulary = (
            labelled.union(placeholders)
            .toDF("terms", "label")
            .withColumn("weight", 1 / F.greatest(F.size("terms"), F.lit(1)))
            .select("label", "weight", F.explode_outer("terms").alias("term"))
            .groupBy("label", "term")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("_terms", F.array_compact(F.array("term")))
        )
        estimator = NaiveBayes(
            featuresCol="_features", weightCol="weight", smoothing=_SMOOTHING
        )
        estimator.setParams(
            probabilityCol="_probability", rawPredictionCol="", predictionCol=""
        )
        with Workspace(train_df.sparkSession) as workspace:
            return cls(
                estimator.fit(
                    cls._hashed(workspace.materialize(vocabulary), "_features")
                )
            )

    def with_probabilities(
        self, df: DataFrame, terms: Column, output_col: str
    ) -> DataFrame:
        """Add an array of class probabilities as `output_col`.

        Features are L2-normalised to avoid overconfidence from correlated words in set phrases.
        """
        hashed = self._hashed(df.withColumn("_terms", terms), "_counts")
        normalised = Normalizer(inputCol="_counts", outputCol="_features").transform(
            hashed
        )
        scored = self.model.transform(normalised)
        return scored.select(
            *df.columns, vector_to_array("_probability").alias(output_col)
        )

    @staticmethod
    def _hashed(df: DataFrame, output_col: str) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="_terms",
            outputCol=output_col,
            numFeatures=_HASH_BUCKETS,
            binary=True,
        )
        return hashing_tf.transform(df)


@dataclass(frozen=True)
class TypeModel:
    """Predicts the request type from the ticket text alone."""

    classifier: TermClassifier
    types: Sequence[str]

    @classmethod
    def fit(cls, tickets: DataFrame, types: Sequence[str] = KNOWN_TYPES) -> Self:
        train_df = tickets.filter(F.col("type_demande").isin(*types))
        label = F.array_position(F.lit(list(types)), F.col("type_demande")) - 1
        return cls(TermClassifier.fit(train_df, cls._terms(), label, len(types)), types)

    def predict(self, tickets: DataFrame) -> DataFrame:
        """Add ``predicted_type`` and ``confidence``. Tickets without text get the majority class."""
        scored = self.classifier.with_probabilities(tickets, self._terms(), "_chances")
        confidence = F.array_max("_chances")
        best_position = F.array_position("_chances", confidence).cast("int")
        predicted_type = F.element_at(F.lit(list(self.types)), best_position).alias(
            "predicted_type"
        )
        return scored.select(
            *tickets.columns, predicted_type, confidence.alias("confidence")
        )

    @staticmethod
    def _terms() -> Column:
        """Tokenise the request text, uppercasing it first so that ß and SS are equivalent."""
        return words(F.upper("demande"))


@dataclass(frozen=True)
class UrgencyModel:
    """Scores urgency from a ticket's text and type and its client's historical urgency rate.

    Per-client counts grow with the data, so they are kept in a lookup table outside the classifier.
    """

    classifier: TermClassifier
    client_records: Lookup

    @classmethod
    def fit(cls, tickets: DataFrame) -> Self:
        train_df = tickets.filter(has_known_priority())
        by_client = filter_not_null(train_df, "client_id").groupBy("client_id")
        client_counts = by_client.agg(
            F.count_if(is_urgent()).alias("_urgent"),
            F.count_if(~is_urgent()).alias("_routine"),
        )
        classifier = TermClassifier.fit(
            train_df, cls._terms(), is_urgent(), nb_classes=2
        )
        return cls(classifier, Lookup(client_counts, ["client_id"]))

    def score(self, tickets: DataFrame) -> DataFrame:
        """Add an ``urgency_score`` between 0 and 1. The ticket's own priority is not used."""
        routine_rate, urgent_rate = (
            F.exp(F.lit(float(log_prior))) for log_prior in self.classifier.model.pi
        )
        with_history = self.client_records.attach_to(tickets)
        scored = self.classifier.with_probabilities(
            with_history, self._terms(), "_chances"
        )

        def class_score(label: int, count_col: str, base_rate: Column) -> Column:
            return F.col("_chances")[label] * (
                F.zeroifnull(count_col) / base_rate + _PRIOR_TICKETS
            )

        urgent = class_score(1, "_urgent", urgent_rate)
        routine = class_score(0, "_routine", routine_rate)
        return scored.select(
            *tickets.columns, (urgent / (urgent + routine)).alias("urgency_score")
        )

    @staticmethod
    def _terms() -> Column:
        return F.array_append(
            words("demande"), F.concat_ws("", F.lit("type="), "type_demande")
        )
