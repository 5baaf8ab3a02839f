"""A toxicity classifier trained by weak supervision.

1. Lexicons and patterns act as labelling functions (voters) on every text. Additional lexicons
   are mined from labelled texts, if any.
2. A generative label model estimates the voters' accuracies and correlations, and converts each
   text's votes into a probability of being toxic.
3. Logistic regression is trained on those soft labels, using the votes and correlated words as
   features. It weights individual words, whereas a voter can only be weighted as a whole.

See Ratner et al., "Data Programming: Creating Large Training Sets, Quickly" (2016).
"""

import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.llm.arrays import find_run_starts, combine_by_key
from gaugemill.llm.frames import digest, join_labels, sanitize_text, materialize
from gaugemill.llm.label_model import LabelModel, fit_label_model, sigmoid
from gaugemill.llm.texts import distinct_per_text
from gaugemill.llm.voters import (
    LEXICONS,
    PATTERNS,
    Terms,
    Vocabulary,
    Voters,
    hash_words,
    extract_terms,
)
from gaugemill.operators.partitions import broadcast_if_small

_NUM_MINED_LEXICONS = 6
_MAX_VOTERS = 62
_MAX_VOTE_PATTERNS = 1 << 18
# Minimum precision on the labelled texts for a term to be mined. It must also be significant.
_MINED_PRECISION = 0.8
# Minimum log-likelihood ratio for a term to count as associated with toxicity.
_MIN_EVIDENCE = 6.0
_SEVERAL = 3

SoftLabeler = Callable[[pa.RecordBatch], Iterator[tuple[slice, Terms, np.ndarray]]]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per ``vocabulary`` term, followed by one per voter."""

    voters: Voters
    label_model: LabelModel
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def toxicity(self) -> Column:
        """Return the probability that the full ``text`` is toxic, without length normalization."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            log_odds = np.full(len(texts), self.bias)
            for rows, terms, vote_masks in self.voters.ballots(texts):
                text_ids, feature_ids = _extract_features(
                    terms, self.voters.votes(vote_masks), self.vocabulary
                )
                log_odds[rows] += np.bincount(
                    text_ids, self.weights[feature_ids], len(vote_masks)
                )
            return pa.array(sigmoid(log_odds))

        return toxicity(sanitize_text("text"))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score`` (toxicity probability) and ``predicted`` (1 if score >= 0.5).

        A null or empty text scores the same as any text with no toxicity features. Rows are scored
        independently, so duplicate rows get the same score and empty input gives empty output.
        """
        scored = documents.withColumn("score", self.toxicity())
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Return the rows that :meth:`score` predicts to be non-toxic, unchanged."""
        return documents.filter(self.toxicity() < 0.5)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_terms: int = 20_000,
    l2_penalty: float = 0.03,
) -> ToxicityModel:
    """Fit a model on the full text of all ``documents``, both labelled and unlabelled.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1, and may be empty. Null labels are ignored,
    and multiple labels for one id are averaged. ``max_terms`` caps both the mined terms and the
    classifier's vocabulary; exceeding it emits a warning. Duplicate texts count once during term
    selection. With no documents, the model predicts every text to be non-toxic.
    """
    if len(lexicons) + len(patterns) + _NUM_MINED_LEXICONS > _MAX_VOTERS:
        raise ValueError(
            f"At most {_MAX_VOTERS - _NUM_MINED_LEXICONS} voters can be given"
        )
    texts = documents.select(sanitize_text("text").alias("text"))
    labelled = materialize(join_labels(documents, labels))
    seed_lexicons = {name: hash_words(words) for name, words in lexicons.items()}
    mined_lexicons = _mine_lexicons(labelled, max_terms)
    voters = Voters(seed_lexicons | mined_lexicons, patterns)
    label_model = _fit_label_model_from_texts(texts, labelled, voters)

    def iter_posteriors(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[slice, Terms, np.ndarray]]:
        for rows, terms, vote_masks in voters.ballots(batch["text"]):
            yield rows, terms, label_model.posterior(voters.votes(vote_masks))

    min_rate = 2 * label_model.prior / (1 + label_model.prior)
    predictive_terms = _find_predictive_terms(
        _with_duplicate_weights(texts), iter_posteriors, label_model.prior, min_rate
    )
    vocabulary = Vocabulary(
        _limit_terms(
            _collect_term_hashes(predictive_terms.limit(max_terms + 1)), max_terms
        )
    )
    weights, bias = _fit_logistic_regression(
        texts, voters, label_model, vocabulary, l2_penalty
    )
    return ToxicityModel(voters, label_model, vocabulary, weights, bias)


def _with_duplicate_weights(texts: DataFrame) -> DataFrame:
    """Add a ``share`` weight column that sums to one across rows with the same text."""
    hashed = texts.withColumn("digest", digest("text"))
    duplicate_counts = materialize(
        hashed.groupBy("digest").count().filter(F.col("count") > 1)
    )
    weight = (1 / F.coalesce("count", F.lit(1))).alias("share")
    return hashed.join(broadcast_if_small(duplicate_counts), "digest", "left").select(
        *texts.columns, weight
    )


def _collect_term_hashes(terms: DataFrame) -> np.ndarray:
    return terms.toArrow()["term"].to_numpy().view(np.uint64)


def _limit_terms(terms: np.ndarray, limit: int) -> np.ndarray:
    if len(terms) > limit:
        warnings.warn(
            f"Over {limit} terms mark toxic texts; raise max_terms", stacklevel=2
        )
    return terms[:limit]


def _find_predictive_terms(
    texts: DataFrame, soft_labeler: SoftLabeler, base_rate: float, min_rate: float
) -> DataFrame:
    """Find terms with a toxic rate >= ``min_rate`` over distinct texts, most significant first."""

    def iter_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            row_weights = batch["share"].to_numpy()
            for rows, terms, soft_labels in soft_labeler(batch):
                hashes, text_ids = distinct_per_text(terms.hashes, terms.owners)
                starts, weights = find_run_starts(hashes), row_weights[rows][text_ids]
                sums = (
                    np.add.reduceat(values, starts)
                    for values in (weights, weights * soft_labels[text_ids])
                )
                yield hashes[starts].view(np.int64), *sums

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in combine_by_key(iter_partial_counts(batches)):
            yield pa.record_batch(list(columns), ["term", "n", "toxic"])

    def relative_entropy(observed: Column, expected: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    rate = F.col("rate")
    log_likelihood_ratio = F.col("n") * (
        relative_entropy(rate, base_rate) + relative_entropy(1 - rate, 1 - base_rate)
    )
    return (
        texts.mapInArrow(count_terms, "term long, n double, toxic double")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), (F.sum("toxic") / F.sum("n")).alias("rate"))
        .filter(
            (rate >= max(min_rate, base_rate)) & (log_likelihood_ratio >= _MIN_EVIDENCE)
        )
        .orderBy(F.round(log_likelihood_ratio, 6).desc(), "term")
        .select("term")
    )


def _mine_lexicons(labelled: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """Build lexicons from the terms that predict toxicity in the labelled texts.

    Near duplicates of a toxic text make all its rare words look predictive, so each text selects
    only its most significant term. A term that is never selected is dropped, unless it co-occurs
    with several that are. ``limit`` applies after this filter, so spurious terms do not use it up.
    """
    labelled = _with_duplicate_weights(labelled)
    base_rate = labelled.agg(
        F.sum(F.col("label") * F.col("share")) / F.sum("share")
    ).first()[0]
    if base_rate in (None, 0, 1):
        return {}

    def iter_true_labels(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[slice, Terms, np.ndarray]]:
        labels = batch["label"].to_numpy()
        return (
            (rows, terms, labels[rows]) for rows, terms in extract_terms(batch["text"])
        )

    candidates = _collect_term_hashes(
        _find_predictive_terms(labelled, iter_true_labels, base_rate, _MINED_PRECISION)
    )
    vocabulary = Vocabulary(candidates)
    term_ranks = np.argsort(candidates)

    def pair_with_top_term(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, terms in extract_terms(batch["text"]):
                text_ids, term_ids = vocabulary.found_in(terms)
                ranks = term_ranks[term_ids]
                starts = find_run_starts(text_ids)
                sizes = np.diff(starts, append=len(ranks))
                top_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
                yield pa.record_batch({"rank": ranks, "culprit": top_ranks})

    toxic_texts = labelled.filter(F.col("label") >= 0.5).select("text")
    cooccurrences = (
        toxic_texts.mapInArrow(pair_with_top_term, "rank long, culprit long")
        .distinct()
        .groupBy("rank")
    )
    should_keep = F.bool_or(F.col("rank") == F.col("culprit")) | (
        F.count("*") >= _SEVERAL
    )
    keep_flags = cooccurrences.agg(should_keep.alias("guilty"))
    ranks = np.sort(keep_flags.filter("guilty").toArrow()["rank"].to_numpy())
    mined_terms = _limit_terms(candidates[ranks], limit)
    lexicon_ids = range(min(_NUM_MINED_LEXICONS, len(mined_terms)))
    return {f"mined_{i}": mined_terms[i::_NUM_MINED_LEXICONS] for i in lexicon_ids}


def _fit_label_model_from_texts(
    texts: DataFrame, labelled: DataFrame, voters: Voters
) -> LabelModel:
    """Fit the label model on text counts grouped by vote bitmask and label."""

    def apply_voters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vote_masks = np.concatenate(
                [masks for _, _, masks in voters.ballots(batch["text"])]
            )
            yield batch.drop_columns("text").append_column(
                "ballot", pa.array(vote_masks)
            )

    # Count every text as unlabelled, then apply -1/+1 adjustments to move labelled ones to their label.
    all_votes = texts.mapInArrow(apply_voters, "ballot long").selectExpr(
        "ballot", "null label", "1 n"
    )
    adjustments = labelled.mapInArrow(apply_voters, "label double, ballot long")
    adjustments = adjustments.selectExpr("ballot", "stack(2, null, -1, label, 1)")
    pattern_counts = materialize(
        all_votes.union(adjustments)
        .groupBy("ballot", "label")
        .agg(F.sum("n").alias("n"))
    )
    if pattern_counts.count() > _MAX_VOTE_PATTERNS:
        raise ValueError(
            f"The voters give over {_MAX_VOTE_PATTERNS} patterns of votes; merge some"
        )
    table = pattern_counts.toArrow().sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    vote_masks, labels, counts = (column.to_numpy() for column in table.columns)
    return fit_label_model(voters.votes(vote_masks), counts, labels)


def _extract_features(
    terms: Terms, votes: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text id, feature id) pairs for the active features, ordered by text id."""
    text_ids, term_ids = vocabulary.found_in(terms)
    vote_text_ids, voter_ids = np.nonzero(votes)
    text_ids = np.concatenate([text_ids, vote_text_ids])
    order = np.argsort(text_ids, kind="stable")
    return (
        text_ids[order],
        np.concatenate([term_ids, len(vocabulary) + voter_ids])[order],
    )


def _fit_logistic_regression(
    texts: DataFrame,
    voters: Voters,
    label_model: LabelModel,
    vocabulary: Vocabulary,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit on soft labels, treating each text as a probability-weighted example of both classes."""

    def build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, terms, vote_masks in voters.ballots(batch["text"]):
                votes = voters.votes(vote_masks)
                text_ids, feature_ids = _extract_features(terms, votes, vocabulary)
                offsets = np.searchsorted(
                    text_ids, np.arange(len(vote_masks) + 1)
                ).astype(np.int32)
                active_features = pa.ListArray.from_arrays(offsets, feature_ids)
                yield pa.record_batch(
                    {"present": active_features, "toxic": label_model.posterior(votes)}
                )

    label_weights = F.array(F.sum(1 - F.col("toxic")), F.sum("toxic"))
    training_data = materialize(
        texts.mapInArrow(build_examples, "present array<long>, toxic double")
        .groupBy("present")
        .agg(label_weights.alias("masses"))
        .withColumn("present", F.col("present").cast("array<string>"))
        .select("present", F.posexplode("masses").alias("label", "mass"))
    )
    num_features = len(vocabulary) + len(voters.names)
    total_weight = training_data.agg(F.sum("mass")).first()[0]
    if not total_weight or not num_features:
        return np.zeros(num_features), float(
            np.log(label_model.prior / (1 - label_model.prior))
        )
    feature_names = [str(i) for i in range(num_features)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        feature_names, "present", "features"
    )
    estimator = LogisticRegression(
        weightCol="mass",
        regParam=l2_penalty / total_weight,
        standardization=False,
        maxIter=60,
    )
    model = estimator.fit(vectorizer.transform(training_data))
    return model.coefficients.toArray(), model.intercept
