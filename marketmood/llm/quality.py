"""A weakly supervised document quality classifier that does not require hand labels.

For each fault type, overlapping heuristic labeling functions vote on every document. EM estimates their accuracies
from corpus-wide vote pattern counts, and the resulting posterior labels train a linear scorer on hashed features. Only
the scorer is used for inference: it also uses word and shape features that no heuristic covers, and never abstains.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from marketmood.llm.frames import (
    broadcast_if_small,
    map_text_batches,
    lengths_to_offsets,
    stored,
    struct_of,
    make_text_udf,
    with_struct_fields,
)
from marketmood.llm.quality_signals import (
    FEATURE_SLOTS,
    INSULTS,
    LABELING_FUNCTIONS,
    LabelingFunction,
    Signals,
    dropout_rates,
    word_hashes,
)
from marketmood.llm.weak_labels import (
    ABSTAIN,
    FAULTY,
    MIN_TRAINING_SAMPLES_SEEN,
    SOUND,
    TRAINING_PASSES,
    Features,
    LabelModel,
    fit_scorer,
)
from marketmood.llm.words import stop_words

# Training weight of a hand-labeled document relative to a weakly labeled one.
HAND_LABEL_WEIGHT = 25
# A word is a cue if at least this number and this fraction of the labeled documents containing it are abusive.
CUE_DOCUMENTS, CUE_SHARE = 3, 0.85


@dataclass(frozen=True)
class QualityClassifier:
    """Document quality classifier with a fitted label model and scorer weights for each fault type."""

    read: partial[Signals]
    label_models: Mapping[str, LabelModel]
    weights: Mapping[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        hand_labels: DataFrame | None = None,
        labeling_functions: Mapping[
            str, Sequence[LabelingFunction]
        ] = LABELING_FUNCTIONS,
        insults: Iterable[str] = INSULTS,
        sample_documents: int = 20_000,
        sample_words: int = 10_000_000,
        weak_share: float = 0.25,
        passes: int = TRAINING_PASSES,
        least_visits: int = MIN_TRAINING_SAMPLES_SEEN,
        cue_words: int = 50_000,
    ) -> QualityClassifier:
        """Fit the label models on all documents, and the scorers on a bounded sample of them.

        The optional ``hand_labels`` has ``doc_id`` and a boolean column for any of the fault types. Hand labels
        override the votes, null means unlabeled, and conflicting labels for a document resolve to faulty. The sample
        is capped at ``sample_documents`` and ``sample_words``. A ``weak_share`` fraction of both limits is reserved for
        documents missing a hand label, so weak labels contribute however many hand labels there are. The remainder is
        filled with labeled documents first, then others in hash order. Training runs full epochs until it has completed
        ``passes`` epochs and seen ``least_visits`` examples. Duplicate rows each contribute votes, but are sampled
        once. If fitted on empty input, the classifier keeps every text that contains a word.

        Half of the abuse labels are also used to learn the top ``cue_words`` cues, in any language, for one labeling
        function. It abstains on that half to avoid label leakage, so EM evaluates it only on held-out documents.
        """
        word_lists = {"stop_words": stop_words(), "insults": insults, "cues": ()}
        read = partial(
            Signals, **{name: word_hashes(words) for name, words in word_lists.items()}
        )
        if hand_labels is not None and "abuse" in hand_labels.columns:
            read = partial(
                read, cues=_learn_cues(documents, hand_labels, read, cue_words)
            )
        texts = documents.select(
            "doc_id", xxhash64("doc_id", "text").alias("row"), "text"
        )
        votes_df = _with_hand_labels(
            _apply_labeling_functions(texts, read, labeling_functions),
            hand_labels,
            list(labeling_functions),
        )
        votes_df = stored(
            _mask_leaked_votes(votes_df, labeling_functions.get("abuse", ()))
        )
        label_models = {
            fault: _fit_label_model(votes_df, fault, len(lfs))
            for fault, lfs in labeling_functions.items()
        }

        sample = _sample_training_examples(
            votes_df,
            list(labeling_functions),
            sample_documents,
            sample_words,
            weak_share,
        )
        features_udf = make_text_udf(
            partial(_extract_features, read), "slots array<int>, values array<float>"
        )
        sampled_texts = texts.join(broadcast(sample.drop("doc_id")), "row")
        examples = (
            with_struct_fields(sampled_texts, features_udf("text"))
            .drop("text")
            .dropDuplicates(["row"])
        )

        def train(rows: pa.Table) -> pa.Table:
            return _train_scorers(
                label_models,
                partial(fit_scorer, passes=passes, least_visits=least_visits),
                rows,
            )

        weight_bytes = dict(
            examples.groupBy()
            .applyInArrow(train, "fault string, weights binary")
            .collect()
        )
        weights = {
            fault: np.frombuffer(
                weight_bytes.get(fault, bytes(4 * FEATURE_SLOTS)), np.float32
            )
            for fault in labeling_functions
        }
        return cls(read, label_models, weights)

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each fault's probability as ``<fault>_score``, ``quality_score`` (1 minus the maximum) and ``keep``.

        ``keep`` is true when the quality score is at least ``threshold``. Null texts and texts without words have
        quality 0. Existing columns with these names are replaced. Rows are scored independently, regardless of id.
        """
        read = self.read
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(
            dict(self.weights)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            signals = read(texts)
            features = signals.features()
            fault_scores = {
                f"{fault}_score": features.probabilities(weights)
                for fault, weights in broadcast_weights.value.items()
            }
            quality = np.where(
                signals.n_words > 0,
                1 - np.max(list(fault_scores.values()), axis=0),
                0.0,
            )
            return struct_of(
                quality_score=quality, keep=quality >= threshold, **fault_scores
            )

        score_fields = ", ".join(f"{fault}_score double" for fault in self.weights)
        return with_struct_fields(
            documents,
            make_text_udf(
                score_batch, f"quality_score double, keep boolean, {score_fields}"
            )("text"),
        )

    def select(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows with a quality score of at least ``threshold``, with their original columns unchanged."""
        wrapped = documents.select("text", struct("*").alias("document"))
        return self.score(wrapped, threshold).filter("keep").select("document.*")


def _in_cue_training_split() -> Column:
    return xxhash64("doc_id") % 2 == 0


def _learn_cues(
    documents: DataFrame, hand_labels: DataFrame, read: partial[Signals], limit: int
) -> np.ndarray:
    """Return the hashes of words associated with abuse in the training half of the labeled documents."""

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, doc_indices = read(batch["text"]).vocabularies()
        words, word_indices, counts = np.unique(
            words, return_inverse=True, return_counts=True
        )
        abusive_counts = np.bincount(
            word_indices[batch["abuse"].to_numpy(zero_copy_only=False)[doc_indices]],
            minlength=len(words),
        )
        return pa.record_batch(
            {"word": words.view(np.int64), "n": counts, "abusive": abusive_counts}
        )

    abuse_labels = stored(
        hand_labels.filter("abuse IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("abuse").alias("abuse"))
    )
    texts = (
        documents.select("doc_id", "text")
        .filter(_in_cue_training_split())
        .join(broadcast_if_small(abuse_labels), "doc_id")
    )
    counts = map_text_batches(texts, count_words, "word long, n long, abusive long")
    totals = counts.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("abusive").alias("abusive")
    )
    cues = totals.filter(
        f"abusive >= greatest({CUE_DOCUMENTS}, {CUE_SHARE} * n)"
    ).orderBy(desc("abusive"), "word")
    return cues.limit(limit).toArrow()["word"].to_numpy().view(np.uint64)


def _mask_leaked_votes(
    votes_df: DataFrame, lfs: Sequence[LabelingFunction]
) -> DataFrame:
    cue_lf_indices = [
        i for i, lf in enumerate(lfs) if lf.measure is Signals.learned_cues
    ]
    if not cue_lf_indices:
        return votes_df
    is_training_doc = _in_cue_training_split() & (col("abuse_known") != ABSTAIN)
    abstain = lit(ABSTAIN).cast("byte")
    masked_votes = transform(
        "abuse_votes",
        lambda vote, i: when(
            is_training_doc & i.isin(cue_lf_indices), abstain
        ).otherwise(vote),
    )
    return votes_df.withColumn("abuse_votes", masked_votes)


def _apply_labeling_functions(
    texts: DataFrame,
    read: partial[Signals],
    labeling_functions: Mapping[str, Sequence[LabelingFunction]],
) -> DataFrame:
    def compute_votes(batch: pa.Array) -> pa.Array:
        signals = read(batch)
        vote_columns = {
            f"{fault}_votes": pa.array(
                np.transpose([lf.vote(signals) for lf in lfs]).tolist(),
                pa.list_(pa.int8()),
            )
            for fault, lfs in labeling_functions.items()
        }
        return struct_of(n_words=signals.n_words, **vote_columns)

    schema = ", ".join(
        [
            "n_words long",
            *(f"{fault}_votes array<byte>" for fault in labeling_functions),
        ]
    )
    return (
        with_struct_fields(texts, make_text_udf(compute_votes, schema)("text"))
        .drop("text")
        .filter("n_words > 0")
    )


def _with_hand_labels(
    votes_df: DataFrame, hand_labels: DataFrame | None, faults: list[str]
) -> DataFrame:
    labeled_faults = [
        fault
        for fault in faults
        if hand_labels is not None and fault in hand_labels.columns
    ]
    label_columns = {f"{fault}_known": lit(ABSTAIN) for fault in faults}
    if labeled_faults:
        doc_labels = hand_labels.groupBy("doc_id").agg(
            *(F.max(fault).alias(fault) for fault in labeled_faults)
        )
        votes_df = votes_df.join(doc_labels, "doc_id", "left")
        for fault in labeled_faults:
            label_columns[f"{fault}_known"] = (
                when(col(fault), FAULTY).when(~col(fault), SOUND).otherwise(ABSTAIN)
            )
    return votes_df.withColumns(label_columns).drop(*labeled_faults)


def _fit_label_model(votes_df: DataFrame, fault: str, n_lfs: int) -> LabelModel:
    """Fit a label model on vote pattern counts. Votes take three values, so ``n_lfs`` bounds the rows collected."""
    patterns = sorted(
        votes_df.groupBy(f"{fault}_votes", f"{fault}_known").count().collect()
    )
    matrix = np.array(
        [[*votes, label, count] for votes, label, count in patterns], int
    ).reshape(-1, n_lfs + 2)
    return LabelModel.fit(matrix[:, :-2], matrix[:, -2], matrix[:, -1])


def _sample_training_examples(
    votes_df: DataFrame,
    faults: list[str],
    max_documents: int,
    max_words: int,
    weak_share: float,
) -> DataFrame:
    def take_within_limits(
        df: DataFrame, sort_key: Column, max_documents: int, max_words: int
    ) -> pa.Table:
        top_rows = (
            df.filter(col("n_words") <= max_words)
            .orderBy(sort_key, "row")
            .limit(max_documents)
            .toArrow()
        )
        return top_rows.filter(np.cumsum(top_rows["n_words"].to_numpy()) <= max_words)

    n_missing_labels = sum(
        (col(f"{fault}_known") == ABSTAIN).cast("int") for fault in faults
    )
    to_dataframe = partial(
        votes_df.sparkSession.createDataFrame, schema=votes_df.schema
    )
    weak_sample = take_within_limits(
        votes_df.filter(n_missing_labels > 0),
        -n_missing_labels,
        int(weak_share * max_documents),
        int(weak_share * max_words),
    )
    remaining_df = votes_df.join(
        broadcast(to_dataframe(weak_sample).select("row")), "row", "left_anti"
    ).select(votes_df.columns)
    main_sample = take_within_limits(
        remaining_df,
        n_missing_labels,
        max_documents - len(weak_sample),
        max_words - int(weak_sample["n_words"].to_numpy().sum()),
    )
    return (
        to_dataframe(weak_sample)
        .union(to_dataframe(main_sample))
        .dropDuplicates(["row"])
    )


def _extract_features(read: partial[Signals], texts: pa.Array) -> pa.Array:
    indices, values, offsets = read(texts).features()
    return struct_of(
        slots=pa.ListArray.from_arrays(offsets, indices),
        values=pa.ListArray.from_arrays(offsets, values),
    )


def _train_scorers(
    label_models: Mapping[str, LabelModel],
    fit_fn: partial[np.ndarray],
    examples: pa.Table,
) -> pa.Table:
    [examples] = examples.sort_by("row").combine_chunks().to_batches()
    indices, values = (
        examples[name].flatten().to_numpy() for name in ("slots", "values")
    )
    features = Features(
        indices, values, lengths_to_offsets(examples["slots"].value_lengths())
    )
    weights = []
    for fault, model in label_models.items():
        votes = (
            examples[f"{fault}_votes"].flatten().to_numpy().reshape(len(examples), -1)
        )
        hand_labels = examples[f"{fault}_known"].to_numpy()
        sample_weights = np.where(hand_labels == ABSTAIN, 1, HAND_LABEL_WEIGHT)
        targets = model.posterior(votes, hand_labels)
        weights.append(
            fit_fn(features, targets, sample_weights, dropout_rates()).tobytes()
        )
    return pa.table({"fault": list(label_models), "weights": weights})
