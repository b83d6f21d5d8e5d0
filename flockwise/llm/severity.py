"""Score toxicity severity with ordinal regression on the words and stems associated with toxic texts.

A feature contributes only to the extent that its count exceeds the baseline for non-toxic text of the same
length. Weights are non-negative, so benign words can never offset abusive ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from flockwise.functions.columns import column
from flockwise.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    release_memory,
    iter_text_slices,
    split_letters,
)
from flockwise.llm.expressions import with_struct_fields
from flockwise.llm.ordinal import (
    SparseMatrix,
    exceedance_probabilities,
    fit_ordinal_regression,
    score_gradients,
)
from flockwise.llm.steps import settled
from flockwise.sources.folders import create_scratch_folder

# A stem is a word prefix followed by "*". It matches inflected and misspelt forms.
STEM_LENGTHS = (4, 5, 6, 7)
# Thresholds for the initial fit: a feature's minimum lift in toxic over non-toxic texts, and its minimum
# likelihood-ratio (G-test) statistic, which corresponds to p < 0.0001.
MIN_LIFT = 4
MIN_EVIDENCE = 16
# Word occurrences are bursty, so a feature only counts once it exceeds this multiple of its non-toxic base rate.
BURST_ALLOWANCE = 10
# Fitting also evaluates common words and stems, whose many matches need more memory per text than scoring does.
FIT_SLICE_BYTES = 2 << 20
# Element types of the array columns in a stored slice. Each slice is one row.
SLICE_ARRAYS = {
    "vocabulary": "string",
    "codes": "int",
    "offsets": "long",
    "sizes": "long",
    "grades": "int",
}
# Spark decodes thousands of rows from a file per batch and these rows are large, so write only a few per file.
SLICES_AT_ONCE = 4
# Candidate features evaluated per pass over the texts. Every task holds the list, so larger sets take more passes.
SUSPECTS_PER_PASS = 250_000

# A slice of tokenized texts, with the byte length and grade of each text.
_GradedSlice = tuple[TokenizedTexts, np.ndarray, pa.Array]


@dataclass(frozen=True)
class SeverityModel:
    """Weights for ``features``, and the ``thresholds`` between the ascending ``grades``. Grade 0 is non-toxic.

    ``features`` maps each word or stem to its base rate, in occurrences per byte of non-toxic text.
    """

    features: dict[str, float]
    weights: tuple[float, ...]
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        matrix = _build_feature_matrix(
            split_letters(texts), pc.binary_length(texts).to_numpy(), self.features
        )
        scores = matrix.times(np.array(self.weights))
        return -np.diff(
            exceedance_probabilities(scores, np.array(self.thresholds)),
            prepend=1,
            append=0,
        )


@dataclass(frozen=True)
class _ScoredFeature:
    feature: str
    rate: float
    pull: float


def fit_severity(
    training_data: DataFrame,
    text_col: str = "text",
    grade_col: str = "grade",
    max_rows: int = 200_000,
    features_per_step: int = 5_000,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit a severity model on texts with integer grades, where 0 is non-toxic and higher is more severe.

    At most ``max_rows`` rows are sampled by text hash, and all of their words and stems are considered.
    Statistically significant features are fitted first, along with the thresholds, and then frozen. Otherwise,
    words that appear in a few toxic texts by chance would absorb their weight. The remaining features are fitted
    to the residual and selected by the L1 ``penalty``. Each fit uses a working set of features: Spark evaluates
    all features outside it and adds up to ``features_per_step``, until no gradient exceeds the penalty.

    Rows with a null text or grade are dropped. With only one distinct grade the model always predicts that
    grade, and with none it predicts 0.
    """
    rows = training_data.select(
        column(text_col).alias("text"), column(grade_col).cast("int").alias("grade")
    ).dropna()
    texts = _sample_by_text_hash(settled(rows, "graded-texts"), max_rows)
    sample = _materialise_word_slices(texts)
    candidates = _find_candidate_features(sample)
    if candidates is None:
        return _fit_features(texts, {}, penalty)
    significant = candidates.filter(
        col("is_enriched") & (col("evidence") >= MIN_EVIDENCE)
    )
    initial_features = significant.orderBy(desc("evidence"), "feature").limit(
        features_per_step
    )
    # Unfrozen thresholds amplify rounding error to the sixth digit, so this fit alone keeps the input row order.
    model = base_model = _fit_features(
        texts, {row.feature: row.rate for row in initial_features.collect()}, penalty
    )
    features = dict(base_model.features)
    while len(model.grades) > 1:
        selected = []
        for screened in _screen_features(sample, candidates, model, penalty):
            new_features = {
                feature: rate
                for feature, rate in screened.items()
                if feature not in features
            }
            # Include features above half the penalty, as they would often exceed it after the next fit.
            selected += _select_top_features(
                sample, new_features, model, penalty / 2, features_per_step
            )
            selected = sorted(
                selected, key=lambda scored: (-scored.pull, scored.feature)
            )[:features_per_step]
        if not selected or selected[0].pull <= penalty:
            break
        features |= {scored.feature: scored.rate for scored in selected}
        model = _fit_features(sample, features, penalty, base_model)
    return model


def _fit_features(
    sample: DataFrame,
    features: Mapping[str, float],
    penalty: float,
    base_model: SeverityModel | None = None,
) -> SeverityModel:
    """Fit on ``features``, freezing the weights and thresholds of ``base_model``, whose features must come first."""
    encoded = sample.mapInArrow(
        lambda batches: _encode_features(batches, features),
        "grade int, columns array<int>, values array<double>",
    )
    frozen_params = (base_model.weights, base_model.thresholds) if base_model else None
    grades, weights, thresholds = fit_ordinal_regression(
        encoded, len(features), penalty, frozen_params
    )
    active_weights = {
        feature: weight
        for feature, weight in zip(features, weights.tolist())
        if weight > 0
    }
    rates = {feature: features[feature] for feature in active_weights}
    return SeverityModel(
        rates,
        tuple(active_weights.values()),
        tuple(grades) or (0,),
        tuple(thresholds.tolist()),
    )


def score_severity(
    documents: DataFrame, model: SeverityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``severity`` (the expected grade), the most likely ``grade``, ``toxic_probability`` and ``toxic``.

    A text is toxic if the probability of a grade above 0 is at least 0.5. Ties between grades resolve to the
    lowest. Long texts are not truncated, and null and empty texts score like any text with no matching features.
    All rows are preserved, including duplicates, and existing columns with the output names are replaced.
    """

    @arrow_udf("severity double, grade int, toxic_probability double, toxic boolean")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grades = np.array(model.grades, np.int32)
        for texts in (
            text_slice for batch in batches for text_slice in iter_text_slices(batch)
        ):
            grade_probs = model.probabilities(texts)
            toxic_prob = grade_probs @ (grades > 0)
            fields = [
                grade_probs @ grades,
                grades[grade_probs.argmax(axis=1)],
                toxic_prob,
                toxic_prob >= 0.5,
            ]
            yield pa.StructArray.from_arrays(
                fields, ["severity", "grade", "toxic_probability", "toxic"]
            )

    return with_struct_fields(documents, score(column(text_col)))


def _sample_by_text_hash(rows: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest text hashes. Only hashes are sorted, so texts are not shuffled."""
    if rows.count() <= limit:
        return rows
    lowest_hashes = (
        rows.select(xxhash64("text").alias("draw")).orderBy("draw").limit(limit + 1)
    )
    return rows.filter(
        xxhash64("text") < lowest_hashes.select(F.max("draw")).first()[0]
    )


def _materialise_word_slices(rows: DataFrame) -> DataFrame:
    """Write graded texts as tokenized slices, ``(is_toxic, *SLICE_ARRAYS)``, for reuse across fitting passes.

    Tokenization costs more than any other work in a pass.
    """

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["grade"].to_numpy() > 0
            for label in (True, False):
                for words, sizes, grades in _tokenize_slices(
                    batch.filter(is_toxic == label)
                ):
                    arrays = (
                        words.vocabulary,
                        words.codes,
                        words.offsets,
                        sizes.astype(np.int64),
                        grades,
                    )
                    list_arrays = [
                        pa.ListArray.from_arrays([0, len(array)], array)
                        for array in arrays
                    ]
                    yield pa.record_batch(
                        [[label], *list_arrays], ["is_toxic", *SLICE_ARRAYS]
                    )
        release_memory()

    schema = ", ".join(
        [
            "is_toxic boolean",
            *[
                f"{name} array<{element_type}>"
                for name, element_type in SLICE_ARRAYS.items()
            ],
        ]
    )
    path = f"{create_scratch_folder(rows.sparkSession, 'graded-words')}/rows"
    # The words are already dictionary-encoded.
    options = {"maxRecordsPerFile": SLICES_AT_ONCE, "parquet.enable.dictionary": False}
    rows.mapInArrow(tokenize, schema).write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def _find_candidate_features(sample: DataFrame) -> DataFrame | None:
    """Return all features of toxic texts with their G-test statistic and base rate, or None if a class is missing.

    Weights are non-negative, so a feature that occurs only in non-toxic texts would always get zero weight.
    """
    sizes = sample.select("is_toxic", explode("sizes").alias("size"))
    toxic_bytes, total_bytes = sizes.select(
        F.sum(when(col("is_toxic"), col("size"))), F.sum("size")
    ).first()
    if not toxic_bytes or toxic_bytes == total_bytes:
        return None
    toxic_share = toxic_bytes / total_bytes
    grouped_counts = sample.mapInArrow(
        _count_features, "feature string, toxic long, harmless long"
    ).groupBy("feature")
    n_toxic = F.sum("toxic")
    n_non_toxic = F.sum("harmless")

    def g_test_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0,
            2 * count * log(count / ((n_toxic + n_non_toxic) * expected_share)),
        ).otherwise(0.0)

    feature_stats = grouped_counts.agg(
        (
            g_test_term(n_toxic, toxic_share)
            + g_test_term(n_non_toxic, 1 - toxic_share)
        ).alias("evidence"),
        (n_toxic / toxic_share >= MIN_LIFT * n_non_toxic / (1 - toxic_share)).alias(
            "is_enriched"
        ),
        (n_non_toxic / (total_bytes - toxic_bytes)).alias("rate"),
        n_toxic.alias("n_toxic"),
    )
    return settled(feature_stats.filter("n_toxic > 0"), "toxic-features")


def _screen_features(
    sample: DataFrame, candidates: DataFrame, model: SeverityModel, penalty: float
) -> Iterator[dict[str, float]]:
    """Yield the features whose gradient may exceed the penalty, with their base rates.

    The log-likelihood gradient for each weight (``pull``) is bounded from above using only the toxic texts. The
    bound ignores negative contributions and the burst allowance, so there are no false negatives. Features are
    yielded in batches of about ``SUSPECTS_PER_PASS``.
    """

    def compute_upper_bounds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, sizes, grades in _iter_graded_slices(batches):
            scores = _build_feature_matrix(words, sizes, model.features).times(
                np.array(model.weights)
            )
            positive_gradients = np.maximum(
                _compute_gradients(model, scores, grades), 0
            )
            flat_indices, counts = np.unique_counts(
                words.codes * np.int64(len(sizes))
                + offsets_to_parent_indices(words.offsets)
            )
            word_bounds = np.bincount(
                flat_indices // len(sizes),
                positive_gradients[flat_indices % len(sizes)] * np.log2(1 + counts),
            )
            for terms in _iter_words_and_stems(words.vocabulary):
                term_bounds = pa.table(
                    {"feature": terms, "pull": word_bounds.astype(float)}
                ).drop_null()
                sums = term_bounds.group_by("feature", use_threads=False).aggregate(
                    [("pull", "sum")]
                )
                yield from pa.table(
                    {"feature": sums["feature"], "pull": sums["pull_sum"]}
                ).to_batches()
        release_memory()

    grouped_bounds = (
        sample.filter("is_toxic")
        .mapInArrow(compute_upper_bounds, "feature string, pull double")
        .groupBy("feature")
    )
    above_penalty = grouped_bounds.agg(F.sum("pull").alias("pull")).filter(
        col("pull") > penalty
    )
    screened = settled(
        candidates.join(above_penalty.hint("shuffle_hash"), "feature").select(
            "feature", "rate"
        ),
        "suspects",
    )
    n_batches = math.ceil(screened.count() / SUSPECTS_PER_PASS)
    for batch_index in range(n_batches):
        feature_batch = screened.filter(
            pmod(xxhash64("feature"), lit(n_batches)) == batch_index
        ).toArrow()
        yield dict(
            sorted(
                zip(
                    feature_batch["feature"].to_pylist(),
                    feature_batch["rate"].to_pylist(),
                )
            )
        )


def _select_top_features(
    sample: DataFrame,
    new_features: dict[str, float],
    model: SeverityModel,
    min_gradient: float,
    count: int,
) -> list[_ScoredFeature]:
    """Return up to ``count`` new features with the largest gradients over all texts, each above ``min_gradient``."""
    if not new_features:
        return []
    features = new_features | model.features
    weights = np.concatenate([np.zeros(len(new_features)), model.weights])

    def sum_gradients(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(features))
        for words, sizes, grades in _iter_graded_slices(batches):
            matrix = _build_feature_matrix(words, sizes, features)
            total += matrix.transposed_times(
                _compute_gradients(model, matrix.times(weights), grades)
            )
        indices = np.flatnonzero(total[: len(features) - len(model.features)])
        yield pa.record_batch([indices, total[indices]], ["place", "pull"])
        release_memory()

    gradients = (
        sample.mapInArrow(sum_gradients, "place long, pull double")
        .groupBy("place")
        .agg(F.sum("pull").alias("pull"))
    )
    top_rows = (
        gradients.filter(col("pull") > min_gradient)
        .orderBy(desc("pull"), "place")
        .limit(count)
        .collect()
    )
    names = list(new_features)
    return [
        _ScoredFeature(names[row.place], new_features[names[row.place]], row.pull)
        for row in top_rows
    ]


def _compute_gradients(
    model: SeverityModel, scores: np.ndarray, grades: pa.Array
) -> np.ndarray:
    return score_gradients(
        scores,
        np.searchsorted(model.grades, grades.to_numpy()),
        np.array(model.thresholds),
    )


def _iter_graded_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[_GradedSlice]:
    """Yield tokenized slices from either raw graded texts or the output of ``_materialise_word_slices``."""
    for batch in batches:
        yield from (
            _tokenize_slices(batch)
            if "text" in batch.column_names
            else _read_stored_slices(batch)
        )


def _tokenize_slices(batch: pa.RecordBatch) -> Iterator[_GradedSlice]:
    offset = 0
    for texts in iter_text_slices(batch["text"], FIT_SLICE_BYTES):
        yield split_letters(texts), pc.binary_length(texts).to_numpy(), batch["grade"][
            offset : offset + len(texts)
        ]
        offset += len(texts)


def _read_stored_slices(batch: pa.RecordBatch) -> Iterator[_GradedSlice]:
    for row_index in range(len(batch)):
        vocabulary, codes, offsets, sizes, grades = (
            batch[name][row_index].values for name in SLICE_ARRAYS
        )
        yield TokenizedTexts(
            vocabulary, codes.to_numpy(), offsets.to_numpy()
        ), sizes.to_numpy(), grades


def _iter_words_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length. A stem is null where the word is too short."""
    words = vocabulary.cast(pa.string())
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word once per text, so that repetition within one text cannot make a word significant."""

    def count_document_frequencies(words: TokenizedTexts, grades: pa.Array) -> pa.Table:
        word_text_pairs = np.unique_counts(
            words.codes * np.int64(len(grades))
            + offsets_to_parent_indices(words.offsets)
        ).values
        counts = np.bincount(word_text_pairs // len(grades))
        is_toxic = grades[0].as_py() > 0
        return pa.table(
            {
                "feature": words.vocabulary,
                "toxic": counts * is_toxic,
                "harmless": counts * (not is_toxic),
            }
        )

    def sum_by_feature(counts: pa.Table) -> pa.Table:
        sums = counts.group_by("feature", use_threads=False).aggregate(
            [("toxic", "sum"), ("harmless", "sum")]
        )
        return pa.table(
            {
                "feature": sums["feature"],
                "toxic": sums["toxic_sum"],
                "harmless": sums["harmless_sum"],
            }
        )

    for tables in batched(
        (
            count_document_frequencies(words, grades)
            for words, _, grades in _iter_graded_slices(batches)
        ),
        SLICES_AT_ONCE,
    ):
        word_counts = sum_by_feature(pa.concat_tables(tables))
        for terms in _iter_words_and_stems(word_counts["feature"].combine_chunks()):
            yield from sum_by_feature(
                word_counts.set_column(0, "feature", terms).drop_null()
            ).to_batches()


def _build_feature_matrix(
    words: TokenizedTexts, sizes: np.ndarray, features: Mapping[str, float]
) -> SparseMatrix:
    """Build a sparse matrix with one row per text. Values are log ratios of counts to their non-toxic baselines."""
    feature_names = pa.array(list(features), pa.string())
    n_columns = max(len(features), 1)
    text_indices = offsets_to_parent_indices(words.offsets)
    flat_indices = []
    for terms in _iter_words_and_stems(words.vocabulary):
        feature_indices = (
            pc.index_in(terms, value_set=feature_names)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        matches = np.flatnonzero(feature_indices >= 0)
        flat_indices.append(
            text_indices[matches] * n_columns + feature_indices[matches]
        )
    unique_indices, counts = np.unique_counts(np.concatenate(flat_indices))
    rows, columns = np.divmod(unique_indices, n_columns)
    baseline = (
        BURST_ALLOWANCE * sizes[rows] * np.array(list(features.values()))[columns]
    )
    values = np.log2((1 + counts) / (1 + baseline))
    above_baseline = counts > baseline
    return SparseMatrix(
        rows[above_baseline],
        columns[above_baseline],
        values[above_baseline],
        (len(sizes), len(features)),
    )


def _encode_features(
    batches: Iterable[pa.RecordBatch], features: Mapping[str, float]
) -> Iterator[pa.RecordBatch]:
    for words, sizes, grades in _iter_graded_slices(batches):
        matrix = _build_feature_matrix(words, sizes, features)
        offsets = pa.array(
            lengths_to_offsets(np.bincount(matrix.rows, minlength=len(sizes))),
            pa.int32(),
        )
        arrays = matrix.columns.astype(np.int32), matrix.values
        list_arrays = [pa.ListArray.from_arrays(offsets, array) for array in arrays]
        yield pa.record_batch([grades, *list_arrays], ["grade", "columns", "values"])
