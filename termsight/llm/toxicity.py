"""Toxicity detection using a support vector machine with a subsequence string kernel and Nyström landmarks.

The SVM is trained on labelled sentences. A sentence's margin is the maximum over its one- and two-word windows (the
multiple-instance SVM of Andrews et al., 2002), and a document's margin is the maximum over its sentences, so harmless
surrounding text never dilutes an insult. Training alternates between finding each sentence's top-scoring window in
Spark and refitting the SVM on those windows. There is no built-in word list.

The kernel tolerates characters and spaces inserted into an insult, but treats windows as unrelated unless their
first and last letters match. Ordinary words that only contain an insult or share its prefix are therefore not flagged.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, explode, expr, split

from termsight.llm.labelled import EXAMPLES_PER_CLASS, labelled_sample
from termsight.llm.string_kernel import Landmarks, fit_svm, inner_products, upper_bounds
from termsight.llm.tasks import (
    CACHE_SLICE_BYTES,
    WorkerLocal,
    map_slices,
    iter_slices,
    to_string_list,
    make_struct_array,
)
from termsight.llm.text_windows import (
    normalize_text,
    build_boundary_mask,
    extract_windows,
)
from termsight.operators.joins import with_group_totals
from termsight.runtime import stage

N_LANDMARKS = 768
MAX_TOXIC_WINDOWS = 1_000
MAX_CLEAN_WINDOWS = 10_000
CLEAN_WINDOWS_PER_PASS = 1_000
MAX_PASSES = 30
SAFE_MARGIN = -0.5
# Training is seeded with windows whose odds, toxic examples / (clean examples + 1), are at least this value.
MIN_ODDS = 4
MAX_GUESSES = 50_000
# A false positive drops a whole document, while a missed insult is rarely the only one in its document.
FALSE_ALARM_COST = 16
# Scale factor that converts a margin to log odds.
LOG_ODDS_PER_MARGIN = 4.0
# Windows at least this long tolerate two inserted characters and need two changes to count as a different word.
LONG_WINDOW = 8
# Margins within this fraction of the distance from the bias to the decision threshold are clamped to one value.
CLEAN_SHARE_THRESHOLD = 1 / 8

_SENTENCE_END = r"(?<=[.!?])\s+|\n"
_VARIANTS_PER_KIND = 12
# Upper bounds are inflated by this fraction so that rounding never puts them below the margin.
_ROUNDING_TOLERANCE = 1e-9
# Per-letter augmentation templates. Inserting one character before a letter is an obfuscation. Deleting or replacing
# the letter, or inserting a whole syllable before it, produces a different word (a hard negative).
_OBFUSCATION_FORMAT = "*{}"
_HARD_NEGATIVE_FORMATS = ("", "*", "***{}")


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM in which a window's margin is ``bias`` plus the weighted sum of its kernels with the landmarks."""

    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0

    @property
    def floor(self) -> float:
        """The minimum reported margin. It is on the same side of the threshold as the bias, so no prediction flips."""
        return max(self.bias, self.bias * (1 - CLEAN_SHARE_THRESHOLD))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = EXAMPLES_PER_CLASS,
    max_toxic_windows: int = MAX_TOXIC_WINDOWS,
    max_clean_windows: int = MAX_CLEAN_WINDOWS,
) -> ToxicityModel:
    """Train a model from ``labels`` (``doc_id``, ``toxic``), sampling at most ``per_class`` documents per class."""
    sentences = labelled_sentences(labelled_sample(docs, labels, "toxic", per_class))
    return fit_on_sentences(
        sentences, N_LANDMARKS, max_toxic_windows, max_clean_windows
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1, and ``predicted``, which is 1 if the score is at least 0.5 and 0 otherwise.

    The score depends only on the text's windows, all of which are considered. Clearly clean texts, null texts and
    texts without letters get the score of the model's ``floor``. Duplicate rows get equal scores, empty input produces
    empty output, and existing columns with either name are overwritten.
    """
    margin = _worst_window_by_model(
        docs.sparkSession, model, normalize_text(), model.floor
    )["margin"]
    scored_df = docs.withColumn("score", 1 / (1 + exp(-LOG_ODDS_PER_MARGIN * margin)))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_non_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that ``score_toxicity`` predicts as non-toxic, unchanged. Rows with margin 0 are dropped."""
    return docs.filter(
        _worst_window_by_model(docs.sparkSession, model, normalize_text(), model.floor)[
            "margin"
        ]
        < 0
    )


def labelled_sentences(examples: DataFrame) -> DataFrame:
    """Split documents (``doc_id``, ``text``, ``label``) into labelled sentences (``text``, ``label``).

    All sentences in a clean document are labelled clean. A sentence in a toxic document is labelled toxic if its odds
    are positive and at least half the document's maximum. The rest are dropped because their labels are unknown.
    """
    docs = stage(examples.select("doc_id", "label", normalize_text().alias("text")))
    sentences = docs.withColumn("text", explode(split("text", _SENTENCE_END)))
    odds = _worst_window_by_odds(docs)["margin"]
    candidates_df = stage(
        sentences.filter("label = 1").withColumn("odds", odds).filter("odds > 0")
    )
    toxic_df = with_group_totals(
        candidates_df, ["doc_id"], F.max("odds").alias("best")
    ).filter("odds >= best / 2")
    return (
        sentences.filter("label = 0")
        .select("text", "label")
        .union(toxic_df.select("text", "label"))
    )


def fit_on_sentences(
    sentences: DataFrame,
    n_landmarks: int = N_LANDMARKS,
    max_toxic_windows: int = MAX_TOXIC_WINDOWS,
    max_clean_windows: int = MAX_CLEAN_WINDOWS,
) -> ToxicityModel:
    """Fit the SVM on sentences with ``text`` and a ``label`` of 0 or 1.

    Each pass scores all sentences and aggregates those with the same top window into one example, weighted by their
    count. The training set is capped at the ``max_toxic_windows`` most frequent top windows of toxic sentences, plus
    up to ``max_clean_windows`` hard negatives mined across all passes. Training converges when toxic sentences yield
    no new top windows and no new clean window is close to being flagged. If no window distinguishes the two classes,
    the model predicts everything as non-toxic.
    """
    sentences = stage(
        sentences.filter("label IN (0, 1)").select(
            "label", normalize_text().alias("text")
        )
    )
    model, top_window, seen, clean_counts = (
        ToxicityModel(),
        _worst_window_by_odds(sentences),
        set(),
        {},
    )
    for _ in range(MAX_PASSES):
        top_windows_df = stage(
            sentences.select("label", top_window.alias("worst"))
            .groupBy("label", "worst")
            .count()
        )
        top_windows_df = top_windows_df.select(
            "label", "worst.*", col("count").alias("n_sentences")
        )
        ranked_toxic_df = top_windows_df.filter("label = 1 AND window <> ''").orderBy(
            desc("n_sentences"), "window"
        )
        toxic_counts = {
            row.window: row.n_sentences
            for row in ranked_toxic_df.take(max_toxic_windows)
        }
        max_new = min(CLEAN_WINDOWS_PER_PASS, max_clean_windows - len(clean_counts))
        hard_negatives = (
            top_windows_df.filter("label = 0")
            .orderBy(desc("margin"), "window")
            .take(len(clean_counts) + max_new)
        )
        new_negatives = [
            row for row in hard_negatives if row.window not in clean_counts
        ][:max_new]
        if (
            not toxic_counts
            or toxic_counts.keys() <= seen
            and all(row.margin <= SAFE_MARGIN for row in new_negatives)
        ):
            return model
        seen |= toxic_counts.keys()
        clean_counts |= {row.window: row.n_sentences for row in new_negatives}
        model = _fit_on_windows(toxic_counts, clean_counts, n_landmarks)
        top_window = _worst_window_by_model(
            sentences.sparkSession, model, col("text"), model.bias
        )
    raise RuntimeError(f"the deciding windows did not settle in {MAX_PASSES} passes")


def _fit_on_windows(
    toxic_counts: dict[str, int], clean_counts: dict[str, int], n_landmarks: int
) -> ToxicityModel:
    """Fit the SVM, augmenting the top toxic windows with hard negatives and, if never seen as clean, obfuscations."""
    top_toxic = list(toxic_counts)[: max(n_landmarks // 4, 1)]
    examples = [
        *toxic_counts.items(),
        *((window, -FALSE_ALARM_COST * n) for window, n in clean_counts.items()),
    ]
    hard_negatives = []
    for window in top_toxic:
        obfuscations = (
            []
            if window in clean_counts
            else _generate_variants(window, _OBFUSCATION_FORMAT)
        )
        negatives = [
            variant
            for template in _HARD_NEGATIVE_FORMATS
            for variant in _generate_variants(window, template)
            if variant not in toxic_counts
        ]
        examples += [
            (variant, toxic_counts[window] / len(obfuscations))
            for variant in obfuscations
        ]
        examples += [
            (variant, -toxic_counts[window] / len(negatives)) for variant in negatives
        ]
        hard_negatives += negatives
    landmarks = Landmarks(
        list(
            dict.fromkeys(
                [*top_toxic, *hard_negatives[: n_landmarks // 4], *clean_counts]
            )
        )[:n_landmarks]
    )
    windows, costs = zip(*examples)
    coefficients, bias = fit_svm(
        landmarks, list(windows), np.sign(costs), np.abs(costs)
    )
    return ToxicityModel(tuple(landmarks.words), tuple(coefficients.tolist()), bias)


def _generate_variants(window: str, template: str) -> list[str]:
    """Return evenly sampled variants with ``template`` applied to one inner letter, or up to two in a long window."""
    positions = range(1, len(window) - ("{}" not in template))
    choices = list(
        combinations(
            positions,
            2 if len(window) >= LONG_WINDOW and template.count("*") < 2 else 1,
        )
    )
    return [
        "".join(
            template.format(letter) if i in selected else letter
            for i, letter in enumerate(window)
        )
        for selected in choices[:: len(choices) // _VARIANTS_PER_KIND + 1]
    ]


def _worst_window_by_odds(examples: DataFrame) -> Column:
    """Return the top window of ``text``, ranked by initial odds estimated from the examples' ``text`` and ``label``."""

    def count_texts_per_window(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            text_indices, windows = extract_windows(batch["text"])
            occurrences = pa.table(
                {
                    "window": windows,
                    "label": batch["label"].take(text_indices),
                    "owner": text_indices,
                }
            )
            counts = occurrences.group_by(
                ["window", "label"], use_threads=False
            ).aggregate([("owner", "count_distinct")])
            yield from counts.rename_columns(["window", "label", "n"]).to_batches()

    labelled_df = examples.select(col("label").cast("int"), "text")
    texts_df = labelled_df.filter("label = 0").union(
        labelled_df.filter("label = 1").distinct()
    )
    class_counts = dict(texts_df.groupBy("label").count().collect())
    # Correct for class imbalance: when toxic examples are the majority, ordinary words also occur more often in them.
    class_weight = min(1.0, class_counts.get(0, 0) / class_counts.get(1, 1))
    odds = expr(
        f"{class_weight}D * sum(n * label) / (sum(n * (1 - label)) + 1) AS odds"
    )
    odds_df = (
        texts_df.mapInArrow(
            count_texts_per_window, "window string, label int, n bigint"
        )
        .groupBy("window")
        .agg(odds)
    )
    seed_odds = dict(
        odds_df.filter(col("odds") >= MIN_ODDS)
        .orderBy(desc("odds"), "window")
        .take(MAX_GUESSES)
    )
    return _worst_window(
        WorkerLocal(examples.sparkSession, _Scorer.of_table, seed_odds), col("text")
    )


def _worst_window_by_model(
    spark: SparkSession, model: ToxicityModel, text: Column, floor: float
) -> Column:
    scorer = WorkerLocal(
        spark, _Scorer.of_model, model.landmarks, model.coefficients, model.bias, floor
    )
    return _worst_window(scorer, text)


def _worst_window(scorer: WorkerLocal, text: Column) -> Column:
    return map_slices(
        text,
        lambda texts: scorer.get().worst(texts),
        "margin double, window string",
        CACHE_SLICE_BYTES,
    )


@dataclass(frozen=True)
class _Scorer:
    """Window scorer: ``margins`` computes exact scores and ``bounds`` computes cheaper upper bounds.

    Only windows that match the ``outlines`` boundary mask can score above ``floor``.
    """

    margins: Callable[[list[str]], np.ndarray]
    bounds: Callable[[list[str]], np.ndarray]
    outlines: np.ndarray
    floor: float

    @classmethod
    def of_table(cls, table: dict[str, float]) -> "_Scorer":
        def look_up_scores(windows: list[str]) -> np.ndarray:
            return np.array([table.get(window, 0.0) for window in windows])

        return cls(look_up_scores, look_up_scores, build_boundary_mask(table), 0.0)

    @classmethod
    def of_model(
        cls,
        words: tuple[str, ...],
        coefficients: tuple[float, ...],
        bias: float,
        floor: float,
    ) -> "_Scorer":
        weights = Landmarks(list(words) or [""]).collapsed(
            np.array(coefficients or [0.0])
        )
        return cls(
            lambda windows: inner_products(windows, weights) + bias,
            lambda windows: upper_bounds(windows, weights) * (1 + _ROUNDING_TOLERANCE)
            + bias,
            build_boundary_mask(
                word
                for word, coefficient in zip(words, coefficients)
                if coefficient > 0
            ),
            floor,
        )

    def worst(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's maximum margin and its window (the shortest on ties, or an empty string at the floor).

        The window with the highest upper bound in each text is scored first. Any other window whose bound is below
        that margin is pruned.
        """
        text_indices, windows = extract_windows(texts, self.outlines)
        encoded = windows.dictionary_encode()
        ids = encoded.indices.to_numpy()
        bounds = self.bounds(to_string_list(encoded.dictionary))[ids]
        text_indices, ids, bounds = (
            values[bounds > self.floor] for values in (text_indices, ids, bounds)
        )

        def max_per_text(values: np.ndarray) -> np.ndarray:
            maxima = np.full(len(texts), self.floor)
            np.maximum.at(maxima, text_indices, values)
            return maxima[text_indices]

        margins = np.full(len(encoded.dictionary), self.floor)
        top_ids = np.unique(ids[bounds == max_per_text(bounds)])
        margins[top_ids] = self.margins(
            to_string_list(encoded.dictionary.take(top_ids))
        )
        is_candidate = bounds >= max_per_text(margins[ids])
        remaining_ids = np.setdiff1d(ids[is_candidate], top_ids)
        margins[remaining_ids] = self.margins(
            to_string_list(encoded.dictionary.take(remaining_ids))
        )
        scored_ids, window_indices = np.unique(ids[is_candidate], return_inverse=True)
        return self._best(
            len(texts),
            text_indices[is_candidate],
            window_indices,
            encoded.dictionary.take(scored_ids),
            margins[scored_ids],
        )

    def _best(
        self,
        n_texts: int,
        text_indices: np.ndarray,
        window_indices: np.ndarray,
        windows: pa.Array,
        margins: np.ndarray,
    ) -> pa.StructArray:
        """Select the top window per text, where text ``text_indices[i]`` contains ``windows[window_indices[i]]``."""
        candidates = pa.concat_arrays([windows, pa.array([""])])
        margins = np.append(margins, self.floor)
        sort_keys = pa.table(
            {
                "margin": -margins,
                "size": pc.binary_length(candidates),
                "window": candidates,
            }
        )
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        ).to_numpy()
        ranks = np.argsort(order)
        best_ranks = np.full(n_texts, ranks[-1])
        np.minimum.at(best_ranks, text_indices, ranks[window_indices])
        return make_struct_array(
            margin=margins[order[best_ranks]], window=candidates.take(order[best_ranks])
        )
