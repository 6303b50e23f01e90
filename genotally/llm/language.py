"""Word-based language identification with backoff to character n-grams.

A word in the vocabulary of any language is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean over its known n-grams, using the largest n with a match
(Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification", 2016).

Words are lower-cased runs of letters. A run longer than 32 characters, as in scripts without
spaces, is split into several words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    log,
    rint,
    sequence,
    when,
)

from genotally.errors import InputError
from genotally.llm.columns import unique_column_name
from genotally.llm.words import Words, map_text_batches, split_text_batches
from genotally.llm.workspace import Workspace
from genotally.runtime.broadcasts import (
    LIMIT_SETTING,
    broadcast_if_small,
    fits_broadcast,
)
from genotally.runtime.cells import Cells
from genotally.runtime.memory import releasing

UNDETERMINED = "und"

_MAX_WORD_LENGTH = 32
_WHOLE_WORD_N = 0
_UNSEEN_DISCOUNT = 10
# Gains are rounded to multiples of 1/1024 so that their sums do not depend on summation order.
_GAIN_SCALE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model returned by `fit_language_model`.

    `features[n]` holds n-grams and `features[0]` holds whole words. Each table has the columns
    `feature`, `language` (an index into `languages`) and `gain` (the log ratio of the feature's
    frequency in that language to the frequency assumed for an unseen feature).
    """

    languages: list[str]
    features: list[pa.Table]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its normalized per-word likelihood."""
        labels = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        if self.languages:
            words = _extract_alphabetic_words(texts)
            totals = np.array(
                [words.total(gains) for gains in self._word_gains(words.distinct)]
            )
            has_words = words.counts > 0
            means = totals[:, has_words] / words.counts[has_words]
            labels[has_words] = np.array(self.languages, dtype=object)[
                means.argmax(axis=0)
            ]
            scores[has_words] = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        fields = {"lang_pred": pa.array(labels, pa.string()), "score": scores}
        return pa.record_batch(fields).to_struct_array()

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return the gain matrix, with one row per language and one column per word."""
        gains = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for n in _WHOLE_WORD_N, *range(len(self.features) - 1, 0, -1):
            if not len(unscored):
                break
            word_indices, features = _extract_ngrams(words.take(unscored), n)
            queries = pa.table(
                {"place": np.arange(len(word_indices)), "feature": features}
            )
            matches = queries.join(
                self.features[n], "feature", join_type="inner", use_threads=False
            )
            position, language, gain = (
                matches[c].to_numpy() for c in ("place", "language", "gain")
            )
            np.add.at(gains, (language, unscored[word_indices[position]]), gain)
            is_known = np.bincount(position, minlength=len(word_indices)) > 0
            n_known = np.bincount(word_indices[is_known], minlength=len(unscored))
            gains[:, unscored] /= np.maximum(n_known, 1)
            unscored = unscored[n_known == 0]
        return gains


def fit_language_model(
    labelled: DataFrame, longest_gram: int = 5, min_frequency: float = 1e-5
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of each full `text`, grouped by `lang`.

    The model keeps features whose relative frequency, per language and n-gram size, is at least
    `min_frequency`. It therefore has at most `(longest_gram + 1) / min_frequency` entries per
    language, regardless of corpus size. Rows with no label or no letters are skipped, and duplicate
    rows are all counted. If no row is usable, the model has no languages. Other columns are ignored.
    """
    if longest_gram < 1 or not 0 < min_frequency < 1:
        raise InputError(
            "longest_gram must be at least 1, and min_frequency between 0 and 1"
        )
    texts = labelled.where(col("lang").isNotNull()).select("lang", "text")
    with Workspace(labelled.sparkSession) as workspace:
        partial_counts = texts.mapInArrow(
            _count_words, "lang string, word string, count long"
        )
        word_counts = partial_counts.groupBy("lang", "word").agg(
            F.sum("count").alias("count")
        )
        counts = workspace.store(_count_features(word_counts, longest_gram))
        totals = workspace.store(
            counts.groupBy("lang", "n").agg(F.sum("count").alias("total"))
        )
        frequency_ratio = col("count") / col("total") / min_frequency
        gain = rint(log(frequency_ratio * _UNSEEN_DISCOUNT) * _GAIN_SCALE) / _GAIN_SCALE
        frequent_features = (
            counts.join(broadcast_if_small(totals), ["lang", "n"])
            .where(frequency_ratio >= 1)
            .select("n", "feature", "lang", gain.alias("gain"))
        )
        if not fits_broadcast(frequent_features):
            raise InputError(
                f"The model is too large: raise min_frequency or {LIMIT_SETTING}"
            )
        entries = frequent_features.toArrow()
    languages = pc.unique(entries["lang"]).sort()
    entries = entries.append_column("language", pc.index_in(entries["lang"], languages))
    by_length = [entries.filter(pc.field("n") == n) for n in range(longest_gram + 1)]
    features = [
        table.drop_columns(["n", "lang"]).combine_chunks() for table in by_length
    ]
    return LanguageModel(languages.to_pylist(), features)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, using only the full `text` and no shuffle.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    has no languages. Ties go to the language that sorts first, so a text in an unknown script gets
    that language, with a score of 1 / number of languages. Duplicate rows get the same prediction.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "struct<lang_pred: string, score: double>"
    temp_col = unique_column_name(documents, "prediction")
    prediction = map_text_batches(
        lambda texts: broadcast_model.value.predict(texts), schema, "text"
    )
    fields = {field: col(temp_col)[field] for field in ("lang_pred", "score")}
    return documents.withColumn(temp_col, prediction).withColumns(fields).drop(temp_col)


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    tokens = Words.of(texts)
    # Keep combining marks attached to the preceding letter.
    letters = pc.replace_substring_regex(tokens.distinct, r"^\PL+|[^\pL\pM]\PL*", " ")
    letters = pc.replace_substring_regex(letters, f"[^ ]{{{_MAX_WORD_LENGTH}}}", r"\0 ")
    parts = Words.of(pc.utf8_lower(letters))
    return Words(parts.distinct, *tokens.replaced(Cells(parts.codes, parts.bounds)))


def _extract_ngrams(words: pa.Array, n: int) -> tuple[np.ndarray, pa.Array]:
    """Extract n-grams from space-padded words, returning (source word indices, n-grams)."""
    if n == _WHOLE_WORD_N:
        return np.arange(len(words)), words
    padded = pc.binary_join_element_wise("", words, "", " ")
    lengths = pc.utf8_length(padded).to_numpy()
    word_indices = [
        np.flatnonzero(lengths >= start + n) for start in range(lengths.max())
    ]
    ngrams = [
        pc.utf8_slice_codeunits(padded.take(indices), start, start + n)
        for start, indices in enumerate(word_indices)
    ]
    return np.concatenate(word_indices), pa.concat_arrays(ngrams)


@releasing
def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.concat_tables(map(_count_batch_words, split_text_batches([batch])))
        totals = counts.group_by(["lang", "word"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _count_batch_words(batch: pa.RecordBatch) -> pa.Table:
    words = _extract_alphabetic_words(batch["text"])
    labels = batch["lang"].dictionary_encode()
    label_codes = np.repeat(labels.indices.to_numpy().astype(np.int64), words.counts)
    pairs, counts = np.unique(label_codes << 32 | words.codes, return_counts=True)
    lang = labels.dictionary.take(pairs >> 32)
    word = words.distinct.take(pairs & 0xFFFFFFFF)
    return pa.table({"lang": lang, "word": word, "count": counts})


def _count_features(word_counts: DataFrame, longest_gram: int) -> DataFrame:
    """Count words (`n` = 0) and n-grams per language, splitting each distinct word only once."""
    n = col("n")
    padded = concat(lit(" "), "word", lit(" "))
    last_start = when(n == _WHOLE_WORD_N, 1).otherwise(length(padded) - n + 1)
    feature = when(n == _WHOLE_WORD_N, col("word")).otherwise(
        padded.substr(col("start"), n)
    )
    return (
        word_counts.withColumn("n", explode(lit(list(range(longest_gram + 1)))))
        .where(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .withColumn("feature", feature)
        .where(col("feature") != " ")
        .groupBy("lang", "n", "feature")
        .agg(F.sum("count").alias("count"))
    )
