"""Infer token-level labels from document labels by finding cues: words and stems that predict a toxic label."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import with_batch_columns, to_list_array
from airshed.llm.columns import sanitize_text
from airshed.llm.words import ALPHANUMERIC, Words, mix64
from airshed.operators.batches import map_batches

SPANS = "array<struct<start:bigint, end:bigint>>"

# Stems pool counts across the inflections and compounds of a word.
STEM_BYTES = (4, 5, 6, 7, 8)
N_FORMS = 1 + len(STEM_BYTES)


def hash_word_forms(words: Words) -> np.ndarray:
    """Return a matrix of hash keys with a column per distinct word: one row for the full word and one per stem.

    A stem of a longer word hashes differently from a complete word with the same spelling, which is often benign.
    """
    distinct_words = Words(words.vocabulary, ALPHANUMERIC)
    lengths = distinct_words.ends - distinct_words.starts
    stems = (
        mix64(distinct_words.prefixes(n_bytes)) + (lengths > n_bytes)
        for n_bytes in STEM_BYTES
    )
    forms = (distinct_words.signatures(), *stems)
    return np.stack(
        [mix64(form) + np.uint64(form_index) for form_index, form in enumerate(forms)]
    ).view(np.int64)


def label_toxic_spans(
    labelled: DataFrame, min_precision: float = 0.8, max_cues: int = 50_000
) -> DataFrame:
    """Add or replace ``spans``, the code point ranges of the cues in each ``text`` where ``toxic`` is 1.

    Words and stems are counted across all labelled texts, each distinct word once per text. A form is a cue if at
    least ``min_precision`` of its occurrences are in toxic texts and the association is statistically significant, so
    ``labelled`` should be deduplicated first. Only the ``max_cues`` strongest cues are used. Other rows and null texts
    get no spans.
    """
    broadcast_cues = labelled.sparkSession.sparkContext.broadcast(
        _select_cues(labelled, min_precision, max_cues)
    )
    toxic_text = F.when(F.col("toxic") == 1, sanitize_text()).otherwise("")
    return with_batch_columns(
        labelled,
        lambda texts: _tag_spans_batch(broadcast_cues.value, texts),
        [toxic_text],
        f"spans {SPANS}",
    )


def _select_cues(labelled: DataFrame, min_precision: float, max_cues: int) -> pd.Index:
    """Return the hash keys of the words and stems that qualify as cues."""
    labelled = labelled.where(F.col("toxic").isin(0, 1))
    text_bytes = F.octet_length(sanitize_text())
    n_texts, toxic_bytes, total_bytes = labelled.agg(
        F.count("*"), F.sum(text_bytes * F.col("toxic")), F.sum(text_bytes)
    ).first()
    base_rate = ((toxic_bytes or 0) + 0.5) / ((total_bytes or 0) + 1)
    counts = (
        map_batches(
            labelled,
            _count_batch,
            [sanitize_text(), "toxic"],
            "key bigint, n_toxic bigint, n_uses bigint",
        )
        .groupBy("key")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_uses").alias("n_uses"))
        .where(
            F.col("n_toxic") >= F.greatest(min_precision * F.col("n_uses"), F.lit(2))
        )
    )
    log_likelihood_ratio = _log_likelihood_ratio_term(
        F.col("n_toxic"), base_rate
    ) + _log_likelihood_ratio_term(F.col("n_uses") - F.col("n_toxic"), 1 - base_rate)
    cues = counts.select("key", log_likelihood_ratio.alias("evidence")).where(
        F.col("evidence") >= math.log(n_texts + 1)
    )
    return pd.Index(
        cues.orderBy(F.desc("evidence"), "key")
        .limit(max_cues)
        .toArrow()["key"]
        .to_numpy()
    )


def _log_likelihood_ratio_term(count: Column, expected_rate: float) -> Column:
    """Return one class's term of the log-likelihood ratio between a form's label distribution and the corpus's."""
    return F.when(
        count > 0, count * F.log(count / F.col("n_uses") / expected_rate)
    ).otherwise(0.0)


def _count_batch(texts: pa.Array, toxic: pa.Array) -> dict:
    words = Words(texts, ALPHANUMERIC, lower=True)
    text_word_pairs = pd.unique(words.owners << 32 | words.ids)
    pair_word_ids = text_word_pairs.astype(np.int32)
    in_toxic_text = toxic.to_numpy()[text_word_pairs >> 32] == 1
    form_ids, keys = pd.factorize(hash_word_forms(words).ravel())

    def count_by_form(word_ids: np.ndarray) -> np.ndarray:
        return np.bincount(
            form_ids,
            np.tile(np.bincount(word_ids, minlength=len(words.vocabulary)), N_FORMS),
        )

    return {
        "key": keys,
        "n_toxic": count_by_form(pair_word_ids[in_toxic_text]),
        "n_uses": count_by_form(pair_word_ids),
    }


def _tag_spans_batch(cues: pd.Index, texts: pa.Array) -> dict:
    words = Words(texts, ALPHANUMERIC, lower=True)
    is_cue = np.any(
        [cues.get_indexer(keys) >= 0 for keys in hash_word_forms(words)], axis=0
    )
    first, last = words.runs_of(is_cue[words.ids])
    return {
        "spans": to_list_array(
            np.searchsorted(first, words.bounds), words.character_spans(first, last)
        )
    }
