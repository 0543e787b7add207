"""Test the probabilistic suffix tree against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from airshed.llm import suffix_tree_lm, token_blocks
from airshed.llm.key_counts import KeyCounts, count_keys
from airshed.llm.queries import language_model_scores
from airshed.llm.suffix_tree_lm import fit_suffix_tree
from airshed.operators.batches import BATCH_BYTES_CONF_KEY
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_whitespace,
    read_column_by_id,
    make_documents_df,
    lower,
    random_prose,
    with_conflicting_columns,
)
from tests.task_metrics import task_metrics

DISCOUNT = 0.9


def tokens_with_history(text: str | None, depth: int):
    """Return (history, token) pairs, with each history ordered most recent token first."""
    tokens = ["", *tokenize_whitespace(lower(text)), ""]
    return [
        (tuple(reversed(tokens[max(0, i - depth) : i])), tokens[i])
        for i in range(1, len(tokens))
    ]


def collect_contexts(model) -> set[tuple[str, ...]]:
    return {
        (),
        *(tuple(row.context.split(" ")[1:]) for row in model.contexts.collect()),
    }


class ReferenceSuffixTree:
    def __init__(self, texts, depth=4, min_divergence=0.02):
        self.depth = depth
        self.after = defaultdict(Counter)
        for history, token in (
            event for text in texts for event in tokens_with_history(text, depth)
        ):
            for length in range(len(history) + 1):
                self.after[history[:length]][token] += 1
        self.total = Counter(
            {
                context: token_counts.total()
                for context, token_counts in self.after.items()
            }
        )
        frequent_contexts = [c for c, n in self.total.items() if c and n >= 2]
        informative_contexts = [
            context
            for context in frequent_contexts
            if self.divergence(context) >= min_divergence
        ]
        self.contexts = {
            (),
            *(
                context[:length]
                for context in informative_contexts
                for length in range(len(context) + 1)
            ),
        }

    def divergence(self, context) -> float:
        gain, n_total = 0.0, self.total[context]
        for token, n in self.after[context].items():
            parent_prob = max(self.after[context[:-1]][token] - 1, DISCOUNT) / (
                self.total[context[:-1]] - 1
            )
            smoothed_count = (
                max(n - 1 - DISCOUNT, 0)
                + DISCOUNT * (len(self.after[context]) - (n == 1)) * parent_prob
            )
            gain += n * math.log(smoothed_count / (n_total - 1) / parent_prob)
        return gain / n_total

    def probability(self, history, token) -> float:
        probability = 1 / (len(self.after[()]) + 1)
        for context in (history[:length] for length in range(len(history) + 1)):
            if context in self.contexts and self.total[context]:
                token_counts = self.after[context]
                n_total = self.total[context]
                probability = (
                    max(token_counts[token] - DISCOUNT, 0)
                    + DISCOUNT * len(token_counts) * probability
                ) / n_total
        return probability

    def figures(self, text) -> tuple:
        events = tokens_with_history(text, self.depth)
        unigrams = self.after[()]
        n_total = self.total[()]
        base_score = math.fsum(
            math.log10((unigrams[token] + 1) / (n_total + len(unigrams) + 1))
            for _, token in events
        )
        score = math.fsum(math.log10(self.probability(*event)) for event in events)
        return (
            len(events),
            sum(token in unigrams for _, token in events),
            n_total,
            base_score,
            score,
            10 ** (-score / len(events)),
        )


def test_corpus_scores_match_reference_and_beat_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    texts = read_column_by_id(sample_dir, "documents", "text")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    reference = ReferenceSuffixTree(
        text for doc_id, text in texts.items() if not held_out[doc_id]
    )
    rows = language_model_scores(spark, sample_dir).collect()
    assert_rows_equal(
        rows,
        [
            (doc_id, held_out[doc_id], *reference.figures(text))
            for doc_id, text in texts.items()
        ],
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_longer_context_is_retained_only_if_more_informative(spark):
    rng = random.Random(3)
    phrases = ["red light stop", "green light go", "x", "y", "z"]
    texts = [" ".join(rng.choices(phrases, k=200)) for _ in range(30)]
    min_count = math.ceil(
        0.01 * sum(len(tokens_with_history(text, 0)) for text in texts)
    )
    model = fit_suffix_tree(
        make_documents_df(spark, texts), max_depth=3, min_count=min_count
    )
    assert {("light", "red"), ("light", "green"), ("red",)} <= collect_contexts(model)
    assert not {("red", "x"), ("x", "y"), ("light", "red", "x")} & collect_contexts(
        model
    )
    scores = dict(
        model.score(make_documents_df(spark, ["red light stop", "red light go"]))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] > scores[1] + 2


def test_rare_context_is_retained_regardless_of_corpus_size(spark):
    train_texts = ["red a b c stop", "green a b c go"] * 2 + ["x y " * 10_000]
    texts = ["red a b c stop", "red a b c go"]
    reference = ReferenceSuffixTree(train_texts)
    model = fit_suffix_tree(make_documents_df(spark, train_texts))
    for max_entries in (0, 10**6):
        rows = sorted(
            model.score(make_documents_df(spark, texts), max_entries).collect()
        )
        assert rows[0].score > rows[1].score + 0.3
        assert_rows_equal(
            rows, [(i, *reference.figures(text)) for i, text in enumerate(texts)]
        )
    assert ("c", "b", "a", "red") in reference.contexts and collect_contexts(
        model
    ) == reference.contexts


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = ReferenceSuffixTree(
        [random_prose(random.Random(4)), "a b a b a b a b"] * 3
    )
    for context in reference.contexts:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.after[()], "unseen"]
        ) == pytest.approx(1)


def test_edge_case_scores_are_independent_of_batch_and_lookup_sizes(spark):
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set(BATCH_BYTES_CONF_KEY, 700)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng) for _ in range(12)),
        "ha ho " * 60_000,
        "same text",
        "same text",
    ]
    texts = [*train_texts, "never seen " * 500]
    ids = [*range(len(train_texts) - 2), None, None, 7]
    reference = ReferenceSuffixTree(train_texts)
    model = fit_suffix_tree(make_documents_df(session, train_texts))
    docs = with_conflicting_columns(
        make_documents_df(session, texts, ids), "score", "row", "token", "rest"
    )
    for max_entries in (0, 40, 10**6):
        assert_rows_equal(
            model.score(docs, max_entries),
            [(i, *reference.figures(t)) for i, t in zip(ids, texts, strict=True)],
        )


@pytest.mark.parametrize(("depth", "branch_tokens"), [(4, 3), (4, 60), (1, 3), (0, 3)])
def test_fitted_tree_is_independent_of_partitioning(
    spark, monkeypatch, depth, branch_tokens
):
    session = spark.newSession()
    rng = random.Random(6)
    session.conf.set(BATCH_BYTES_CONF_KEY, 700)
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 2000)
    limits = {
        "MAX_ENTRIES_IN_TASK": 5,
        "BUCKET_TOKENS": 400,
        "MIN_BUCKETS_IN_PASS": 2,
        "MAX_PASSES": 2,
    }
    for name, value in (limits | {"BRANCH_TOKENS": branch_tokens}).items():
        monkeypatch.setattr(suffix_tree_lm, name, value)
    phrases = ["red light stop", "green light go", "x", "y", "z"]
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng) for _ in range(8)),
        *["red a b c stop", "green a b c go", None] * 70,
    ]
    train_texts += [" ".join(rng.choices(phrases, k=40)) for _ in range(20)]
    texts = [
        *train_texts,
        "never seen red light go",
        *["z y x green a b c stop " * 90] * 30,
    ]
    reference = ReferenceSuffixTree(train_texts, depth)
    model = fit_suffix_tree(make_documents_df(session, train_texts), depth)
    assert collect_contexts(model) == reference.contexts and model.depth == max(
        map(len, reference.contexts)
    )
    assert_rows_equal(
        model.score(make_documents_df(session, texts), 5),
        [(i, *reference.figures(text)) for i, text in enumerate(texts)],
    )


@pytest.mark.parametrize("depth", [4, 0])
def test_score_caching_preserves_results_for_edge_case_duplicate_and_unseen_texts(
    spark, monkeypatch, depth
):
    session = spark.newSession()
    rng = random.Random(10)
    session.conf.set(BATCH_BYTES_CONF_KEY, 700)
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 2000)
    for name, value in {
        "BRANCH_TOKENS": 20,
        "BUCKET_TOKENS": 400,
        "MIN_BUCKETS_IN_PASS": 2,
        "MAX_PASSES": 2,
    }.items():
        monkeypatch.setattr(suffix_tree_lm, name, value)
    phrases = ["red light stop", "green light go", "x", "y", "z"]
    random_texts = [" ".join(rng.choices(phrases, k=40)) for _ in range(30)]
    train_texts = [
        *EDGE_CASE_TEXTS,
        *random_texts[:20],
        *["red a b c stop", "green a b c go", None] * 30,
    ]
    texts = [
        *train_texts,
        *random_texts[20:],
        "RED a b c stop",
        *["z y x green a b c stop " * 90] * 10,
    ]
    rng.shuffle(texts)
    ids = [None, None, 7, 7, *range(len(texts) - 4)]
    reference = ReferenceSuffixTree(train_texts, depth)
    model = fit_suffix_tree(
        make_documents_df(session, train_texts), depth, keep_scores=True
    )
    docs = with_conflicting_columns(
        make_documents_df(session, texts, ids), "score", "digest", "key"
    )
    assert collect_contexts(model) == reference.contexts
    assert_rows_equal(
        model.score(docs, 5),
        [(i, *reference.figures(text)) for i, text in zip(ids, texts, strict=True)],
    )


def test_score_caching_handles_empty_training_set(spark):
    model = fit_suffix_tree(make_documents_df(spark, []), keep_scores=True)
    assert_rows_equal(
        model.score(make_documents_df(spark, ["two words"])),
        [(0, 3, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_texts_with_cached_scores_are_not_reshuffled(spark):
    rng = random.Random(11)
    texts = [
        " ".join(rng.choices(["red light stop", "green light go", *"uvwxyz"], k=4000))
        for _ in range(20)
    ]
    reference = ReferenceSuffixTree(texts)
    model = fit_suffix_tree(make_documents_df(spark, texts), keep_scores=True)
    with task_metrics(spark) as tasks:
        rows = model.score(make_documents_df(spark, texts)).collect()
    assert_rows_equal(
        rows, [(i, *reference.figures(text)) for i, text in enumerate(texts)]
    )
    assert sum(task.shuffled_bytes for task in tasks) < model.n_tokens / 2


def test_distinguishes_words_with_same_prefix_and_suffix(spark):
    texts = [
        f"the-same-start-{middle}-the-same-end " * middle for middle in range(1, 6)
    ]
    reference = ReferenceSuffixTree(texts[:3])
    model = fit_suffix_tree(make_documents_df(spark, texts[:3]))
    assert_rows_equal(
        model.score(make_documents_df(spark, texts)),
        [(i, *reference.figures(text)) for i, text in enumerate(texts)],
    )


def test_fit_and_score_have_bounded_shuffle_bytes_per_token(spark):
    rng = random.Random(7)
    words = [rng.randbytes(5).hex() for _ in range(1000)]
    docs = make_documents_df(
        spark, [" ".join(rng.choices(words, k=500)) for _ in range(100)] * 2
    )
    with task_metrics(spark) as tasks:
        model = fit_suffix_tree(docs)
        model.score(docs).collect()
    assert sum(task.shuffled_bytes for task in tasks) < 30 * model.n_tokens


@pytest.mark.parametrize(
    "n_words", [150, 20_000], ids=["frequent_contexts", "rare_words"]
)
def test_lookups_shuffle_far_fewer_rows_than_tokens(spark, monkeypatch, n_words):
    monkeypatch.setattr(suffix_tree_lm, "BRANCH_TOKENS", 100)
    rng = random.Random(8)
    words = [f"w{word_index}" for word_index in range(n_words)]
    texts = [" ".join(rng.choices(words, k=3000)) for _ in range(10)]
    reference = ReferenceSuffixTree(texts[:8])
    model = fit_suffix_tree(make_documents_df(spark, texts[:8]))
    with task_metrics(spark) as tasks:
        rows = model.score(make_documents_df(spark, texts), 200).collect()
    assert_rows_equal(
        rows, [(i, *reference.figures(text)) for i, text in enumerate(texts)]
    )
    assert sum(task.rows_received for task in tasks) < model.n_tokens / 20


def test_lookups_do_not_shuffle_token_ids(spark):
    rng = random.Random(9)
    n_tokens = 100_000
    tables_before = spark.catalog.listTables()
    words = [f"w{word_index}" for word_index in range(100)]
    docs = make_documents_df(
        spark, [" ".join(rng.choices(words, k=n_tokens // 20)) for _ in range(20)]
    )
    with task_metrics(spark) as tasks, token_blocks.counted_and_encoded(docs) as (
        _,
        blocks,
    ):
        counts = KeyCounts(count_keys(blocks, lambda ids: ids, 1), 1, n_tokens)
        lookup_results = counts.looked_up(blocks, lambda ids: ids).collect()
    assert sum(block.n_tokens for block in lookup_results) == n_tokens + 20
    assert sum(task.shuffled_bytes for task in tasks) < n_tokens / 4
    assert spark.catalog.listTables() == tables_before


def test_word_count_shuffles_far_fewer_rows_than_words(spark):
    docs = make_documents_df(
        spark,
        [
            " ".join(f"w{doc_index}-{word_index}" for word_index in range(2000))
            for doc_index in range(10)
        ],
    )
    with task_metrics(spark) as tasks:
        model = fit_suffix_tree(docs)
    assert sorted(row.id for row in model.vocabulary.words.collect()) == list(
        range(1, 20_001)
    )
    assert sum(task.rows_received for task in tasks) < model.n_types / 20


def test_words_with_same_prefix_and_suffix_are_balanced_across_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 20_000)
    text = " ".join(
        f"the-same-start-{middle}-the-same-end" for middle in range(1000, 5000)
    )
    vocabulary = fit_suffix_tree(make_documents_df(spark, [text])).vocabulary
    sizes = [len(row.letters) for row in vocabulary.table.collect()]
    assert len(sizes) == vocabulary.n_buckets > 4 and max(sizes) < 1.5 * min(sizes)


def test_model_trained_on_blank_texts_learns_only_end_token(spark):
    train_texts = [None, "", " \n"]
    texts = ["two words", None]
    reference = ReferenceSuffixTree(train_texts)
    model = fit_suffix_tree(make_documents_df(spark, train_texts))
    assert_rows_equal(
        model.score(make_documents_df(spark, texts), 0),
        [(i, *reference.figures(text)) for i, text in enumerate(texts)],
    )


def test_untrained_model_scores_zero(spark):
    model = fit_suffix_tree(make_documents_df(spark, []))
    assert_rows_equal(
        model.score(make_documents_df(spark, ["two words"])),
        [(0, 3, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert model.score(make_documents_df(spark, [])).collect() == []
