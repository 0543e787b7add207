"""Tests for license detection against brute-force phrase search, and for fuzzy matching of edited notices."""

import random

import pytest

from airshed.errors import InvalidRequestError
from airshed.llm.license_templates import (
    COMMON_NAMES,
    FURTHER_NAMES,
    TEMPLATES,
    Template,
)
from airshed.llm.licenses import scan_licenses
from airshed.llm.queries import license_mentions
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    read_column_by_id,
    document_row,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
    write_corpus,
)

NOTICES = {
    template.label: template.text for template in TEMPLATES if not template.is_name
}


def places(words: list[str], templates) -> list[tuple[int, str]]:
    phrases = [
        (tokenize_alphanumeric(template.text), template.label) for template in templates
    ]
    return [
        (i, label)
        for phrase, label in phrases
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]


def expected_license_mentions(doc_id: int, text: str | None) -> tuple:
    words = tokenize_alphanumeric(text)
    common_matches = places(words, COMMON_NAMES)
    extra_matches = places(words, FURTHER_NAMES)
    first_pos, last_pos = (
        agg_fn((i for i, _ in common_matches), default=None) for agg_fn in (min, max)
    )
    labels = (
        ",".join(sorted({label for _, label in matches}))
        for matches in (common_matches, common_matches + extra_matches)
    )
    return (
        doc_id,
        len(words),
        len(common_matches),
        first_pos,
        last_pos,
        *labels,
        float(bool(common_matches + extra_matches)),
    )


def test_license_mentions_match_brute_force_phrase_search(spark, sample_dir, tmp_path):
    rng = random.Random(9)
    vocabulary = [
        "GNU",
        "general",
        "Public",
        "license",
        "cc",
        "BY",
        "nc",
        "mit",
        "apache",
        "x",
    ]
    texts = [
        *read_column_by_id(sample_dir, "documents", "text").values(),
        *EDGE_CASE_TEXTS,
        *(
            "".join(w + rng.choice(" -_\n") for w in rng.choices(vocabulary, k=40))
            for _ in range(100)
        ),
        *("CC-BY", "cc by " * 30_000, "mİt license", "éMIT license"),
        *("gnu general x public license", "general public license"),
        "gnu general public license gnu general public license",
    ]
    corpus_dir = write_corpus(
        tmp_path, {"documents": [document_row(*pair) for pair in enumerate(texts)]}
    )
    assert_rows_equal(
        license_mentions(spark, corpus_dir),
        [expected_license_mentions(*pair) for pair in enumerate(texts)],
    )


def test_matches_edited_notice_by_merging_nearby_alignment_diagonals(spark):
    words = tokenize_alphanumeric(NOTICES["mit"])
    edited_words = [
        *words[:12],
        "quite",
        "freely",
        *words[12:25],
        *words[26:36],
        "changed",
        *words[37:],
    ]
    docs = make_documents_df(
        spark, ["Some words first.\n" + " ".join(edited_words) + "\nAnd more after."]
    )
    ((span,),) = (row.spans for row in scan_licenses(docs).collect())
    assert (span.label, span.first_word, span.last_word) == (
        "mit",
        3,
        2 + len(edited_words),
    )
    assert span.similarity == pytest.approx((len(words) - 2) / len(edited_words))
    assert scan_licenses(docs, max_drift=0).first().labels == []


def test_verification_rejects_fragments_and_selects_most_similar_template(spark):
    rng = random.Random(10)
    words = NOTICES["bsd"].split()
    fragmented_notice = " ".join(
        " ".join(words[i : i + 8]) + " " + random_prose(rng, 1)
        for i in range(0, len(words), 8)
    )
    texts = [
        " ".join(words[:15]),
        fragmented_notice,
        NOTICES["lgpl"],
        NOTICES["isc"] + " " + NOTICES["isc"],
    ]
    rows = sorted(scan_licenses(make_documents_df(spark, texts)).collect())
    assert [(row.labels, row.score) for row in rows] == [
        ([], 0),
        ([], 0),
        (["lgpl"], 1),
        (["isc"], 1),
    ]
    assert len(rows[3].spans) == 2


def test_duplicate_rows_and_null_ids_are_scanned_independently(spark):
    docs = make_documents_df(spark, ["WTFPL", "WTFPL", "no", None], [None, None, 1, 1])
    result_df = scan_licenses(
        with_conflicting_columns(docs, "row", "words", "hash", "score"),
        [Template("wtfpl", "wtfpl")],
    )
    assert_rows_equal(
        result_df.drop("spans"),
        [(None, 1, ["wtfpl"], 1.0)] * 2 + [(1, 1, [], 0.0), (1, 0, [], 0.0)],
    )


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(InvalidRequestError):
        scan_licenses(make_documents_df(spark, []), [Template("blank", "...")])
