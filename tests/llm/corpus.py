"""Helpers for building small test corpora. All text is synthetic, including the junk and toxic examples."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.tables import TABLE_TYPES
from tests.builders import make_arrow_table, make_df

_SYLLABLES = (
    "ba",
    "dor",
    "el",
    "fi",
    "gun",
    "ka",
    "lo",
    "mé",
    "nu",
    "pra",
    "ros",
    "ti",
    "ul",
    "vem",
)
_STOP_WORDS = ("the", "of", "and", "a", "to", "in")

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "  lead and trail  \n",
    "ÄÖÜ äöü İ \N{KELVIN SIGN} ß Σ",
    "no\N{NO-BREAK SPACE}break \N{IDEOGRAPHIC SPACE} next\x85line\N{LINE SEPARATOR}here",
    "nul\x00byte \x1c \x7f",
    "日本語のテキスト 🙂🙂 \U0010ffff",
    "a\n\na\r\na\na \nb\n",
    "ha ha ha ha",
)


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def random_prose(rng: random.Random, n_lines: int = 8) -> str:
    def random_sentence() -> str:
        words = [
            rng.choice(_STOP_WORDS) if rng.random() < 0.3 else random_word(rng)
            for _ in range(12)
        ]
        return " ".join(words).capitalize() + "."

    return "\n".join(random_sentence() for _ in range(n_lines))


def random_junk_text(rng: random.Random, n_lines: int = 8) -> str:
    corrupt_word = rng.choice(
        [
            lambda w: f"{w} |",
            lambda w: f"{w.upper()}!!",
            lambda w: f"{w}$$$",
            lambda w: f"{w} " * 6,
        ]
    )
    return "\n".join(
        " ".join(corrupt_word(random_word(rng)) for _ in range(10))
        for _ in range(n_lines)
    )


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def document_row(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "en", "web", None if text is None else len(text)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_df(
        spark, [document_row(*pair) for pair in pairs], **TABLE_TYPES["documents"]
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs escaping."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.`name")})


def write_corpus(corpus_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every corpus table to ``corpus_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, types in TABLE_TYPES.items():
        pq.write_table(
            make_arrow_table(types, tables.get(name, ())),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(
        zip(table.column(0).to_pylist(), table[column].to_pylist(), strict=True)
    )
