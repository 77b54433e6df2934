"""Small test corpora and reference implementations for several operators. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import frame
from tillsight.llm.documents import TABLE_SCHEMAS

Document = tuple[int | None, str | None]

SYLLABLES = {
    "north": "sk ja vik or nd fj el ström by dal".split(),
    "south": "la mi to re ca ña zu pi ol ción".split(),
    "east": "ка ло ми ст ра не зд ов чу ти".split(),
}


def prose(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


# Covers null and duplicate ids; null, empty, blank and very long texts; ties; and 1- to 4-byte UTF-8 characters.
EDGE_CASE_DOCS: list[Document] = [
    (-5, prose(1, 60)),
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\r\n"),
    (9004, prose(2, 50)),
    (9004, prose(2, 50)),
    (9005, prose(3, 40) + "\n" + prose(4, 40)),
    (9005, prose(5, 40) + "\n" + prose(4, 40)),
    (None, prose(1, 60)),
    (None, prose(6, 45)),
    (None, None),
    (9006, "ÀB c İ 東京 😀\x00 <|endoftext|> don't  \n\n end.\nNext"),
    (2**40, "\n".join(prose(100 + line, 300) for line in range(100))),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return frame(spark, {"doc_id": "bigint", "text": "string"}, rows).repartition(3)


def table(spark: SparkSession, table_name: str, rows: Iterable) -> DataFrame:
    return frame(spark, TABLE_SCHEMAS[table_name], rows)


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_stored_texts(data_dir: str) -> list[Document]:
    return [(row["doc_id"], row["text"]) for row in stored(data_dir)]


def place(document: Document) -> tuple:
    """Return the sort key used by the operators: ``doc_id`` with nulls last, then the xxHash64 of the text."""
    doc_id, text = document
    digest = (
        42
        if text is None
        else int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
    )
    return doc_id is None, doc_id or 0, digest


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def edit_distance(pattern: str, text: str, *, anywhere: bool = False) -> int:
    """Compute Levenshtein distance by dynamic programming. With ``anywhere``, match the closest substring of ``text``."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for column, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (pattern_char != text_char),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "xyz"
) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        n_deleted, n_inserted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text
