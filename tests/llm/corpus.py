"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

DOCUMENTS = "doc_id long, text string"
SAMPLE_TEXT = "the quick brown fox jumps over one lazy dog while seven bright birds watch from tall trees"

# Column names the operators use internally, added to inputs to test for collisions.
CLASHING_COLUMNS = (
    *(
        "kept",
        "keep_id",
        "n_words",
        "count",
        "row",
        "rows",
        "key",
        "digest",
        "label",
        "node",
    ),
    *(
        "spans",
        "rules",
        "doc_key",
        "start",
        "length",
        "rank",
        "task",
        "score",
        "size",
        "a.b",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(count: int, seed: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(count: int, seed: int, vocab_size: int = 5000) -> str:
    return " ".join(random_words(count, seed, vocab_size))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and long texts, duplicate rows and IDs, and unusual Unicode."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, SAMPLE_TEXT),
        (None, random_text(30, 900)),
        (904, SAMPLE_TEXT),
        (904, SAMPLE_TEXT),
        (904, random_text(40, 904)),
        (-905, f"  {SAMPLE_TEXT.upper()}\n"),
        (2**62, SAMPLE_TEXT.replace(" ", "\t \n")),
        (906, "x"),
        (
            907,
            "é\u00a0É 名前\u3000😀 a\x00b \x1c \u0085 İ ΟΔΟΣ e\u0301 \u0301x <|endoftext|> it's",
        ),
        (908, random_text(120_000, 908, 10**6)),
        (909, "z" * 30_000),
    ]


def make_dataframe(spark, rows, schema: str = DOCUMENTS, partitions: int = 3):
    """Create a partitioned DataFrame with extra columns that expose column name collisions."""
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), schema
    )
    return docs.selectExpr("*", *[f"'extra' AS `{name}`" for name in CLASHING_COLUMNS])


def collect_multiset(df, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def id_rank(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
