"""Builders for small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

_DOCUMENT_SCHEMA = pa.schema(
    dict(doc_id=pa.int64(), text=pa.string(), lang=pa.string(), source=pa.string())
)
_SYLLABLES = {
    "aa": "ta ko mi ra su ne po li".split(),
    "bb": "sch ung ein ber keit zu öß ach".split(),
    "cc": "eau qué oui ment ç aux è vi".split(),
}

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "block",
    "row_key",
    "score",
    "size",
    "kept",
    "n_words",
    "statistics",
    "ids",
    "training",
    "a.b",
)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, records, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from dicts or plain strings. `doc_id` defaults to the zero-based index."""
    records = [
        {
            "doc_id": index,
            "lang": "aa",
            "source": "web",
            **(record if isinstance(record, dict) else {"text": record}),
        }
        for index, record in enumerate(records)
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, _DOCUMENT_SCHEMA)
    ).coalesce(partitions)
    return df.withColumn("n_chars", F.length("text").cast("long"))


def labels(spark: SparkSession, pairs) -> DataFrame:
    records = [dict(doc_id=doc_id, quality=quality) for doc_id, quality in pairs]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            records, pa.schema(dict(doc_id=pa.int64(), quality=pa.int32()))
        )
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_records() -> list[dict]:
    """Return records covering nulls in every column, empty and very long texts, a duplicate row and a duplicate id."""
    rng = random.Random(0)
    duplicate = dict(doc_id=-7, text=generate_text(rng, 60))
    return [
        dict(doc_id=-1, text=None),
        dict(doc_id=-2, text="", lang=None),
        dict(doc_id=-3, text=" \t\r\n\x0b\x0c", source=None),
        dict(doc_id=-4, text="Ünï CODE 🚀 \x00 İ\x1f"),
        dict(doc_id=-5, text=generate_text(rng, 30_000)),
        dict(doc_id=-6, text="x" * 20_000),
        duplicate,
        duplicate,
        dict(doc_id=-7, text=generate_text(rng, 50)),
        dict(doc_id=None, text=generate_text(rng, 50), lang=None, source=None),
    ]


def generate_overlapping_texts(
    rng: random.Random, num_texts: int, span_lengths
) -> list[str]:
    """Generate texts that mix random words with spans of a few shared passages. `span_lengths` are in words."""
    passages = [generate_text(rng, 120, "bb").split() for _ in range(4)]

    def sample_span() -> str:
        length = rng.choice(span_lengths)
        start = rng.randrange(121 - length)
        return " ".join(rng.choice(passages)[start : start + length])

    return [
        separator.join(
            [
                generate_text(rng, rng.randrange(30)),
                sample_span(),
                generate_text(rng, 3),
                sample_span(),
            ]
        )
        for separator in rng.choices([" ", "\n", " \t"], k=num_texts)
    ]
