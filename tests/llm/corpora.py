"""Small test corpora. All text is synthetic, and much of it is intentionally meaningless."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka ki ku ta to na ni no mi mo ra ru sa shi wa".split(),
    "bb": "sch ein ung ber ach heit ver ge lich tz pf ö ä und der".split(),
    "cc": "eau oi que ment tion é è eux elle ou les ier tre aux ç".split(),
}
# Names that the operators use for internal columns.
CONFLICTING_COLUMNS = """row document key count hash mask bits fingerprint component node pack start end home
    digest walk unitig lines top host lot toxic fold score rejected kept removed leaks found pii
    member n_words _salt _pieces _hot_key""".split() + [
    "with.dot",
    "with space",
]


def generate_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(rng: random.Random, count: int, lang: str = "aa") -> str:
    """Generate text with ``count`` words, averaging twelve per line."""
    return "".join(
        w + rng.choice(" " * 11 + "\n") for w in generate_words(rng, count, lang)
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicates, ties and very long text."""
    rng = random.Random(0)
    shared_text = generate_prose(rng, 90)
    other_text = generate_prose(rng, 70)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c\n"),
        (903, "?!"),
        (904, "é \U0001f680\x00\x1f x"),
        (905, generate_prose(rng, 30_000)),
        (906, "z" * 40_000),
        (907, "again " * 3000),
        (None, shared_text),
        (None, None),
        (908, shared_text),
        (908, shared_text),
        (908, other_text),
        (909, shared_text),
        (909, shared_text),
        (-(2**63), other_text + " first"),
        (2**63 - 1, other_text),
    ]


def make_near_duplicate_rows(
    seed: int, count: int = 60, length: int = 150
) -> list[tuple]:
    """Return ``(doc_id, text)`` rows with shuffled IDs, mixing new text and edited earlier text."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        text = generate_prose(rng, rng.randrange(length))
        for _ in range(rng.randrange(3) if texts else 0):
            source = rng.choice(texts)
            excerpt = source[rng.choice([0, rng.randrange(len(source) + 1)]) :][:1200]
            offset = rng.randrange(len(excerpt) + 1)
            excerpt = (
                excerpt[:offset]
                + rng.choice(["", "", "é", " ", "\n"])
                + excerpt[offset:]
            )
            text = rng.choice([excerpt, f"{text}\n{excerpt}", f"{excerpt} {text}"])
        texts.append(text)
    return list(zip(rng.sample(range(count), count), texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame. Omitted trailing columns are null."""
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    return (
        docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        if clashing
        else docs_df
    )


def find_duplicate_positions(rows: list[tuple], length: int) -> list[set[int]]:
    """For each ``(doc_id, sequence)``, return positions in n-grams shared with a lower doc ID."""

    def get_ngrams(sequence):
        return [
            (start, sequence[start : start + length])
            for start in range(len(sequence) - length + 1)
        ]

    min_doc_ids = {}
    for doc_id, sequence in rows:
        for _, ngram in get_ngrams(sequence) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    return [
        {
            pos
            for start, ngram in get_ngrams(sequence)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for pos in range(start, start + length)
        }
        for doc_id, sequence in rows
    ]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
