"""Small synthetic corpora covering the edge cases that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import capture_physical_plans

SYLLABLES = {
    "aa": ["ka", "ta", "mi", "no", "shi", "ru", "ko", "na"],
    "bb": ["sch", "ber", "ung", "ö", "lich", "ver", "ein", "tz"],
    "cc": ["по", "ст", "ни", "ра", "ов", "ка", "ен", "ли"],
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "count row digest original block spans start end size shard slot keys values words marks at term place word "
    "length piece rank offset score found n_words n_hit contaminated component_id fingerprint first payload lot"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return words


def make_edge_case_texts(seed: int, long_words: int = 30_000) -> list[str | None]:
    """Generate exact and near duplicates, shared passages, periodic texts, unusual whitespace and a very long pair."""
    rng = random.Random(seed)
    passages = [random_words(rng, count) for count in (6, 19, 20, 21, 45, 120)]
    word_lists = [random_words(rng, rng.randint(1, 150)) for _ in range(30)]
    word_lists += [
        sum(rng.choices([*passages, random_words(rng, 8)], k=rng.randint(1, 4)), [])
        for _ in range(80)
    ]
    for count, group_size in (
        (9, 10),
        (30, 12),
        (70, 60),
        (135, 50),
        (600, 8),
        (long_words, 2),
    ):
        base = random_words(rng, count)
        word_lists += [
            apply_random_edits(rng, base, rng.randint(0, 1 + min(count, 600) // 40))
            for _ in range(group_size)
        ]
    word_lists += [["ha"] * 70, ["ha"] * 20, ["ha", "ho"] * 33, ["Ha", "HO"] * 12]
    word_lists += [rng.choices("ab", weights=(9, 1), k=90) for _ in range(12)]
    texts = [
        "".join(
            word + rng.choice([" "] * 200 + ["\n", "\t\r", "\x0b\x0c "])
            for word in words
        )
        for words in word_lists
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n ",
        "one",
        "ONE",
        "É",
        "é",
        "two words",
        " Two\twords",
        "two words",
        "\x00",
    ]
    texts += [texts[100]] * 40
    rng.shuffle(texts)
    return texts


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows of `doc_id`, `text` and optionally `lang` and `source`, adding `n_chars`."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return table.append_column(
        "n_chars",
        pa.array([None if row[1] is None else len(row[1]) for row in rows], pa.int64()),
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("own")))


def make_documents(spark, rows) -> DataFrame:
    return with_colliding_columns(
        spark.createDataFrame(make_documents_table(list(rows)))
    ).repartition(3)


def with_null_and_duplicate_ids(texts: dict[int, str | None]) -> list[tuple]:
    """Return the documents plus a null-ID row, an exact duplicate, and truncated and null texts for an existing ID."""
    sample_id, sample_text = next(
        (doc_id, text) for doc_id, text in texts.items() if text
    )
    return [
        *texts.items(),
        (None, sample_text),
        (sample_id, sample_text),
        (sample_id, sample_text[:-1]),
        (sample_id, None),
    ]


def uses_python(spark, action) -> bool:
    """Return whether any physical plan executed by `action` contains a Python operator."""
    plans = capture_physical_plans(spark, action)
    assert plans
    return any(re.search("Python|Pandas|InArrow", plan) for plan in plans)
