"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.sources.tables import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th e ing wh sh ed ly ou a st".split(),
    "de": "sch ung keit ü ei ch tz pf en ö".split(),
    "ru": "ст о ен и ов а ть пр ы ни".split(),
}

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
score lang_pred rate copy fingerprint licenses kept n_words n_removed start offset key data version count
_record _document _spans _rate _draw _count _place _source _accepted
""".split()


def generate_text(seed: int, n_words: int = 60, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    if lang == "en":
        words[::5] = rng.choices(["the", "of", "and", "with"], k=len(words[::5]))
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, n_words, 12)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return regular documents, then edge cases: nulls in every column, duplicate texts, rows and ids, and extreme texts."""
    rows = [
        (n, generate_text(n, 30 + n, lang), lang, f"s{n % 4 // 3}")
        for n, lang in enumerate([*SYLLABLES] * 12)
    ]
    rows += [
        (100, None, "en", "s0"),
        (101, "", "de", None),
        (102, " \t\n\x0b\x0c\r ", None, "s0"),
        (103, "12 + 34 = 46 ́ 😀", None, None),
        (104, "One", "en", "s1"),
        (105, rows[0][1], None, "s1"),
        (106, rows[3][1].upper().replace("\n", "  "), "en", "s0"),
        (
            107,
            f"é{rows[1][1][:150]}ü\x00 {generate_text(107)} Released under the MIT License.",
            "en",
            "s0",
        ),
        (108, generate_text(108, 30_000), "en", "s2"),
        (109, "ab " * 3000 + "x" * 5000, None, "s0"),
        (
            110,
            "x" * 700 + "\n- wait...\n- wait...\n \n \n<|endoftext|> I'll  go  , ΑΣ.",
            None,
            "s0",
        ),
        rows[5],
        (6, generate_text(600), "en", "s0"),
        (None, rows[2][1], "ru", "s0"),
        (None, None, None, None),
        (-(2**62), rows[8][1][40:], "ru", "s1"),
        (2**62 + 1, generate_text(601), "en", "s1"),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    return documents.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def assert_conflicting_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that the columns from :func:`with_conflicting_columns` are unchanged, except the operator's own outputs."""
    assert len(set(result.columns)) == len(result.columns)
    table = result.toArrow()
    for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]:
        assert all(value == "theirs" for value in table[name].to_pylist()) != (
            name in overwritten_columns
        ), name


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
