"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st".split(),
    "de": "sch ung keit ü ö ge be ver ein ich ß zu pf tz ä lich heit".split(),
    "el": "κα το με πο λι σε νο ρα τη μα δι".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    block bucket sender step others has_text learn training_size row piece group slice rank peers
    draw fraction start length offset ids size digest node component leads first_id shard slot Score
    kept failures n_words n_tokens n_bytes removed remainder class_id lang_pred fingerprint
    a.b c`d
""".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words."""
    rng, parts = random.Random(f"{seed}{lang}"), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        parts.append(word + (".\n" if position % 20 == 0 else " "))
    return "".join(parts).strip()


def replace_words(text: str, positions, seed: int = 0) -> str:
    """Replace the words at the given positions with new ones."""
    words = text.split()
    for position in positions:
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build documents with duplicate texts, rows and IDs, shared passages, nulls, special characters and long texts."""
    passage = generate_text(100, 60)
    original = generate_text(1, 200)
    return [
        Doc(5, original),
        Doc(5, original),
        Doc(9, original, None, None),
        Doc(None, original),
        Doc(7, replace_words(original, [100])),
        Doc(-3, f"{generate_text(2, 70)} {passage} {generate_text(3, 30)}"),
        Doc(2**62, f"{generate_text(4, 90, 'de')} {passage}", "de"),
        Doc(11, f"{passage}\n{generate_text(5, 80, 'el')}\n{passage}", "el"),
        Doc(11, generate_text(6, 80, "el"), "el", "books"),
        Doc(12, None),
        Doc(13, ""),
        Doc(None, None, None, None),
        Doc(14, " \t\n\v\f\r "),
        Doc(15, "x"),
        Doc(16, "12345 ... !!! ###"),
        Doc(17, "  Mixed CASE  İstanbul ΟΔΟΣ é don't I'LL go   far\n\n away \x1c\0 "),
        Doc(
            18,
            "日本語のテキスト、スペースなし。" * 40
            + "😀👍🏽 <|endoftext|>\n <|startoftext|>x",
        ),
        Doc(19, "a" * 3000),
        Doc(20, "a" * 70 + "b"),
        Doc(21, "buy it now\n" * 300),
        Doc(22, "é" + "ü" * 40 + "é"),
        Doc(23, "©" + "ü" * 40 + "è"),
        Doc(24, generate_text(7, 30_000)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[Doc], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame, storing each row's list index in ``number``."""
    data = [(*row, len(row.text or ""), index) for index, row in enumerate(rows)]
    schema = (
        "doc_id long, text string, lang string, source string, n_chars long, number int"
    )
    extra_cols = (
        F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES if clashing
    )
    return spark.createDataFrame(data, schema).select("*", *extra_cols)


def collect_in_order(df: DataFrame) -> list:
    """Collect the rows, sorted by ``number``."""
    return sorted(df.collect(), key=lambda row: row.number)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters by default."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def rank_of(doc_id: int | None) -> float:
    """Return a sort key for document IDs that puts nulls last."""
    return float("inf") if doc_id is None else doc_id


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
