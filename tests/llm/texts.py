"""Helpers for generating synthetic test text from syllables."""

from __future__ import annotations

import random
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ba ke di lo mu na pe ri so tu va ze çé ñu".split()
_WORDS = ["the", "of", "and", "to", "in"]
_WORDS += [
    "".join(parts) for count in (2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(_WORDS) + 2)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "x",
    "two words",
    "ÀÉ İK 😀 \x00   end",
    "a\n\na\r\na\n",
]


class TextGenerator(random.Random):
    def words(self, count: int) -> list[str]:
        return self.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)

    def line(self, word_count: int) -> str:
        return " ".join(self.words(word_count)).capitalize() + "."

    def text(self, lines: int = 4, words_per_line: int = 25) -> str:
        return "\n".join(
            self.line(self.randint(words_per_line // 2, 2 * words_per_line))
            for _ in range(lines)
        )

    def edited(self, text: str, edit_count: int) -> str:
        """Apply `edit_count` random word substitutions, deletions or insertions to `text`."""
        words = text.split(" ")
        for _ in range(edit_count):
            index = self.randrange(len(words) or 1)
            delete_count, insert_count = self.choice([(1, 1), (1, 0), (0, 1)])
            words[index : index + delete_count] = self.words(insert_count)
        return " ".join(words)

    def junk(self, text: str) -> str:
        """Corrupt `text` with symbols, menu separators, all caps or a single repeated word."""
        words = text.split()
        variants = ["### ".join(words), " | ".join(words), "!! ".join(words).upper()]
        return self.choice([*variants, " ".join([words[0]] * len(words))])


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of texts, using each list index as `doc_id`."""
    return frame(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(3, "doc_id")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
