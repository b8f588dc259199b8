"""Synthetic test texts, including deliberate edge cases."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LABELLED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ti mu ra ne so ki ta mo nu e an".split(),
    "bb": "sch ung ber ein lich keit ver en st ä e an".split(),
    "cc": "eau que ment oi é tion le ré ai ç e an".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "  two  spaces   and\n\nbreaks \n and a tail  ",
    "It's we'll I'M 1234567 3.14 !!! #$%",
    "café café İSTANBUL ΟΔΟΣ ß \U0001f321\U0001f469‍\U0001f4bb 日本語 の",
    "a  b 　 c  d\u0085 e  f\x1c g\x00 h",
    "before <|endoftext|> after  <|endoftext|><|startoftext|>\n\n <|endoftext|>",
    "a" * 3001,
    "xyz" * 4000,
]


def generate_prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def generate_noisy_texts(rng: random.Random, count: int) -> list[str]:
    """Generate short texts that mix whitespace with varied character classes and special tokens."""
    alphabet = [
        *"  aet'sA1.,!\n\n\t",
        "é",
        "́",
        " ",
        "　",
        "語",
        "\U0001f321",
        "the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(count)]


def frame(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most two partitions."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(2)


def decode_token_ids(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()
