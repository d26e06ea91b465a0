"""Synthetic documents and reference implementations shared by several tests."""

import re
import string
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from simrec.llm.joins import BROADCAST_ROWS_CONF
from tests.support import make_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
# Disable broadcast joins so that small tables use the same join strategy as large ones.
NO_BROADCAST_CONFIG = {
    BROADCAST_ROWS_CONF: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
VOCABULARY = list(
    map("".join, product("ka lo mi ré su ta ne po vi da".split(), repeat=3))
)
_ZIPF_WEIGHTS = [1 / (rank + 3) for rank in range(len(VOCABULARY))]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words))


# Synthetic edge cases: null, blank, unusual whitespace and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "one",
    "É é İ ß \U0001f600 e\u0301 中文",
    "no\u00a0break\u2028or\u0085space\x1chere \x00 nul",
    "a a a a a a",
    "line\nline\r\nline\n \n \n\nline",
    "#*$%&|<> it's 'quoted'  twice  \n\n\n end ",
]
LONG_TEXT = prose(Random(0), 320_000)


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in column_names})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", plan))
