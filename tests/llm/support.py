"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from flockwise.runtime import create_local_df
from tests.support import get_physical_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
STOP_WORDS = "the of and to in is that with".split()


def generate_random_words(seed, count, alphabet="aeioubcdfglmnprst"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def prose(seed, sentences=12):
    """Generate sentences that alternate English stop words and random words, with a few sentences per line."""
    rng = random.Random(seed)
    words = iter(generate_random_words(seed, 6 * sentences))
    parts = [
        " ".join(f"{rng.choice(STOP_WORDS)} {next(words)}" for _ in range(6))
        for _ in range(sentences)
    ]
    return "".join(
        part.capitalize() + rng.choice([". ", ". ", ".\n"]) for part in parts
    ).strip()


def corpus(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted_by_id(df, id_col="doc_id"):
    """Collect the rows and sort them by ``id_col``."""
    return sorted(df.collect(), key=lambda row: row[id_col])


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
