"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
import string

from wellcast.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents(spark, rows, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENT_SCHEMA).repartition(partitions)


def random_words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7)))
        for _ in range(count)
    ]


def prose(seed, n_words=120, sentence_words=8):
    """Generate sentences of random words. Different seeds produce unrelated texts."""
    words = random_words(seed, n_words)
    return " ".join(
        " ".join(words[i : i + sentence_words]).capitalize() + "."
        for i in range(0, n_words, sentence_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def has_no_python_udfs(df):
    return not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
