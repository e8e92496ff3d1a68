"""Small synthetic corpora and edge-case rows that every operator must handle."""

import hashlib
import random

from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"
# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row others key digest kept score ambiguous lane block count node component place Keep_ID "
    "text_sha256 group_size contaminated item_ids hits secrets admitted doc_key piece_ids "
    "statistics lang_pred language n_words registers turns layout record part packed"
).split()


def random_words(seed, count, vocabulary=5000):
    """Return a list of `count` synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edge_case_rows(first_id):
    """Return rows covering null, blank and huge texts, unusual whitespace, and null or duplicate ids."""
    duplicate_text = " ".join(random_words("twice", 30))
    texts = [None, "", " \t\r\n\x0b\x0c", "one", "É é ß 梦 😀\x00\x1f", duplicate_text]
    texts.append(" ".join(random_words("long", 120_000)))
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[5],
        (rows[5][0], " ".join(random_words("other", 30))),
        (None, duplicate_text),
        (None, None),
    ]


def make_docs_df(spark, rows):
    return create_df(spark, rows, DOCS_SCHEMA)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_untouched(result, docs):
    assert result.dtypes == docs.dtypes
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS) for row in result.collect()
    } == {tuple(CONFLICTING_COLUMNS)}


def get_physical_plan(df):
    """Return the physical plan. After an action on `df`, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_no_python_udfs(df):
    assert not any(
        marker in get_physical_plan(df) for marker in ("Python", "InArrow", "InPandas")
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()
