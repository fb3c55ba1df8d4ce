"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from tabletree.sources.tables import create_small_df

# The trailing columns deliberately collide with column names that the operators use internally.
DOC_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long,"
    " n_words string, score string, block string, row_no string, c0 string, spans string, `a.b` map<string, int>"
)
EDGE_CASE_ROWS = [
    (9_000, None),
    (9_001, ""),
    (9_002, " \t\r\n\v\f "),
    (9_003, "Ünï cödé 😀 \x00\x1c 中文 ÉA\r\nline\r\nline\r\n"),
    (9_004, "twice the same row"),
    (9_004, "twice the same row"),
    (None, "a row without an id"),
    (-(2**63), "x" * 5_000),
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark, rows):
    """Create a DataFrame with `DOC_SCHEMA` from (doc_id, text) pairs."""
    extra_columns = dict.fromkeys(
        ["n_words", "score", "block", "row_no", "c0", "spans"], "mine"
    ) | {"a.b": [("key", 1)]}
    records = (
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), **extra_columns}
        for doc_id, text in rows
    )
    return create_small_df(spark, records, DOC_SCHEMA)


def generate_text(seed, n_words, vocabulary=5_000):
    """Generate random text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "w" + "".join("aeioukltns"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def mutate_text(text, seed, n_edits):
    """Replace randomly chosen words with either the text's first word or a new word."""
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice([words[0], f"new{seed}x{edit}"])
    return " ".join(words)


def split_into_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def to_sorted_rows(rows):
    """Return the rows as tuples in a deterministic order, regardless of input order."""
    return sorted(map(tuple, rows), key=repr)
