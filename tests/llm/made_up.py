"""Small test corpora. All text, toxic words, personal data and secrets are synthetic."""

import random
import re
import string

from riskloom.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC_WORDS = ("grumbix", "snarlop", "vexmud")

# Column names that operators use internally but that are also valid in input data.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "size",
    "spans",
    "fingerprint",
    "label",
    "further",
    "place",
)

_SYLLABLES = "ba ko mi tu re la no si de fa gö ñe".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words=80):
    """Generate synthetic text with twelve words per line, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def generate_toxic_text(seed, num_words=80, suffix="s"):
    """Generate synthetic text with two toxic words inserted at random positions."""
    rng = random.Random(seed)
    tokens = generate_text(seed, num_words).split(" ")
    for _ in range(2):
        tokens.insert(
            rng.randrange(len(tokens)),
            rng.choice(TOXIC_WORDS) + rng.choice(["", suffix]),
        )
    return " ".join(tokens)


# (id, text) pairs covering null, empty, blank and very long text, null IDs, duplicate IDs and rows.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "Solo"),
    (904, "Ünï cödé 😀 \x00 two\x1fparts ÀB"),
    (905, generate_text("long", 200_000)),
    (906, generate_text("twice")),
    (906, generate_text("twice")),
    (906, generate_text("same id")),
    (None, generate_text("no id")),
    (None, None),
]


def make_corpus(spark, rows):
    """Build a corpus from (id, text) or (id, text, source) rows, adding ``CONFLICTING_COLUMNS``."""
    records = [
        (doc_id, text, None, (*rest, None)[0], text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    docs_df = create_local_dataframe(spark, records, DOCUMENT_SCHEMA).coalesce(3)
    return docs_df.selectExpr(
        "*", *[f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def make_label_table(spark, label_col, rows):
    """Build a table from (id, label) rows, adding a null ID, a null label and conflicting labels."""
    edge_cases = [(None, 1), (900, None), (903, 0), (903, 1)]
    return create_local_dataframe(
        spark, [*rows, *edge_cases], f"doc_id long, {label_col} int"
    )


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples in null-safe sorted order."""
    return sort_null_safe(
        map(tuple, df.select(*columns or ("doc_id", "text")).collect())
    )


def sort_null_safe(rows):
    """Sort tuples with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def ascii_lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER)


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
