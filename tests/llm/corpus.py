"""Small test corpora. All texts, personal details and insults in these tests are synthetic."""

import random
import re

import duckdb

from inkmill.llm import queries

SYLLABLES = (
    "ba be da de fa fe ga ge ka ke la le ma me na ne pa pe va ve za ze é ü ñ".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "  Two  words \n",
    "It's  we'll I'M 1234 5.6 !!! ...",
    "aaaaaaa aaaa ababab ====== \n\n\n x",
    "İstanbul ΟΔΟΣ ẞ é ﬁ 日本語のテキスト 😀👍🏽 नमस्ते",
    "no\xa0break \xa0 next\x85 line  em　 wide \x1c\x1f control\x00null",
    "before <|endoftext|> after  <|endoftext|>  <|startoftext|>x<|ENDOFTEXT|>",
    "x" * 5000,
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score size length offset sequence_id copies document masked spans row rank count group pivot cluster_id n_tokens "
    "fingerprint weight target position license terms ids"
).split()


def prose(seed, words):
    """Generate deterministic synthetic text with the given number of words."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in random_words)


def replace_words(text, positions, prefix="changed"):
    """Replace the word at each given position with `prefix` followed by that position."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text, width=5):
    """Return lowercase word shingles, including duplicates. Text with fewer than `width` words yields one shingle."""
    words = split_words((text or "").lower())
    return [tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]


def documents(spark, texts):
    """Create a documents DataFrame from texts (assigned ids 0, 1, 2, ...) or (id, text[, source]) tuples."""
    rows = [
        (*text, "web")[:3] if isinstance(text, tuple) else (i, text, "web")
        for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return df.selectExpr(
        "doc_id", "text", "'en' AS lang", "source", "bigint(length(text)) AS n_chars"
    )


def edge_case_rows():
    """Return rows covering the edge-case texts, a very long text, a duplicate row and a null id."""
    return [
        *enumerate([*EDGE_CASE_TEXTS, prose("long", 60_000)]),
        (3, EDGE_CASE_TEXTS[3]),
        (None, "no id at all"),
    ]


def with_conflicting_columns(df):
    """Add a string column for each name in `CONFLICTING_COLUMNS`."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sorted_doc_ids(df):
    """Collect the `doc_id` values in ascending order, mapping null to -1."""
    return sorted(
        -1 if row.doc_id is None else row.doc_id
        for row in df.select("doc_id").collect()
    )


def run_statement(query_name, data_dir, table):
    """Run a query's reference SQL on one table in DuckDB and return the result, asserting it is non-empty."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        rows = connection.sql(queries.get_reference_sql(query_name)).fetchall()
    assert rows
    return rows
