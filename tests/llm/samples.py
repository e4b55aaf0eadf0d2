"""Small test corpora. All text, including junk and abusive content, is synthetic."""

import random

import duckdb
import pyarrow as pa

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

SYLLABLES = "an ble con der en fa gé hol in ja ker lo mi ña or pu qui ren st tion ul ver wa ße".split()

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "doc size key piece shard slot kept id n_rows group group_size recipe fingerprint bucket rate copies "
    "target original ratio measures n_words token_ids score quality content payload a.b"
).split()


def prose(seed, n_words=120):
    """Generate deterministic multi-line prose from synthetic words."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        is_sentence_start = not parts or "." in parts[-1]
        parts.append(word.capitalize() if is_sentence_start else word)
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 8, 4])[0])
    return "".join(parts[:-1]) + "."


def junk(seed):
    """Generate low-quality text by corrupting prose with all caps, symbols, separators or repeated words."""
    corrupt_word = [
        lambda word: word.upper() + "!!",
        lambda word: word + "$$$",
        lambda word: word + " |",
        lambda word: " ".join([word] * 9),
    ][seed % 4]
    return "\n".join(
        " ".join(map(corrupt_word, line.split())) for line in prose(seed).split("\n")
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "no\u00a0break\u2003here \x1c\x85 İSTANBUL ÀB",
    "nul \0 and \1 escapes \1\2",
    "😀 漢字かな交じり文 ३४५ e\u0301\r\n\r\nit's  they'll   \n",
    "x" * 30_000,
    "\n".join(["line"] * 3_000),
    prose("long", 60_000),
]


def documents(spark, texts, sources=("web",)):
    """Build a documents DataFrame with sequential ids from 0 and sources assigned round-robin."""
    rows = [
        (index, text, "en", sources[index % len(sources)], text and len(text) or 0)
        for index, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents(spark):
    """Build documents that cover edge cases.

    Includes unusual texts, a duplicate row, a duplicate id, nulls in every column and clashing column names.
    """
    rows = [(index, text, "en", "web", 0) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100, prose(100), None, None, None)] * 2
    rows += [(101, prose(1), "en", "", 0), (101, prose(2), "en", "", 0)]
    rows += [(None, prose(3), None, "web", 0), (None, None, None, None, None)]
    return with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' as `{name}`" for name in CLASHING_NAMES))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def run_duckdb_sql(statement, **tables) -> pa.Table:
    """Run a DuckDB query over Spark DataFrames, each registered under its keyword name."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return pa.table(connection.sql(statement).arrow())
