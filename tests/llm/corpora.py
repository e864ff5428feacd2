"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
}

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "block",
    "n_words",
    "score",
    "kept",
    "tokens",
    "class_id",
    "label",
    "digest",
    "a.b",
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER_CASE)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def generate_text(seed, n_words, alphabet="abcdefghiklmnoprstu"):
    """Generate random words, so that texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_words(text, *positions, replacement="changed"):
    return " ".join(
        replacement if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, or from plain texts with their zero-based index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    columns = {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    return spark.createDataFrame(
        pa.table(columns, pa.schema({"doc_id": "int64", "text": "string"}))
    )


def write_corpus(folder, extra_columns=(), **tables):
    """Write the four corpus tables, splitting each across two Parquet files."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column in extra_columns:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        (folder / f"{name}.parquet").mkdir()
        pq.write_table(
            table[: len(table) // 2], folder / f"{name}.parquet" / "0.parquet"
        )
        pq.write_table(
            table[len(table) // 2 :], folder / f"{name}.parquet" / "1.parquet"
        )
    return str(folder)


def read_rows(folder, table_name="documents"):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("question", 25)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "123 456 !!!",
    generate_text(1, 200),
    generate_text(1, 200),
    replace_words(generate_text(1, 200), 90).upper(),
    f"{generate_text(2, 90)}\n{PASSAGE}\t\t{generate_text(3, 90)}\n",
    f"  {PASSAGE.replace(' ', '\r\n', 9)} {generate_text(4, 150)}",
    f"{generate_text(5, 80)} {QUESTION.title().replace(' ', ', ')}. {generate_text(6, 80)}",
    f"{generate_text(7, 40)} {' '.join(QUESTION.split()[3:12])} {generate_text(8, 40)} Short, item",
    "same line\nsame line\n \n \nsame line \nsame line\r\nsame line",
    "go " * 100,
    "ΟΔΟΣ İstanbul STRAẞE e\u0301 \u212a no\u00a0break\u0085next \u2003\x00\x1c\x1f 日本語 😀",
    "#*$%&|<> it's <|endoftext|>x",
    f"MIT License; mit\nlicense, CC-BY cc by-NC. {generate_text(9, 300)} GNU General Public License",
    "Apache Licenses, mİt license, mit licenseé, the Apache\tLicense",
    generate_text(10, 30_000),
    f"{'x' * 40_000}y {'x' * 40_000}z {'a1' * 12_000}",
]
EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, ("en", "de", None)[doc_id % 3], "web", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(100, generate_text(11, 50), "en", None, None)] * 2,
    (None, generate_text(12, 50), "en", "web", 1),
    (None, f"{generate_text(13, 50)} {QUESTION}", None, None, None),
    (-(2**62), generate_text(14, 50), "de", "web", 1),
]
EDGE_CASE_TABLES = {
    "documents": EDGE_CASE_DOCUMENTS,
    "labels": [
        (5, 1, 0),
        (5, 1, 0),
        (6, 0, 1),
        (8, None, None),
        (None, 0, 1),
        (9, 1, 0),
        (0, 0, 0),
        (999, 0, 1),
    ],
    "benchmark": [
        *[(10, QUESTION)] * 2,
        (9, f"{generate_text(15, 5)} {QUESTION}"),
        (2, "short ITEM"),
        (3, None),
        (4, "?!"),
        (None, "one"),
        (5, "go " * 12),
    ],
    "pages": [
        (7, "http://example.com/a", "<p>" + "é" * 49),
        (3, "http://example.com/b c\r\nWARC-Type: revisit", "<p>" + "é" * 49),
        (None, "http://example.com/c", "<p>" + "é" * 49),
        *[(4, None, "x" * 100)] * 2,
        (5, "", "x" * 100),
        (8, "http://example.com/d", "y" * 99),
        (9, "http://example.com/d", "y" * 99),
        (10, "http://example.com/e", None),
        (11, "http://example.com/é", ""),
        (
            12,
            "http://example.com/f",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\r\n",
        ),
        (13, "http://example.com/g", generate_text(16, 300_000)),
    ],
}
