"""Builders and helpers for small synthetic test corpora."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq

from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  WORDS ",
    "Ünï İ K 😀 no break here \x00 \x1c\x85 end",
    "﻿漢字だけで書いた文には空白がありません。",
    "x" * 70_000,
    "la " * 30_000,
]
# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = [
    "Score",
    "spans",
    "row",
    "words",
    "size",
    "copies",
    "fingerprint",
    "name",
    "key",
    "_carried_0",
    "a.b`c",
]


def make_prose(seed, num_words):
    rng = random.Random(seed)
    syllables = "an ber cho de eth fi gor hul im jo ka lem mo nu or pe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_low_quality_text(seed, num_words):
    return " ".join(word + "$$$" for word in make_prose(seed, num_words).split())


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def make_document(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def make_numbered_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_documents_df(spark, rows):
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *[f"'mine' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS]
    )


def write_tables(spark, output_dir, **tables):
    for name, (rows, schema) in tables.items():
        pq.write_table(
            make_df(spark, rows, schema).toArrow(), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def read_input_rows(data_dir, table="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def uses_python_workers(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
