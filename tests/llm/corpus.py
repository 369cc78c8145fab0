"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = "row key size shard slot range rank lot slice place score id copy words hashes start text_hash a.b".split()


class TextGenerator(random.Random):
    """Generates synthetic text from random words."""

    def words(self, count):
        return [
            "".join(self.choices(string.ascii_lowercase + "é", k=self.randint(2, 8)))
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        words = text.split()
        for position in self.sample(range(len(words)), num_edits):
            (words[position],) = self.words(1)
        return " ".join(words)


def table(rows, schema=DOCUMENTS_SCHEMA):
    """Convert tuples to an Arrow table, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(spark, rows):
    return spark.createDataFrame(table(rows))


def numbered(spark, texts):
    return make_documents_df(spark, enumerate(texts))


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def edge_case_rows():
    """Return rows covering nulls in every column, blank, short and very long texts, and duplicate rows and IDs."""
    generator = TextGenerator(0)
    typical_text = generator.text(60)
    other_text = generator.text(50)
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\r\n\x0b\x0c", None),
        (4, "Two\xa0or three WORDS 😀", "web"),
        (5, typical_text, "books"),
        (5, typical_text, "books"),
        (6, typical_text.upper(), None),
        (7, generator.text(120_000), "web"),
        (8, other_text, "web"),
        (8, generator.text(40), "web"),
        (None, other_text, "books"),
        (None, None, None),
    ]


def sample_rows(data_root, table_name, *columns, scale="sf0.01"):
    rows = pq.read_table(
        data_root / scale / f"{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]
