"""Build small test corpora. All texts are synthetic."""

import random
import uuid
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n\n",
    "one",
    " Two  WORDS ",
    "nul\x00and\x1fcontrols\x7f",
    "no break wide\u0085next line",
    "İSTANBUL ẞ Kelvin ÉCOLE ǅ",
    "😀 𝔘𝔫𝔦 é 漢字かな ▁marker �",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "x" * 30_000,
]

_WORDS = """
    the of and to in is that for it as with was on be by at from are this have not or an which but
    river mountain village teacher window garden market winter summer morning evening letter story
    question answer reason country history science music paper bridge forest island engine machine
    walked carried opened closed believed remembered followed changed started finished explained
    quiet bright heavy narrow ancient modern simple careful common distant early famous gentle
    people children family friend doctor farmer sailor student worker neighbour captain painter
    between under across through during without before after around against toward beyond beside
    water stone bread light shadow silver copper cotton harbour valley castle station library
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate text by randomly sampling common English words."""
    return " ".join(random.Random(seed).choices(_WORDS, k=n_words))


def generate_lines(seed: int, n_lines: int) -> list[str]:
    """Generate lines unique to this seed using ``generate_text``."""
    return [generate_text(seed * 100_003 + i, 12) for i in range(n_lines)]


def document_rows(texts: Iterable[str | None | tuple]) -> list[dict]:
    """Build ``documents`` rows from texts (with IDs starting at 0) or (doc_id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": None,
            "n_chars": len(text or ""),
        }
        for doc_id, text in pairs
    ]


def write_table(
    folder: Path, rows: list[dict], schema: pa.Schema, n_files: int = 2
) -> str:
    """Write rows round-robin across Parquet files, so that co-locating them requires a shuffle."""
    folder.mkdir(parents=True)
    for file_index in range(n_files):
        arrow_table = pa.Table.from_pylist(rows[file_index::n_files], schema)
        pq.write_table(arrow_table, folder / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def read_rows(folder: Path, table_name: str) -> list[dict]:
    """Read a sample table's rows as dictionaries."""
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()
