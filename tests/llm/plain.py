"""Small helpers for the tests: made-up tables and plain digests."""

import hashlib
import re

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts: list, ids: list | None = None):
    """A documents table of these texts; the ids count from 0 unless given."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in zip(ids, texts)], DOCS)
