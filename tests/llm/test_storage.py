"""Round trips: web archives and packed token sequences."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hypotheca.llm import packing, web_archive


def test_archives_return_every_page(spark, tmp_path):
    page = "<p>é" + "x" * 200
    pages = [(1, "http://a/", page), (2, "http://b/\r\nX: y", page), (3, None, page), (4, "http://c/", "small"),
             (5, "http://d/", "small"), (6, "http://e/", None), (7, "http://f/", ""), (8, "g", "\r\n\r\n" * 50_000),
             (None, "h", page), (1, "http://a/", page)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, file string")
    folder = str(tmp_path / "archives")
    index = web_archive.write_archives(df, folder)
    assert index.count() == len(pages)
    got = sorted(((r["page_id"] or 0, r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"])
                  for r in web_archive.read_records(index, folder).collect()), key=str)
    want = []
    for page_id, _, html in pages:
        data, revisit = (html or "").encode(), page_id in (2, 3)
        want.append((page_id or 0, "revisit" if revisit else "response", 1 if revisit else None, len(data),
                     hashlib.sha256(data).hexdigest()))
    assert got == sorted(want, key=str)
    one = web_archive.read_records(index.where("url = 'http://c/'"), folder).collect()
    assert [bytes(r["payload"]) for r in one] == [b"small"]


def test_repeated_identifiers_keep_each_payload(spark, tmp_path):
    pages = [(1, "a", "x" * 200), (2, "b", "x" * 200), (2, "c", "y" * 200)]
    folder = str(tmp_path / "archives")
    index = web_archive.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    got = {r["url"]: r["record_type"] for r in web_archive.read_records(index, folder).collect()}
    assert got == {"a": "response", "b": "revisit", "c": "response"}


def test_neighbouring_ranges_are_read_at_once():
    gap = web_archive.LARGEST_GAP
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 16 + gap, 5), ("b", 0, 5)]
    assert list(web_archive.joined_ranges(rows)) == [rows[:2], rows[2:3], rows[3:]]


def test_cuts_cover_a_document():
    for tokens in [*range(1, 3000), 4096, 100_001]:
        pieces = packing.cuts(tokens)
        assert sum(pieces) == tokens and max(pieces) <= packing.CAPACITY
        assert len(pieces) == 1 or min(pieces) >= packing.SHORTEST or tokens % packing.CAPACITY < packing.SHORTEST


@pytest.mark.parametrize("rows", [0, 400])
def test_packed_pieces_restore_every_document(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rng = random.Random(8)
    letters = "abcdeé 😀\n.'s 12  "
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 4000))) for _ in range(rows)]
    texts += [None, "", "<|endoftext|> and on", "word " * 30_000] if rows else []
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, start int")
    pieces = packing.pack(df, path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    by_doc = dict(list(pieces.sort_values("start").groupby("doc_id")))
    assert len(by_doc) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in by_doc[i].itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length])
            at += piece.length
        assert at == len(ids)
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert (group["offset"] == group["length"].cumsum() - group["length"]).all() and group["length"].sum() <= packing.CAPACITY
    if rows:
        assert pieces["length"].sum() >= 0.95 * packing.CAPACITY * pieces["sequence_id"].nunique()
