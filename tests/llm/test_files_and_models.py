"""Exact round trips of tokens, archives and vectors, and held-out accuracy. All inputs are made up for the tests."""

import base64
import hashlib
import random
import zlib
from struct import pack

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import plain
from voltgrid.llm import embeddings, packing, quality, token_files, warc
from voltgrid.llm.common import new_folder
from voltgrid.llm.tokens import WordEncoder, tokenizer_json

TEXTS = [None, "", "A  b\n\n c\t", " it's  12 é\nè!", "the quick brown fox " * 1500, "<|endoftext|> x", "x", "x"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(TEXTS), (None, "no id")], "doc_id bigint, text string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts(name):
    encoder = WordEncoder(tokenizer_json(name))
    for text in [*filter(None, TEXTS), "5 km² of", "CO₂, H₂O", "İstanbul", "in İ. Aİ!", "a½ Ⅳ", "Straße, naïve"]:
        assert encoder.encode(text) == encoder.encode_whole(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("text", ["name\tcity\tage\n\n", "12\u00a0km  away", "a\u00a0b\n\nc", "a\tb\tc\n\n\nd", " a\tb", "a\x1cb  c"])
def test_other_white_space_keeps_its_ids(name, text):
    definition = tokenizer_json(name)
    ids = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert WordEncoder(definition).encode(text) == pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(("name", "end"), [("byte_bpe_50k.json", 50256), ("word_bpe_49k.json", 49407)])
def test_special_tokens_in_texts(name, end):
    definition = tokenizer_json(name)
    encoder, fresh = WordEncoder(definition), Tokenizer.from_str(definition)
    for text in ("<|endoftext|>", "one <|endoftext|> two", "one<|endoftext|>\n\ntwo three", "<|endoftext |>"):
        ids = fresh.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == pack(f"<{len(ids)}I", *ids)
        assert (end in ids) == ("<|endoftext|>" in text)


def test_packing(docs):
    definition = tokenizer_json("byte_bpe_50k.json")
    encoder = WordEncoder(definition)
    sequences = packing.pack_documents(docs, definition, capacity=64).collect()
    pieces = {}
    for row in sequences:
        offset = 0
        for p in row.pieces:
            assert p.offset == offset
            pieces[p.doc_id, p.piece] = bytes(row.ids[4 * offset:4 * (offset + p.length)])
            offset += p.length
        assert offset <= 64 and len(row.ids) == 4 * offset
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        own = [pieces[key] for key in sorted(k for k in pieces if k[0] == doc_id)]
        assert b"".join(own) == encoder.encode(text or "") + bytes(4)
        assert all(len(piece) == 256 for piece in own[1:])


def test_token_files(docs, spark):
    folder, definition = new_folder(spark, "test-tokens"), tokenizer_json("word_bpe_49k.json")
    token_files.write_token_files(docs, folder, definition)
    encoder, start = WordEncoder(definition), 0
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda row: row.start)
    for (doc_id, text), row in zip([(None, "no id"), *enumerate(TEXTS)], rows, strict=True):
        ids = encoder.encode(text or "") + (2).to_bytes(4, "little")
        assert tuple(row) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert token_files.read_document(spark, folder, 6)[0].tobytes() == encoder.encode("x") + (2).to_bytes(4, "little")


def test_archives(spark):
    html = [None, "", "same", "same", "é" * 1000, "WARC/1.1\r\nfalse start WARC/1.1\r\n", "ends\r\n\r\n", "same"]
    pages = spark.createDataFrame([(i, f"http://x/ {i}", h) for i, h in enumerate(html)] + [(None, None, "other")],
                                  "page_id bigint, url string, html string")
    rows = {row.page_id: row for row in warc.archive_pages(pages, chunk_bytes=7).collect()}
    assert len(rows) == len(html) + 1
    first = {}
    for page, payload in enumerate(html):
        data = (payload or "").encode()
        original = first.setdefault(data, page)
        assert tuple(rows[page])[1:] == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                         "response" if original == page else "revisit", None if original == page else original)


def test_archives_with_versions_everywhere(spark):
    # Made-up pages and addresses that hold the line between records, or its beginning, at their ends and at chunk ends.
    version = "WARC/1.1"
    html = [version, version + "\r\n", "x" * 12 + version, version * 3, "\r\n\r\n" + version, "WARC/1.1\r\n\r\nWARC/1."]
    pages = spark.createDataFrame([(i, f"http://example.org/{version}", payload) for i, payload in enumerate(html)],
                                  "page_id bigint, url string, html string")
    for size in (5, 8, 20, 1000):
        rows = {row.page_id: row.payload_digest for row in warc.archive_pages(pages, chunk_bytes=size).collect()}
        assert rows == {i: base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode() for i, payload in enumerate(html)}


@pytest.mark.parametrize("size", [1, 2, 3, 8, 16, 32, 64])
def test_close_vectors_share_a_filter(size):
    make = np.random.default_rng(size + 100)
    one, other = make.normal(size=(2, 2000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = 0.955 * one + np.sqrt(1 - 0.955**2) * other / np.linalg.norm(other, axis=1, keepdims=True) if size > 1 else one
    shared = [len(np.intersect1d(a, b)) > 0 for a, b in zip(embeddings.list_filters(one), embeddings.list_filters(other))]
    assert np.mean(shared) >= 0.99


def test_vectors(spark):
    random_state = np.random.default_rng(5)
    centres = random_state.normal(size=(40, 64))
    vectors = [(c + 0.1 * random_state.normal(size=64)).tolist() for c in centres for _ in range(5)]
    vectors += [vectors[0], [0.0] * 64, [float("nan")] * 64, None, [None] * 64, [], [1.0, 2.0], [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    got = {row.vec_id: row for row in embeddings.near_vectors(frame).collect()}
    expected = plain.cosines([v if v and len(v) == 64 else None for v in vectors]) >= 0.95
    np.fill_diagonal(expected, False)
    links = np.array([got[i].n_links for i in range(len(vectors))])
    assert (links[:-2] <= expected.sum(0)[:-2]).all() and links[:-2].sum() >= 0.9 * expected.sum()
    assert links[-2] == links[-1] == 1 and got[len(vectors) - 1].component_id == len(vectors) - 2


def test_quality_on_held_out_documents(spark):
    choose = random.Random(3)
    words = ["ground", "river", "stone", "over", "light", "the", "a", "with"]
    rows = []
    for i in range(600):
        text = " ".join(choose.choice(words) for _ in range(choose.randint(5, 60)))
        rows.append((i, text if i % 4 else text.upper().replace(" ", "!! "), int(i % 4 > 0)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    scores = quality.score_quality(frame.select("doc_id", "text"), frame.select("doc_id", "quality")).collect()
    held = [row for row in scores if row.held_out]
    assert len(scores) == 600 and held
    assert np.mean([row.predicted == int(row.doc_id % 4 > 0) for row in held]) > 0.95
    alone = quality.score_quality(frame.select("doc_id", "text"), frame.select("doc_id", "quality").limit(0))
    assert {row.score for row in alone.collect()} == {0.5}
