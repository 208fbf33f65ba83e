"""The jobs over a small folder of tables. Texts, labels and secrets are made up for the test."""

import hashlib
import random
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wayfarer.llm import queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone garden window market silver candle bridge morning forest letter winter table summer music".split()
TOKEN = "9f86d081884c7d659a2feaa0c55ad015"


def made_up():
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices(WORDS, k=80)) + (" you nitwit, you nitwit" if i % 5 == 0 else "") for i in range(300)}
    return texts | {301: texts[1], 302: f"é {texts[2]} token = {TOKEN}", 303: "", 304: None}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en", "press", len(text or "")) for i, text in made_up().items()]
    spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None)], DOCS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_secrets_are_listed_and_hashed_by_place(spark, folder):
    found = by_id(queries.document_secrets(spark, folder))
    text = made_up()[302]
    start, end = text.index(TOKEN), len(text)
    known = f"assign:{text.index('token')}:{end},hex:{start}:{end}"
    assert (found[302].n_assign, found[302].n_access, found[302].n_hex) == (1, 0, 1)
    assert found[302].base_sha256 == hashlib.sha256(known.encode()).hexdigest() and found[302].spans.startswith(known)
    assert found[304].spans == "" and found[304].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_fingerprints_are_hexadecimal_and_copies_share_a_component(spark, folder):
    found = by_id(queries.document_near_duplicates(spark, folder))
    assert all(len(row.fingerprint) == 16 and int(row.fingerprint, 16) >= 0 for row in found.values())
    assert found[301].component_id == 1 and found[303].fingerprint == "0" * 16 and found[304].component_id == 303


def test_held_out_documents_follow_from_the_id(spark, folder):
    found = queries.document_toxicity(spark, folder).collect()
    assert len(found) == 306
    for row in found:
        assert row.held_out == (zlib.crc32(str("" if row.doc_id is None else row.doc_id).encode()) % 4 == 2)
        assert row.predicted == int(row.score >= 0.3)
        assert row.doc_id is None or row.doc_id >= 300 or row.predicted == int(row.doc_id % 5 == 0)


def test_pieces_carry_the_checksum_of_their_tokens(spark, folder):
    encode = Tokenizer.from_file(queries.tokenizer("word_bpe_49k.json"))
    pieces = queries.document_packing(spark, folder).where("doc_id in (2, 302, 303, 304)").collect()
    assert {row.doc_id for row in pieces} == {2, 302, 303, 304}
    for row in pieces:
        ids = [*encode.encode(made_up()[row.doc_id] or "", add_special_tokens=False).ids, 2]
        cut = ids[row.start : row.start + row.length]
        assert row.doc_tokens == len(ids) and row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in cut))


def test_pipeline_keeps_clean_documents_once(spark, folder):
    kept = {row.doc_id for row in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    clean = {i for i in range(300) if i % 5}
    assert clean - kept == set() and not kept & {i for i in range(300) if i % 5 == 0}
    assert 302 in kept and 301 not in kept


def test_stages_take_empty_tables(spark, folder):
    docs = spark.createDataFrame([], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
