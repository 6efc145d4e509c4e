"""Token ids against the tokenizer libraries, and exact round trips through decoding and record files."""

from __future__ import annotations

import io
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe, records

ODD = [None, "", " ", "  a", "x  y", "x\x1c y\x85 z　 \n\n q", "=" * 3001, "ab" * 2000, "it's <|endoftext|> é è", "\n\n  b "]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD + ["".join(rng.choice("abcd éß😀\n\t.,'s12") for _ in range(rng.randrange(400))) for _ in range(80)]


def test_encoding_matches_library_and_decodes(spark, texts):
    path = bpe.default_rank_file()
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(Path(path).read_bytes()), special_tokens={})
    df = spark.createDataFrame([(t, i, i % 7) for i, t in enumerate(texts)], "text string, doc_id long, ids long")
    rows = bpe.decode(bpe.encode(df, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    both = [(r.doc_id, r.ids, r.decoded) for r in bpe.round_trip(df, path).collect()]
    assert both == [(r.doc_id, r.ids, r.decoded) for r in rows]
    assert bpe.encode(df.limit(0), path).count() == 0


def test_records_round_trip_in_document_order(spark, texts, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    ids = [*range(len(texts) - 3), 3, None, None]
    df = spark.createDataFrame(list(zip(texts, ids, strict=True)), "text string, doc_id long").repartition(3)
    index = records.write_records(df, scratch_dir, file)
    read = records.read_records(spark, scratch_dir, index)
    assert read.groupBy(F.spark_partition_id()).agg(F.count_distinct("part").alias("files")).where("files > 1").isEmpty()
    found = records.with_start(read, index).orderBy("start").collect()
    own = sorted(zip(ids, texts, strict=True), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for r, (doc_id, text) in zip(found, own, strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, expected)
        start += len(expected)
    row = index.where("doc_id = 5").first()
    assert records.read_one(scratch_dir, row.part, row.offset, row.n_bytes)[0] == 5


def test_words_are_encoded_once_whatever_mark_follows():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = records._encoder.__wrapped__(path.read_text(encoding="utf-8"))
    work, asked = encoder.encode_new, []
    encoder.encode_new = lambda chunks: asked.extend(chunks) or work(chunks)
    encoder.encode(pa.array([" one one, one. two", " two, it's one's one!"]))
    assert sorted(asked) == [b" it", b" one", b" two", b"!", b"'s", b",", b"."]


def test_records_of_an_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = records.write_records(docs, scratch_dir, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert records.with_start(records.read_records(spark, scratch_dir, index), index).count() == 0


def test_damaged_records_are_noticed():
    whole = records.frame(b"abc") + records.frame(b"defg")
    read = lambda data: list(records.frames(io.BytesIO(data)))
    assert read(whole) == [b"abc", b"defg"]
    for broken in (whole[:-1], whole[:3], whole[:13] + b"X" + whole[14:]):
        with pytest.raises(ValueError, match="damaged"):
            read(broken)
