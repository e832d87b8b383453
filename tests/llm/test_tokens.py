import io
import os
import random
import zlib

import numpy as np
import pytest

from patronage.llm import sentence_pieces, token_files

TEXTS = ["Some words, and  two spaces.", None, "", " lead\n \n trail ", "naïve 😀 text\x00 <|endoftext|>", "word " * 3000, "tab\tand　wide    space"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i * 7 % 501, rng.choice(TEXTS), "clash") for i in range(501)] + [(None, "no id", ""), (3, "the id again", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string").repartition(6)


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_give_the_ids_back(bits):
    ids = np.random.default_rng(2).integers(0, 2**32, 1003, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids, bits), len(ids)) == ids).all()
    out = io.BytesIO()
    writer = token_files.Writer(out, bits, block_ids=100)
    writer.add(np.array([4, 0, 9]), np.array([False, True, False]), ids[:500], np.array([250, 0, 250]))
    writer.add(np.array([11]), np.array([False]), ids[500:], np.array([503]))
    writer.close()
    source = io.BytesIO(out.getvalue())
    source.size = lambda: len(out.getvalue())
    got = list(token_files.read_documents(source))
    assert [d for d, _ in got] == [4, None, 9, 11]
    assert (np.concatenate([x for _, x in got]) == ids).all()


def test_files_hold_the_ids_of_all_documents_in_order(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        text = f.read()
    tokenizer = Tokenizer.from_str(text)
    files = token_files.write_token_files(docs, text, str(tmp_path / "ids"))
    rows = sorted(token_files.token_digests(files, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    want, start = {}, 0
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want.setdefault(r.doc_id, set()).add((len(ids), zlib.crc32(ids.tobytes())))
    for r in rows:
        assert r.start == start and (r.n_tokens, r.ids_crc32) in want[r.doc_id]
        start += r.n_tokens
    none = token_files.write_token_files(docs.limit(0), text, str(tmp_path / "none"))
    assert token_files.token_digests(none, str(tmp_path / "none")).count() == 0


def test_sentence_pieces_match_the_original_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        data = f.read()
    original = SentencePieceProcessor(model_proto=data)
    encoded = sentence_pieces.encode(docs, data)
    texts = {t or "": original.encode(t or "") for t in TEXTS} | {t: original.encode(t) for t in ("no id", "the id again")}
    rows = encoded.collect()
    assert sorted(map(str, (r.ids for r in rows))) == sorted(str(texts[r.text or ""]) for r in docs.collect())
    assert all(r.restored and r.n_ids == len(r.ids) for r in rows)
    assert sorted(r.text for r in sentence_pieces.decode(encoded, data).collect()) == sorted(r.text or "" for r in docs.collect())


def test_rebuilt_tokenizer_agrees_with_the_original_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        codec = sentence_pieces.Codec(f.read())
    texts = [" " + t for t in TEXTS if t]
    assert [e.ids for e in codec.backend.encode_batch(texts, add_special_tokens=False)] == codec.reference.encode([t[1:] for t in texts])
