"""Test chunked BPE encoding against the reference tokenizer run on whole texts."""

import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer, normalizers

from readloom.llm import queries
from readloom.llm.bpe import (
    split_into_chunks,
    decode_documents,
    encode_cores,
    encode_documents,
    join_chunks,
)
from readloom.llm.vocabularies import vocabulary_path
from readloom.llm.word_encoding import WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    write_corpus,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEST_CHARACTERS = [
    *" \n\t\xa0\x85\x1c\u2000\u3000\u200b\u180e\u0301\u1100\u1161'sreE7!Σİ😀"
]
TEST_CHARACTERS += ["<|endoftext|>", "word", " Word", ".", ",", "'ll"]


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
def test_joined_chunks_match_tokenizer_for_any_boundaries(file_name):
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    rng = random.Random(0)
    encoder = WordEncoder(vocabulary_path(file_name))
    chunked_texts = []
    for _ in range(2000):
        text = "".join(rng.choices(TEST_CHARACTERS, k=20))
        boundaries = [
            0,
            *sorted(rng.sample(range(1, len(text)), rng.randint(0, 12))),
            len(text),
        ]
        chunked_texts.append(
            [text[start:stop] for start, stop in zip(boundaries, boundaries[1:])]
        )
    cores = iter(
        encode_cores(encoder, [chunk for chunks in chunked_texts for chunk in chunks])
    )
    joined = join_chunks(
        encoder,
        [[(chunk, next(cores)) for chunk in chunks] for chunks in chunked_texts],
    )
    for chunks, ids in zip(chunked_texts, joined, strict=True):
        assert (
            ids.tolist()
            == tokenizer.encode("".join(chunks), add_special_tokens=False).ids
        ), chunks


@pytest.mark.parametrize("added", [[], ["ka"], ["a.b"]])
@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
def test_word_encoder_matches_tokenizer_on_unicode_text(file_name, added, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    rng = random.Random(1)
    tokenizer.add_tokens(added)
    tokenizer.save(str(tmp_path / file_name))
    characters = list(map(chr, range(0x560)))
    texts = [f"{char} a{char}. {char}{char}b, A{char}" for char in characters]
    texts += [
        "".join(rng.choices(characters + [*" .,"] * 100, k=30)) for _ in range(500)
    ]
    texts += [" ".join(unit * n for n in range(40)) for unit in ("a", "ab", "ö", "Да")]
    texts += [random_text(300, lang=lang) for lang in ("aa", "bb", "cc")] + [
        *EDGE_CASE_TEXTS[1:],
        "a.b",
        "",
    ]
    encoder = WordEncoder(str(tmp_path / file_name))
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert (
            ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ), text
    for text in "", " ", "7", "word":
        assert (
            encoder.encode([text])[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_chunking_is_independent_of_passage_offset():
    passage = random_text(3000, lang="cc").encode()
    standalone = split_into_chunks(passage, 256)
    embedded = split_into_chunks(random_text(180_000, seed=1).encode() + passage, 256)
    assert b"".join(standalone) == passage and all(
        chunk.decode() for chunk in standalone
    )
    assert len(standalone) > 20 and embedded[2 - len(standalone) :] == standalone[2:]


def test_report_matches_tokenizer_and_reuses_shared_chunks(spark, tmp_path):
    passage = random_text(2000, lang="bb")
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILES[0]))
    texts = [f"{random_text(seed * 30, seed)}{passage}" for seed in (1, 2, 3)] + [
        random_text(30_000, seed=4),
        *EDGE_CASE_TEXTS,
    ]
    texts += [random_text(12, seed=5)] * 600
    actual = collect_by_id(queries.bpe_round_trip(spark, write_corpus(tmp_path, texts)))
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert actual[doc_id][1:4] == (
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )
    assert (
        all(actual[n].n_shared_bytes > 0.7 * len(passage) for n in range(3))
        and actual[3].n_shared_bytes == 0
    )


def test_byte_level_ids_decode_to_original_text(spark):
    path = vocabulary_path(TOKENIZER_FILES[1])
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(500, lang="cc")]
    actual = collect_by_id(
        decode_documents(
            encode_documents(documents(spark, texts), path, mean_chunk_bytes=8), path
        )
    )
    assert [actual[n].decoded for n in range(len(texts))] == [
        text or "" for text in texts
    ]


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
def test_null_ids_decode_to_null(spark, file_name):
    encoded_df = spark.createDataFrame(
        [(0, None), (1, [])], "doc_id long, ids array<int>"
    )
    actual = collect_by_id(decode_documents(encoded_df, vocabulary_path(file_name)))
    assert (actual[0].decoded, actual[1].decoded) == (None, "")


def test_rejects_tokenizer_that_adds_prefix(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILES[1]))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="independently"):
        WordEncoder(str(tmp_path / "prefixed.json"))
