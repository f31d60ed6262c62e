"""End-to-end pipeline test on a synthetic corpus with one injected case per stage."""

from tokenizers import Tokenizer

import corpus_pipeline
from readloom.llm.vocabularies import vocabulary_path
from tests.llm.corpus import SYLLABLES, collect_by_id, random_text, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (10 * n + k, random_text(400, 10 * n + k, lang), lang)
        for n, lang in enumerate(SYLLABLES)
        for k in range(5)
    ]
    passage = random_text(60, seed=100)
    item = random_text(20, seed=101)
    injected_rows = [
        (50, "12 34 ..."),
        (51, clean_rows[0][1]),
        (52, clean_rows[1][1].upper()),
        (53, f"{random_text(300, 102)}1{passage}"),
        (54, f"{passage}2{random_text(300, 103)}"),
        (55, f"{random_text(300, 104)} {item}"),
    ]
    actual = collect_by_id(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, clean_rows + injected_rows, [item])
        )
    )
    expected = {doc_id: text for doc_id, text, _ in clean_rows} | {
        53: f"{random_text(300, 102)}1",
        54: f"2{random_text(300, 103)}",
    }
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    assert {doc_id: (row.n_chars, row.ids) for doc_id, row in actual.items()} == {
        doc_id: (len(text), tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in expected.items()
    }
