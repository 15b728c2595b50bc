"""Test the transducer, and check encoding and decoding against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from martforge.llm import queries
from martforge.llm.byte_bpe import ByteBpe
from martforge.llm.tables import read_corpus_table
from martforge.llm.tokens import (
    count_words,
    decode_ids,
    encode_texts,
    load_codec,
    with_lexicon,
)
from martforge.llm.transducer import Transducer, compile_transducer
from martforge.sources.tables import create_small_table
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY_PATH = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(str(VOCABULARY_PATH))
BPE = ByteBpe(VOCABULARY_PATH.read_bytes())
TEXT_FRAGMENTS = [
    *" \n\t'stdé1٣!😀中\x00\x1c\x85\u00a0\u3000\u0301",
    "  ",
    "re",
    "ll",
    "<|endoftext|>",
    "<|end",
    "a" * 60,
]


def reference_token_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def build_transducer(lexicon: dict[bytes, list[int]], output_dir: Path) -> Transducer:
    (output_dir / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(str(output_dir / "lexicon"))


@pytest.mark.parametrize("size", [0, 1, 300])
def test_transducer_lookup_matches_lexicon(tmp_path, size):
    rng = random.Random(size)
    words = [
        "".join(rng.choices("ab\x00é中", k=rng.randint(0, 5))).encode()
        for _ in range(600)
    ]
    lexicon = {
        word: rng.choices([0, 1, 50_000], k=rng.randint(0, 3)) for word in words[:size]
    }
    assert build_transducer(lexicon, tmp_path).look_up(pa.array(words)).to_pylist() == [
        lexicon.get(word) for word in words
    ]


def test_transducer_shares_suffix_states(tmp_path):
    stems = {b"walk": [1], b"talk": [2]}
    suffixes = {b"": [], b"ed": [3], b"ing": [4]}
    lexicon = {
        stem + suffix: stems[stem] + suffixes[suffix]
        for stem in stems
        for suffix in suffixes
    }
    # Expect the initial state, one state after each of [wt], a, l, k, e, i, n and [dg], and the final state.
    assert build_transducer(lexicon, tmp_path).state_count == 10


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_split_and_merge_match_reference_tokenizer(texts):
    words, offsets = BPE.split(pa.array(texts))
    ids = BPE.merge(words)
    actual = [
        ids[start:end].flatten().to_pylist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [reference_token_ids(text) for text in texts]


def test_report_matches_reference_tokenizer(spark, medium_dir):
    report = collect_by_id(queries.token_round_trip(spark, medium_dir))
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    assert len(report) == len(docs)
    for doc in docs:
        ids = reference_token_ids(doc.text)
        hash_inputs = ",".join(map(str, ids)), LIBRARY.decode(
            ids, skip_special_tokens=False
        )
        assert report[doc.doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )


def test_lexicon_keeps_most_frequent_words_and_excludes_ties_at_cutoff(spark):
    docs = create_documents_df(spark, [" cat cat cat dog dog eel eel fox", None])
    codec = load_codec(spark)
    assert dict(count_words(docs, codec).collect()) == Counter(
        {b" cat": 3, b" dog": 2, b" eel": 2, b" fox": 1}
    )
    lexicon = Transducer(SparkFiles.get(with_lexicon(codec, docs, max_words=2).lexicon))
    assert lexicon.look_up(pa.array([" cat", " dog", " eel"])).to_pylist() == [
        reference_token_ids(" cat"),
        None,
        None,
    ]


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        "a<|endoftext|> b",
        " " * 50_000,
        generate_text(0, 20_000).replace(" ", ""),
        generate_text(1, 50_000, "cc"),
    ] * 2
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    codec = with_lexicon(load_codec(spark), docs, max_words=50)
    rows = decode_ids(encode_texts(docs, codec), codec).collect()
    assert [(row.ids, row.decoded, row.row) for row in rows] == [
        (reference_token_ids(t), t or "", "mine") for t in texts
    ]


def test_decoding_invalid_ids_matches_reference_tokenizer(spark):
    truncated_ids = reference_token_ids("a😀")[:-1]
    ids_df = create_small_table(
        spark,
        [(None,), ([],), (truncated_ids,), ([64, None, -1, 10**6, 65],)],
        "ids array<int>",
    )
    decoded = [row.decoded for row in decode_ids(ids_df, load_codec(spark)).collect()]
    assert decoded == ["", "", LIBRARY.decode(truncated_ids), "ab"]


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert encode_texts(docs, with_lexicon(load_codec(spark), docs)).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(spark, str(VOCABULARY_PATH.with_name("word_bpe_49k.json")))
