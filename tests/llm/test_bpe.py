"""Test BPE encoding and decoding against the tokenizers library."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hirelake.llm import bpe, bpe_rules
from hirelake.llm.bpe_rules import load_rules
from hirelake.llm.queries import TOKENIZER_FILE, load_word_tokenizer
from hirelake.llm.transducer import compile_transducer, mmap_transducer
from hirelake.llm.words import bytes_and_offsets
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\xa0 ",
    "It's  THEY'LL 'sam !'s 12,345",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>́<|endoftext|",
    "é ́ ΟΔΟΣ İstanbul ǅ ẞ ﬁ Å 가 \x00\x1c\x85",
    "👩‍👩‍👧 日本語、テキスト ½ ٣",
    "a" * 3001 + " " + "!" * 999 + " aaaaa ababab",
    generate_text(1, 2000).replace(" ", ""),
    generate_text(2, 30_000),
]


@pytest.fixture(scope="module")
def rules():
    return load_word_tokenizer()


def reference_tokenize(rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("entries", [0, 5, 50_000])
def test_lexicon_size_does_not_affect_token_ids(spark, rules, entries):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs_df = create_documents_df(spark, *rows)
    encoded_df = bpe.encode(docs_df, bpe.build_lexicon(docs_df, rules, entries))
    assert_rows_equal(bpe.decode(encoded_df, rules), reference_tokenize(rows))


def test_matches_reference_across_basic_multilingual_plane(spark, rules):
    chars = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    words = [f"a{char}{char}1" for char in chars]
    rows = [
        (offset, " ".join(words[offset : offset + 256]))
        for offset in range(0, len(words), 256)
    ]
    encoded_df = bpe.encode(
        create_documents_df(spark, *rows),
        bpe.build_lexicon(create_documents_df(spark), rules),
    )
    assert_rows_equal(bpe.decode(encoded_df, rules), reference_tokenize(rows))


@pytest.mark.parametrize("passes", [0, 3, bpe_rules._JOINT_PASSES])
def test_merges_match_reference_for_any_word_length(rules, monkeypatch, passes):
    monkeypatch.setattr(bpe_rules, "_JOINT_PASSES", passes)
    rng = Random(passes)
    stems = [
        token.lower() for token in rules.tokens if token.isascii() and token.isalpha()
    ]
    words = ["".join(rng.choices(stems, k=count)) for count in (1, 60_000, 2, 300, 40)]
    words += ["a", "a" * 1001, "ab" * 333 + "a", "日本語" * 99]
    order, ids, counts = rules.merges.apply(*bytes_and_offsets(pa.array(words)))
    merged = zip(order.tolist(), np.split(ids, np.cumsum(counts)[:-1]), strict=True)
    expected = {
        index: token_ids for index, token_ids, _ in reference_tokenize(enumerate(words))
    }
    assert {index: token_ids.tolist() for index, token_ids in merged} == expected


def test_readable_decoding_restores_normalised_words(spark, rules):
    docs_df = create_documents_df(
        spark, (1, "Crème  BRÛLÉE, 日本<|endoftext|>"), (2, None)
    )
    decoded_df = bpe.decode(
        bpe.encode(docs_df, bpe.build_lexicon(docs_df, rules)), rules, readable=True
    )
    assert_rows_equal(
        decoded_df.drop("ids"), [(1, "crème brûlée , 日本 <|endoftext|>"), (2, "")]
    )


def test_handles_null_ids_unknown_ids_and_empty_input(spark, rules):
    encoded_df = create_df(spark, "ids array<int>", ([0, None, -1, 10**6, 1],), (None,))
    assert_rows_equal(
        bpe.decode(encoded_df, rules).select("decoded"), [('! "',), ("",)]
    )
    assert (
        bpe.encode(
            create_documents_df(spark),
            bpe.build_lexicon(create_documents_df(spark), rules),
        ).count()
        == 0
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        load_rules(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_transducer_shares_suffix_states():
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ed": 3, b"ing": 4}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # One start state, four shared by the stems, one after "e", two within "ing", and two end states.
    assert compile_transducer(entries).states == 10


def test_memory_mapped_transducer_matches_exactly_its_entries(tmp_path):
    rng = Random(1)
    byte_sequences = (
        rng.choices(b"ab\x00\xf4", k=rng.randint(1, 6)) for _ in range(900)
    )
    words = sorted(set(map(bytes, byte_sequences)))
    entries = {word: rng.choices(range(3), k=rng.randint(0, 4)) for word in words[::2]}
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries).to_bytes())
    transducer = mmap_transducer(str(tmp_path / "lexicon"))
    found_mask, ids, counts = transducer.look_up(*bytes_and_offsets(pa.array(words)))
    assert list(found_mask) == [word in entries for word in words]
    assert [
        list(token_ids) for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == list(entries.values())
