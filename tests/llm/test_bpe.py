"""Test the BPE prefix table against tiktoken and check that round trips are lossless."""

import random
import sys

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import bpe
from tests.llm.corpora import collect_sorted_by_id, documents, make_overlapping_texts

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [*" " * 6, *"\n\t\r\x1c\x85\xa0 　'stdS1²é€«.!中😀\x00"]
TEXT_FRAGMENTS += ["'ll", "the", "<|endoftext|>"]
# Two letters and a digit added after Unicode 16.
TEXT_FRAGMENTS += ["\u088f", "\U000323b0", "\U00011de0"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def make_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, pattern, monkeypatch):
    monkeypatch.setattr(bpe, "_CHUNK_BYTES", 5000)
    monkeypatch.setattr(bpe, "_MAX_REMEMBERED", 1000)
    rng = random.Random(1)
    texts = make_overlapping_texts(seed=1) + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=80)) for _ in range(400)
    ]
    texts += ["ab" * 10_000, " " * 3000 + "x", "=" * 999]
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(documents(spark, texts), ranks, pattern=pattern), ranks)
    )
    encode = make_reference_encoder(ranks, pattern)
    assert [row.token_ids for row in rows] == [encode(text or "") for text in texts]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\p{M}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    text = "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    expected = bytes(make_reference_encoder(BYTE_RANKS, pattern)(text)).decode()
    assert set(bpe.PreTokenizer(pattern)(text)) ^ set(expected) == set()


def test_reencoding_edited_texts_matches_full_encoding(spark, ranks):
    rng = random.Random(2)
    encode = make_reference_encoder(ranks)
    cases = [
        ("new text", None),
        (None, encode("old text")),
        ("a b c", [10**6]),
        ("", []),
    ]
    for _ in range(600):
        fragments = rng.choices(TEXT_FRAGMENTS, k=30)
        old_ids = encode("".join(fragments))
        pos = rng.randrange(34)
        fragments[pos : pos + rng.randrange(3)] = rng.choices(
            TEXT_FRAGMENTS, k=rng.randrange(3)
        )
        cases.append(("".join(fragments), old_ids))
    docs_df = spark.createDataFrame(
        cases, "text string, token_ids array<int>"
    ).coalesce(2)
    rows = bpe.reencode(docs_df, ranks).collect()
    assert [row.token_ids for row in rows] == [encode(text or "") for text, _ in cases]


@settings(max_examples=60, deadline=None)
@given(st.randoms(use_true_random=True))
def test_every_prefix_matches_tiktoken_after_appends_and_edits(rng):
    ranks, tokens = dict(BYTE_RANKS), [b"a", b"b"]
    for _ in range(25):
        ids = make_reference_encoder(ranks, ".+")(
            (rng.choice(tokens) + rng.choice(tokens)).decode()
        )
        if len(ids) == 2:
            tokens.append(b"".join(list(ranks)[rank] for rank in ids))
            ranks[tokens[-1]] = len(ranks)
    table, encode, text = (
        bpe.PrefixTable(ranks),
        make_reference_encoder(ranks, ".+"),
        "",
    )
    for _ in range(6):
        fragment = "".join(rng.choices("aab", k=rng.randrange(12)))
        if rng.random() < 0.5:
            text += fragment
            table.append(fragment.encode())
        else:
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + fragment + text[pos + 2 :]
            table.edit(text.encode())
        prefix_lengths = range(len(text) + 1)
        assert [table.tokens(n) for n in prefix_lengths] == [
            encode(text[:n]) for n in prefix_lengths
        ]


def test_decode_handles_null_and_unknown_ids(spark):
    id_lists = [None, [], [104, 105], [104, None], [256], [-1], [10**6]]
    tokens_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id int, token_ids array<int>"
    )
    decoded = [
        row.decoded for row in collect_sorted_by_id(bpe.decode(tokens_df, BYTE_RANKS))
    ]
    assert decoded == [b"", b"", b"hi", None, None, None, None]


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"abc": 256, b"ab": 257}])
def test_rejects_invalid_bpe_vocabulary(ranks):
    with pytest.raises(ValueError):
        bpe.PrefixTable(ranks)
