"""Tokens aligned word by word against whole texts aligned at once. All texts are
made up for the tests, odd ones on purpose."""

import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmeta.llm import token_alignment
from reelmeta.llm.packing import tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "the the the cat's", None, "", " ", "   ", "a\n\n  b \n", "\n", "\r\n;\r\r x",
         "café 你好 \U0001f600   　  end ", "under▁score", "<s> </s> <|endoftext|> <0x41>", "x" * 5000,
         "word " * 20_000, "int main() {\r\n\treturn 0;\r\n}", "\x1c \x1c\x85 a\x85 b", "l'été déjà 12345 99"]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(tokenizer_path(A))
    a.encode_special_tokens = True
    back = {chr(v): k for k, v in token_alignment.BYTE_CHARACTERS.items()}
    return a, SentencePieceProcessor(model_file=tokenizer_path(B)), back


def _whole(tokenizers, text):
    """``[(A ids, B ids)]`` groups and linked ID pairs of one text; None without tokens."""
    a, b, back = tokenizers
    if not text:
        return None
    found = a.encode(" " + text, add_special_tokens=False)
    parts_a = [bytes(back[c] for c in t) for t in found.tokens]
    ids_b = b.encode(text)
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if b"".join(parts_a) != (" " + text).encode() or b"".join(parts_b) != (" " + text).encode():
        return None
    owner_a = [k for k, p in enumerate(parts_a) for _ in p]
    owner_b = [k for k, p in enumerate(parts_b) for _ in p]
    links = [(found.ids[i], ids_b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
    groups, at_a, at_b = [], 0, 0
    for byte in range(1, len(owner_a) + 1):
        if byte == len(owner_a) or (owner_a[byte] != owner_a[byte - 1] and owner_b[byte] != owner_b[byte - 1]):
            next_a, next_b = owner_a[byte - 1] + 1, owner_b[byte - 1] + 1
            groups.append((found.ids[at_a:next_a], ids_b[at_b:next_b]))
            at_a, at_b = next_a, next_b
    return groups, links


def test_measures_equal_a_plain_count(spark, tokenizers):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[0])]
    plain = [(doc, _whole(tokenizers, text)) for doc, text in rows]
    counts = Counter(pair for _, own in plain if own for pair in own[1])
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = []
    for doc, own in plain:
        groups, links = own or ([], [])
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected.append((doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                         sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
                         hashlib.sha256(shown.encode()).hexdigest() if own else ""))
    documents = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, count int, text_key string").repartition(3)
    found = token_alignment.align_tokenizers(documents, tokenizer_path(A), tokenizer_path(B))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert token_alignment.align_tokenizers(documents.limit(0), tokenizer_path(A), tokenizer_path(B)).count() == 0
    assert token_alignment.align_tokenizers(documents.where("text IS NULL"), tokenizer_path(A), tokenizer_path(B)).count() == 1


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("ab .,;)}'s1\n\r\té▁ 　\x1c\x85你<>|$") | st.characters(codec="utf-8"), min_size=1, max_size=30))
def test_words_align_like_whole_texts(tokenizers, text):
    with open(tokenizer_path(A), encoding="utf-8") as f, open(tokenizer_path(B), "rb") as g:
        aligner = token_alignment.WordAligner.shared(f.read(), g.read())
    words = token_alignment._WORDS.findall(" " + text)
    assert "".join(words) == " " + text
    aligner.learn(set(words))
    shown = [aligner.written[aligner.numbers[w]] for w in words]
    whole = _whole(tokenizers, text)
    assert (None in shown) == (whole is None)
    if whole:
        assert b";".join(shown).decode() == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in whole[0])
