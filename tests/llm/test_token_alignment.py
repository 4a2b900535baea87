"""Token alignment against plain Python with the tokenizers' own libraries, over texts made up for the test."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from treeframe.llm import token_alignment as T

TEXTS = [
    "The quick brown fox's den, 1234 steps away.",
    "Überraschung: naïve café — 東京タワー 🙂🙂 und ein <|endoftext|> im Text",
    "",
    None,
    "  two  spaces\n\n\tand tabs \x00\x1f end  ",
    "a ▁ sign that one tokenizer takes for a space",
    "The quick brown fox's den, 1234 steps away.",
    " ",
    "x",
    "word " * 3000 + "and a <unk> <0x41> tail",
    " " * 50_000 + "end",
]


@pytest.fixture(scope="module")
def both():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def spans(tokens):
    out, at = [], 0
    for i, raw in tokens:
        out.append((i, at, at + len(raw)))
        at += len(raw)
    return out


def expected_rows(texts, both):
    """Groups and links of every text by walking through both token lists."""
    from tokenizers.decoders import ByteLevel

    a, b = both
    assert ByteLevel().decode(["Ġx"]) == " x"
    raw_a = {i: t for t, i in T.read_byte_level().items()}

    def raw_b(i):
        return bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    found = []
    for text in texts:
        tokens_a = [(i, raw_a[i]) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        tokens_b = [(i, raw_b(i)) for i in b.encode(text)] if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(t for _, t in tokens_a) != whole or b"".join(t for _, t in tokens_b) != whole:
            found.append(([], []))
            continue
        sa, sb, links, groups, i, j = spans(tokens_a), spans(tokens_b), [], [([], [])], 0, 0
        while i < len(sa) and j < len(sb):
            links.append((sa[i][0], sb[j][0]))
            end_a, end_b = sa[i][2], sb[j][2]
            if end_a <= end_b:
                groups[-1][0].append(sa[i][0])
                i += 1
            if end_b <= end_a:
                groups[-1][1].append(sb[j][0])
                j += 1
            if end_a == end_b:
                groups.append(([], []))
        found.append((links, groups[:-1]))
    totals = Counter(link for links, _ in found for link in links)
    best = {}
    for (_, y), n in totals.items():
        best[y] = max(best.get(y, 0), n)
    rows = []
    for links, groups in found:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(totals[link] == best[link[1]] for link in links), sum(totals[link] for link in links), text,
        ))
    return rows


def test_long_texts_are_cut_where_no_token_reaches_over(monkeypatch):
    tokenizers = T._Tokenizers(T.read_byte_level(), T.read_pieces())
    texts = [t for t in TEXTS if t] + ["one  two\tthree four's 5 6 " * 40]
    whole = [x.to_pylist() for x in tokenizers.encode(texts)]
    monkeypatch.setattr(T, "LONG_TEXT", 10)
    assert [x.to_pylist() for x in tokenizers.encode(texts)] == whole


@pytest.mark.parametrize("block_chars", [T.BLOCK_CHARS, 64])
def test_alignment_equals_plain_python(spark, both, block_chars):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x", 1), (None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, block int")
    got = T.align(docs, block_chars=block_chars)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    expected = [(r[0], *e) for r, e in zip(rows, expected_rows([r[1] for r in rows], both))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_alignment_of_no_documents(spark):
    assert T.align(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    nulls = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, T.align(nulls).collect())) == [(1, *[0] * 6, ""), (2, *[0] * 6, "")]
