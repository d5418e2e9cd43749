import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm.alignment import LINK_BASE, align_tokens, rate_links
from tests.llm.rows import ODD_TEXTS, documents, sentence

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")
# The first vocabulary in the format of another library.
FIRST = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
FIRST.encode_special_tokens = True
SECOND = SentencePieceProcessor(model_file=PIECES)

TEXTS = [
    *ODD_TEXTS, "a <|endoftext|> b </s> <unk>", " lead and trail ", "tab\tand\r\nbreak\n\n", "日本語の文 😀",
    "▁ is rewritten", "nul \0 byte", "ab ab ab", "don't we're", sentence(7, 300),
]


def brute_force(texts):
    rows, counts = [], Counter()
    for text in texts:
        # Every letter of the first vocabulary is one byte.
        first = FIRST.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(i, len(t)) for i, t in zip(first.ids, first.tokens)] if text else []
        b = []
        for i in SECOND.encode(text) if text else []:
            piece = SECOND.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if SECOND.is_byte(i) else piece.replace("▁", " ").encode()))
        if b"".join(p for _, p in b) != (f" {text}".encode() if text else b""):
            a, b = [], []
        groups, links = [], []
        i = j = end_a = end_b = 0
        while i < len(a):
            one, two = [], []
            while not one or not two or end_a != end_b:
                if end_a <= end_b and not (one and end_a == end_b):
                    end_a += a[i][1]
                    one.append(a[i][0])
                    i += 1
                else:
                    end_b += len(b[j][1])
                    two.append(b[j][0])
                    j += 1
            groups.append(f"{','.join(map(str, one))}|{','.join(map(str, two))}")
            links.append((one[-1], two[-1]))
        counts.update(links)
        rows.append((len(a), len(b), ";".join(groups), links))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (*row, sum(counts[x] == most[x[1]] for x in row[3]), sum(counts[x] for x in row[3])) for row in rows
    ]


def test_groups_links_and_counts_equal_brute_force(spark, tmp_path):
    path = str(tmp_path / "aligned")
    align_tokens(documents(spark, TEXTS, groups="string", links="int"), RANKS, PIECES).write.parquet(path)
    rows = {r.doc_id: r for r in rate_links(spark.read.parquet(path)).collect()}
    assert len(rows) == len(TEXTS)
    for i, (n_a, n_b, groups, links, best, total) in enumerate(brute_force(TEXTS)):
        row = rows[i]
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups), TEXTS[i]
        assert [divmod(x, LINK_BASE) for x in row.links] == links and row.n_groups == len(links)
        assert (row.n_best, row.count_sum) == (best, total)
    assert rows[TEXTS.index("▁ is rewritten")].n_a == 0


def test_tables_without_tokens(spark, tmp_path):
    for i, texts in enumerate(([], [None, ""])):
        path = str(tmp_path / str(i))
        align_tokens(documents(spark, texts), RANKS, PIECES).write.parquet(path)
        rows = rate_links(spark.read.parquet(path)).collect()
        assert [(r.n_a, r.groups, r.count_sum) for r in rows] == [(0, "", 0)] * len(texts)
