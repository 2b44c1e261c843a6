"""Binary records, fill-in-the-middle texts and hard negatives against plain versions. All rows are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardline.llm import hard_negatives, infill, records

LONG = "wörd " * 40_000
TEXTS = [
    (3, "one two"), (1, ""), (None, "no id"), (2, None), (5, "a<S>b"), (5, "same id"), (5, "same id"), (9, LONG), (4, "\x00é漢🙂" * 9),
    (6, "don't\u2028stop \u0301 a\n\n e\u0301\tΣΑΣ <|endoftext|>x\x1cy 12 3\u00a0"),
]
SCHEMA = "doc_id long, text string, key string, part int, file string, output string"


def _docs(spark, rows=TEXTS):
    """The texts beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "k", 1, "f", "o") for r in rows], SCHEMA)


def _plain_infill(doc_id, text, rate, suffix_first):
    n = len(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("rate,suffix_first", [(90, 20), (100, 100), (100, 0), (0, 0)])
def test_infill_matches_string_slices_and_restores(spark, rate, suffix_first):
    made = infill.fill_in_middle(_docs(spark), rate, suffix_first)
    rows = made.withColumn("restored", infill.restore_text(F.col("output"), F.col("form"))).collect()
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, bytes(r.output).decode(), bytes(r.restored).decode()) for r in rows]
    want = [(d, *_plain_infill(d, t or "", rate, suffix_first), t or "") for d, t in TEXTS]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert infill.fill_in_middle(_docs(spark, [])).count() == 0


def test_texts_with_pieces_of_marks_are_restored():
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choice("<>PSM") for _ in range(rng.randint(1, 12)))
        if any(m in text for m in ("<P>", "<S>", "<M>")):
            continue
        a, b = sorted((rng.randint(0, len(text)), rng.randint(0, len(text))))
        for form in ("psm", "spm"):
            assert infill.rearrange(infill.arrange(text.encode(), a, b, form == "spm"), form).decode() == text


def _crc(message):
    register = 0xFFFFFFFF
    for byte in message:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def test_checksums_match_the_bitwise_definition():
    assert _crc(b"123456789") == 0xE3069283  # the published check value of CRC-32C
    rng = np.random.default_rng(0)
    messages = [rng.bytes(int(n)) for n in (0, 1, 4, 5, 59, 60, 61, 63, 64, 65, 128, 129, 200, 5000, 4)]
    want = [(((c := _crc(m)) >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF for m in messages]
    assert records.masked_checksums(messages).tolist() == want
    whole = records.frame(messages)
    assert records.unframe(whole) == messages
    with pytest.raises(ValueError, match="damaged"):
        records.unframe([whole[0], whole[-1][:-5] + b"\x00" + whole[-1][-4:]])


@pytest.mark.parametrize("breaks", ["", " \n"])
def test_sequences_are_read_back_in_any_order(spark, tmp_path, breaks):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = records.write_sequences(_docs(spark), str(tmp_path / "all"), path, breaks=breaks)
    tokenizer, want, start = Tokenizer.from_file(path), [], 0
    for doc_id, text in sorted(((d, t or "") for d, t in TEXTS), key=lambda r: (r[0] is not None, r)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        want.append((doc_id, start, ids))
        start += len(ids)
    for places in (index, index.orderBy(F.rand(5))):
        got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in records.read_sequences(places).collect()]
        assert sorted(got, key=lambda r: r[1]) == want
    assert records.read_sequences(records.write_sequences(_docs(spark, []), str(tmp_path / "none"), path)).count() == 0


def _plain_negatives(rows, asked):
    out = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    rows = {i: (label, v) for i, label, v in sorted(rows, key=repr, reverse=True)}
    for key in filter(asked, rows):
        label, own = rows[key]
        near = sorted((-score(own, v), i) for i, (_, v) in rows.items() if i != key and len(v) == len(own))
        for fallen, positive in [x for x in near if rows[x[1]][0] == label][:5]:
            inside = [(s, i) for s, i in near if rows[i][0] != label and -50 * fallen <= -100 * s <= -95 * fallen]
            out |= {(key, positive, rank + 1, i, -fallen, -s) for rank, (s, i) in enumerate(inside[:3])}
    return out


@pytest.mark.parametrize("size,block", [(6, 4096), (6, 7), (3_000_000_000, 4096)])
def test_negatives_match_a_search_of_all_rows(spark, monkeypatch, size, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = random.Random(size)
    # Small parts give many ties and scores of zero; large ones go beyond exact floating point.
    rows = [(i, rng.randint(0, 3), [rng.randint(-size // 3, size) // 2 for _ in range(3)]) for i in range(120)]
    rows += [(200 + i, i % 3, [size // 2] * 3) for i in range(40)]
    rows += [(300, 1, [1, 2]), (301, 1, [2, 2]), (302, 2, [1, 1]), (303, 1, [0, 0, 0]), rows[5], rows[10]]
    odd = [(None, 1, [1, 1, 1]), (400, None, [1, 1, 1]), (410, 1, None), (420, 1, [1, None, 1]), (430, 1, [])]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows + odd], "vec_id long, label int, vector array<long>, own int, scores int")
    got = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = _plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 50
    assert {tuple(r) for r in got} == want


def test_no_rows_have_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.mine_negatives(none, F.lit(True)).count() == 0
