"""Each operator on small rows against a plain version. All texts, addresses and numbers are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from wardline.llm import decontaminate, language, lines, neighbours, packing, pii, quality, repeats, simhash, url_filter

LONG = "word " * 30_000


@pytest.fixture
def stored(spark, tmp_path):
    """A table written to files and read again."""

    def write(rows, schema="doc_id long, text string"):
        path = str(tmp_path / hashlib.md5(repr(rows).encode()).hexdigest())
        spark.createDataFrame(rows, schema).write.parquet(path)
        return spark.read.parquet(path)

    return write


def _texts(seed, n=60, vocabulary=12):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(vocabulary)]
    shared = " ".join(rng.choice(words) for _ in range(40))
    made = [(rng.randint(0, 40), " ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) + rng.choice(["", "", shared, "é" * 70])) for _ in range(n)]
    return [*made, made[3], (None, shared), (7, None), (8, "")]


def test_repeats_match_a_search_of_all_strings(stored):
    rows, length = _texts(1), 24
    first = {}
    data = [(d, (t or "").encode()) for d, t in rows]
    for d, t in data:
        for p in range(len(t) - length + 1 if d is not None else 0):
            first[t[p : p + length]] = min(first.get(t[p : p + length], d), d)
    want = []
    for d, t in data:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - length + 1 if d is not None else 0):
            if first[t[p : p + length]] < d:
                gone[p : p + length] = True
        want.append((d, len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    got = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(stored(rows), length).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_rows_keep_their_numbers_when_files_are_split_anew(spark, stored):
    line = "one line of some words that stands in two of the documents"
    docs = stored([(i, f"{line}\nnumber {i} " + f"w{i} " * 20) for i in range(8)])
    splits = "spark.sql.files.minPartitionNum"
    spark.conf.set(splits, "1")
    try:
        whole, cut, groups = repeats.remove_repeats(docs), lines.drop_repeated_lines(docs), simhash.drop_near_duplicates(docs)
        spark.conf.set(splits, "64")
        assert {r.doc_id for r in whole.collect() if r.n_removed} == set(range(1, 8))
        assert {r.doc_id for r in cut.collect() if line in r.text} == {0}
        assert {r.doc_id for r in groups.collect()} == set(range(8))
    finally:
        spark.conf.unset(splits)


def test_strings_around_a_common_phrase_go_to_many_tasks():
    rng, length, parts = random.Random(3), 50, 16
    phrase = b"all rights of this page are reserved"
    texts = [bytes(rng.choice(b"abcdefgh") for _ in range(30)) + phrase + bytes(rng.choice(b"abcdefgh") for _ in range(30)) for _ in range(400)]
    doc = np.arange(len(texts))
    begin = np.cumsum([len(t) for t in texts]) - len(texts[0])
    least = repeats.segments(texts, length)[4]
    values, counts = np.unique(least >> np.uint64(24), return_counts=True)
    common = int(values[counts.argmax()])
    assert counts.max() > 100

    def strings_by_task(told):
        sent = repeats._send(0, doc, begin, texts, np.array([told]), length, parts)
        return [int((repeats._unpack(p, n, 3)[0][2] - length + 1).sum()) for n, p in zip(sent["n"], sent["packed"], strict=True)]

    together, apart = strings_by_task(2 * common), strings_by_task(2 * common + 1)
    assert (len(together), len(apart)) == (1, parts)
    assert sum(apart) == sum(together)
    assert max(apart) < 2 * sum(apart) / parts


def test_texts_longer_than_a_block_lose_their_repeats(stored):
    rng = random.Random(4)
    long = "".join(rng.choice("abcdefgh") for _ in range(repeats.BLOCK_BYTES + 500))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(stored([(1, long[-700:]), (2, "xyz" + long), (3, long)])).collect()}
    assert got == {1: (700, 0, 0), 2: (len(long) + 3, 700, 1), 3: (len(long), len(long), 1)}


def test_column_wise_order_and_prefixes():
    rng = random.Random(2)
    rows = [bytes(rng.choice(b"ab") for _ in range(rng.randint(3, 12))) for _ in range(30)]
    owner, size, common = repeats.column_wise(rows, 5)
    suffixes = [rows[o][len(rows[o]) - s :] for o, s in zip(owner, size, strict=True)]
    assert suffixes == sorted(suffixes)
    for a, b, n in zip(suffixes, suffixes[1:], common[1:], strict=False):
        assert n == next((i for i in range(5) if a[i : i + 1] != b[i : i + 1] or i >= min(len(a), len(b))), 5)


def _near(a, b):
    if a == b or min(len(a), len(b)) < lines.LEAST_WORDS or abs(len(a) - len(b)) > 1:
        return a == b
    a, b = sorted((a, b), key=len)
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def test_lines_match_a_comparison_of_all_pairs(stored):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(9)]
    pool = [[rng.choice(words) for _ in range(rng.randint(1, 9))] for _ in range(30)]
    rows = []
    for d in range(50):
        text = []
        for line in (list(rng.choice(pool)) for _ in range(rng.randint(0, 6))):
            change = rng.random()
            if change < 0.3:
                line[rng.randrange(len(line))] = "new"
            elif change < 0.5:
                line.insert(rng.randint(0, len(line)), rng.choice(words))
            text.append(" ".join(line))
        rows.append((d, "\n".join(text)))
    docs = stored([*rows, (99, None), (100, " \n")])
    every = [(d, i, line.split()) for d, t in rows for i, line in enumerate(t.split("\n")) if line.split()]
    want = {(d, i) for k, (d, i, own) in enumerate(every) if any(_near(own, other) for _, _, other in every[:k])}
    assert {(r.doc_id, r.line_no) for r in lines.repeated_lines(docs).collect()} == want
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    for d, t in rows:
        kept = "\n".join(line for i, line in enumerate(t.split("\n")) if (d, i) not in want)
        assert left.get(d, "") == kept or not kept.strip() and d not in left
    assert left[99] is None and left[100] == " \n"


def test_lines_that_differ_in_two_words_stay(stored):
    rows = [(d, "\n".join(f"entry {d}x{i} of the list {i}y{d} ends" for i in range(100))) for d in range(40)]
    assert lines.repeated_lines(stored(rows)).count() == 0


def test_lines_with_swapped_words_hide_no_repeat(stored):
    rows = [(0, "a | b | d | c | e"), (1, "a | b | c | d | e"), (2, "a | b | c | d | x")]
    assert [(r.doc_id, r.first_doc_id) for r in lines.repeated_lines(stored(rows)).collect()] == [(2, 1)]


def test_simhash_groups_match_all_pairs(stored):
    rows = [(d, t) for d, t in _texts(4, vocabulary=5) if d is not None]
    rows = [(i, t) for i, (_, t) in enumerate([*rows, *rows[:5], (0, LONG)])]
    prints = {i: simhash.fingerprint(t, 3) for i, t in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2:
                    root[a] = min(root[a], root[b])
    docs = stored(rows)
    got = {r.doc_id: (r.f, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(root.values())


def test_languages_and_a_quotation(stored):
    greek, latin, other = "και το είναι για με", "the and of with to", "der und die mit von"
    docs = stored([(i, f"{t} " * 20, n) for i, (t, n) in enumerate([(greek, "el"), (latin, "en"), (other, "de")] * 3)], "doc_id long, text string, lang string")
    model = language.train_languages(docs)
    asked = stored([(1, f"{latin} " * 5 + f"{other} " * 4), (2, greek.upper()), (3, "12 !"), (4, None), (5, LONG + latin)])
    got = {r.doc_id: r.found for r in asked.withColumn("found", language.identify_language(asked, model)).collect()}
    assert [got[i].lang for i in (1, 2, 3, 4, 5)] == ["en", "el", "und", "und", got[5].lang]
    assert [s.lang for s in got[1].spans] == ["en", "de"] and got[4].score == 0
    empty = language.train_languages(docs.limit(0))
    assert {r.found.lang for r in asked.select(language.identify_language(asked, empty).alias("found")).collect()} == {"und"}


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(5)
    scores, penalty = rng.normal(size=(9, 3)), rng.choice([0.0, 0.7], 9)
    worth = lambda path: sum(scores[i, s] - (penalty[i] if i and path[i - 1] != s else 0) for i, s in enumerate(path))
    best = max(worth(p) for p in np.ndindex(*(3,) * 9))
    assert worth(language.viterbi(scores, penalty)) == pytest.approx(best)


BASE = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]",
)


def test_personal_data_patterns_match_plain_expressions():
    rng = random.Random(6)
    bits = ["a@b.c", "x.y@", "@", "1.2.3.4", ".", "255", "4111 1111 1111 1111", "+1 (523) 555-1055", "-", "+", " ", "7", "b", "x@y.z.", "é"]
    for _ in range(400):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 14)))
        want = []
        for kind, pattern in enumerate(BASE):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"[^0-9]", "", m[0])
                right = (True, kind == 1 and max(map(int, m[0].split("."))) <= 255, 14 <= len(digits) <= 19 and pii.luhn(digits), 10 <= len(digits) <= 15)
                if right[kind]:
                    want.append((kind, *m.span()))
        assert sorted(pii.base_spans(text)) == sorted(want), text


def test_personal_data_adds_supported_spans_only(stored):
    known = [(i, f"mail anna{i}@mail.example.com or phone +1 (523) 555-10{i:02}") for i in range(30)]
    loose = [(90, "phone (523) 555-1055"), (91, "order 523 555 1055"), (92, None), (93, "a" * 100_000)]
    got = {r.doc_id: r.spans for r in pii.find_personal_data(stored(known + loose)).collect()}
    assert all([s.kind for s in got[i]] == ["email", "phone"] for i in range(30))
    assert [s.kind for s in got[90]] == ["phone"] and not got[90][0].base
    assert got[91] == got[92] == got[93] == []


def test_leaks_are_found_whole_and_clean_texts_stay(spark, stored):
    rng = random.Random(7)
    text = lambda n: " ".join("".join(rng.choice("aeioubcd") for _ in range(4)) for _ in range(n))
    items = [(i, f"{text(20)}? {text(8)}.") for i in range(30)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    docs = [(i, f"{text(200)} {items[i][1].upper()} {text(150)}") for i in range(10)]
    half = (20, f"{text(50)} {items[3][1].split('?')[0]} {text(50)}")
    found = decontaminate.find_leaks(stored([*docs, half, (21, text(400)), (22, None), (23, "")]), benchmark)
    assert {r.doc_id: r.leaks for r in found.collect()} == {i: [i] for i in range(10)} | {20: [], 21: [], 22: [], 23: []}


def test_leaks_with_a_word_changed_in_the_last_sentence_are_found(spark, stored):
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choice("aeioubcd") for _ in range(4)) for _ in range(n))
    items = [(i, text(30), text(6)) for i in range(6)]
    benchmark = spark.createDataFrame([(i, f"{start}. {end}.") for i, start, end in items], "item_id long, text string")
    changed = lambda end, at: " ".join("other" if j == at else w for j, w in enumerate(end.split()))
    docs = [(i, f"{text(100)} {start}. {changed(end, i)}. {text(100)}") for i, start, end in items]
    half = (6, f"{text(50)} {' '.join(items[0][1].split()[:20])} {text(50)}")
    found = decontaminate.find_leaks(stored([*docs, half]), benchmark)
    assert {r.doc_id: r.leaks for r in found.collect()} == {i: [i] for i in range(6)} | {6: []}


def test_packing_holds_every_word_once(stored):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(n))) for i, n in enumerate([1, 700, 5000, 30, 0, 511, 512, 4095, 4096, 90])]
    packed = packing.pack_documents(stored([*rows, (50, None)]), lengths=(512, 1024, 4096)).collect()
    assert sorted(w for r in packed for w in r.text.split()) == sorted(w for _, t in rows for w in t.split())
    texts = dict(rows)
    for r in packed:
        assert r.n_tokens <= r.length and r.length == min(n for n in (512, 1024, 4096) if n >= r.n_tokens)
        assert r.text == "\n\n".join(texts[p.doc_id][p.start : p.end] for p in r.pieces)


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(60, 8)).round(3)
    vectors[40:50] = vectors[0]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [1.0])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5, functions=2, visits=40).collect()
    for q in (0, 20, 40):
        order = sorted((i for i in range(60) if i != q), key=lambda i: (-round(float(vectors[i] @ vectors[q]), 9), i))
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])] == order[:5]
    assert neighbours.nearest(table.where("vec_id > 99"), table.where("vec_id > 99")).count() == 0


def test_url_rules_and_reputation(spark):
    outcomes = [("good.example.com", 1)] * 30 + [("bad.example.com", 0)] * 30 + [(None, 1)]
    reputation = url_filter.host_reputation(spark.createDataFrame(outcomes, "host string, good int"))
    pages = [(1, "http://GOOD.example.com/a?b"), (2, "http://bad.example.com/"), (3, "https://bad.example.com/ok/1#x"), (4, None), (5, "no scheme")]
    rules = [url_filter.Rule("com/ok/", True), url_filter.Rule("com/", False), url_filter.Rule("good.example.com/", True)]
    table = spark.createDataFrame(pages, "page_id int, url string")
    judged = {r.page_id: r for r in url_filter.filter_urls(table, reputation, rules).collect()}
    assert [(judged[i].rule, judged[i].verdict) for i in (1, 2, 3)] == [("good.example.com/", "allow"), ("com/", "block"), ("com/ok/", "allow")]
    assert (judged[1].host, judged[1].path, judged[4].host, judged[5].path) == ("good.example.com", "/a", "", "")
    plain = {r.page_id: r.verdict for r in url_filter.filter_urls(table, reputation, []).collect()}
    assert plain[1] == "allow" and plain[2] == "block"


def test_quality_of_held_out_texts(stored, spark):
    rng = random.Random(9)
    text = lambda bad: " ".join(rng.choice(["calm", "river", "stone", "field", "light"]) for _ in range(30)) + (" rubbish trash" if bad else "")
    docs = stored([(i, text(i % 3 == 0), "s", "p") for i in range(300)] + [(300, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, good int")
    got = {r.doc_id: r.chance for r in quality.score_documents(docs, labels, "good").collect()}
    assert len(got) == 301 and all((got[i] > 0.5) == (i % 3 > 0) for i in range(200, 300))


@pytest.mark.parametrize("n,long", [(1, 1.0), (10, 1.0), (15, 1000.0)])
def test_few_vectors_find_all_others(spark, n, long):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, 16))
    x[0] *= long
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    scores = x @ x.T
    assert got == {i: [int(j) for j in np.argsort(-scores[i]) if j != i] for i in range(n) if n > 1}
