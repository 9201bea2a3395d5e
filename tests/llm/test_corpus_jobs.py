"""Corpus jobs against plain Python on small made-up documents, odd ones included."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from framelake.llm import decontamination, exact_dedup, language_id, near_duplicates, packing, repeated_passages, secret_scan, sharding, token_codes, tokens
from framelake.llm.store import save

SCHEMA = "doc_id bigint, text string, lang string, keep_id string, n string"


def made_up_rows():
    """Made-up texts: copies, near copies, shared passages, empty, null and very long ones."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 9 == 0 else f"Word{i}," for i in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(120), text(50)
    texts = [base, base, base.upper().replace("É", "é"), "", None, " \n", "one two", "one  TWO", text(9000), "x " * 90]
    for _ in range(12):
        w = base.split()
        w[rng.randrange(120)] = "edit"
        texts.append(" ".join(w))
    texts += [f"{text(60)} {passage}\n{text(rng.randrange(40))}" for _ in range(12)]
    return [(i, t, "aa", "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").encode().lower()


def test_exact_copies(docs, rows, empty):
    best, size = {}, Counter()
    for i, t, *_ in rows:
        best[lower(t)] = i
        size[lower(t)] += 1
    got = {r["doc_id"]: r for r in exact_dedup.copy_groups(docs, counters=2).collect()}
    for i, t, *_ in rows:
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (best[lower(t)], size[lower(t)], best[lower(t)] == i)
        assert bytes(got[i]["digest"]) == hashlib.sha256(lower(t)).digest()
    assert exact_dedup.drop_copies(docs).count() == len(best)
    assert exact_dedup.copy_groups(empty).count() == 0


def test_shards_keep_equal_texts_together(docs, rows, empty):
    got = sharding.shard_documents(docs, 4).toPandas()
    assert len(got) == len(rows) and (got.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert sharding.shard_documents(empty).count() == 0


def test_differencing_balances():
    sizes = np.random.default_rng(1).integers(1, 1000, 500)
    single = np.zeros((500, 7), np.int64)
    single[:, 0] = sizes
    loads = np.bincount(sharding.difference(single)[:, 0], sizes, 7)
    assert loads.max() - loads.min() <= 3


def test_decontamination(spark, docs, rows, empty):
    shared = rows[-1][1].split("\n")[0].split()[-40:]
    items = [(1, " ".join(shared[5:25])), (2, "one two"), (3, None), (4, "absent words"), (5, "...")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    find = lambda t: pattern.findall(lower(t).decode())
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in decontamination.contamination(docs, benchmark).collect()}
    for i, t, *_ in rows:
        words, hit, found = find(t), set(), set()
        for item, own in ((k, find(x)) for k, x in items):
            n = min(13, len(own))
            windows = {tuple(own[j : j + n]) for j in range(len(own) - n + 1)} if n else set()
            for j in range(len(words) - n + 1):
                if tuple(words[j : j + n]) in windows:
                    hit.update(range(j, j + n))
                    found.add(item)
        assert got[i] == (len(words), len(hit), len(found)), i
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red a b blue"), (2, "blue red"), (3, "red " + "a " * 9 + "blue")], "doc_id bigint, text string")
    items = decontamination.item_words(spark.createDataFrame([(1, "red blue")], "item_id bigint, text string"))
    terms, postings = decontamination.build_index(docs, items)
    assert {r["doc_id"] for r in decontamination.near_matches(terms, postings, items, 3).collect()} == {1, 2}


def test_near_duplicates(docs, rows, empty):
    def shingles(t):
        w = lower(t).split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_components(empty).count() == 0


@pytest.mark.parametrize("most", [repeated_passages.SUFFIXES, 100, 0])
def test_repeated_passages(docs, rows, empty, most):
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    seen = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    got = {r["doc_id"]: r["kept_text"] for r in repeated_passages.remove_repeats(docs, most).collect()}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        assert got[i].encode() == b" ".join(x for k, x in enumerate(w) if k not in gone), i
    assert repeated_passages.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("n", [1, 9, 13, 20, 32, 34, 35])
def test_a_short_text_alone_has_no_repeated_passage(n):
    found = list(repeated_passages.suffix_runs(pa.array([" ".join(f"w{i}" for i in range(n))])))
    assert sum(int(counts.sum()) for *_, counts, _, _ in found) == max(0, n - 34)


def test_a_common_line_does_not_gather_in_one_group(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    line = text(25)
    docs = spark.createDataFrame([(i, f"{text(40)} {line} {text(40)}") for i in range(400)], "doc_id bigint, text string")
    found = repeated_passages.repeated_runs(docs, 4, 1000).collect()
    heavy = np.array([r["heavy"] for r in found if r["heavy"] is not None], np.int64).view(np.uint64)
    begins = {}
    for r in found:
        if r["doc_id"] is not None:
            begins.setdefault(r["doc_id"], set()).add(r["begin"])
    texts = docs.join(spark.createDataFrame([(i, sorted(x)) for i, x in begins.items()], "doc_id bigint, begins array<int>"), "doc_id")

    def largest_group(apart):
        groups = repeated_passages.deal_runs(texts, 50, apart).selectExpr("bucket", "length(begins) / 4 as n").groupBy("bucket").sum("n").collect()
        return max((n for _, n in groups), default=0)

    assert largest_group(heavy[:0]) > 300 and largest_group(heavy) < 200
    assert repeated_passages.repeats_of_heavy_seeds(texts, 50, heavy).count() == 0


def test_table_of_one_short_document(spark):
    text = " ".join(f"w{i}" for i in range(20))
    got = repeated_passages.remove_repeats(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert [(r["n_words"], r["n_removed"], r["kept_text"]) for r in got] == [(20, 0, text)]


def test_tokens_round_trip(docs, rows, empty):
    path = tokens.vocabulary_path()
    plain = Tokenizer.from_file(path)
    ids = {i: np.array(plain.encode(t or "", add_special_tokens=False).ids + [tokens.END_ID], np.uint32) for i, t, *_ in rows}
    start = 0
    for r in token_codes.read_documents(token_codes.encode_segments(docs, path, 3)).orderBy("doc_id").collect():
        assert r["start"] == start and bytes(r["ids"]) == ids[r["doc_id"]].tobytes()
        start += r["n_tokens"]
    packed = packing.pack(packing.cut_pieces(docs, path), len(rows)).toPandas()
    assert packed["length"].sum() == start and packed.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE
    for r in packed.itertuples():
        assert r.ids == ids[r.doc_id][r.start : r.start + r.length].tobytes() and zlib.crc32(r.ids) == r.ids_crc32
    assert packing.pack(packing.cut_pieces(empty, path), 0).count() == 0


def test_any_code_can_be_read_alone():
    ids = np.random.default_rng(3).integers(0, 2**32, 5000, dtype=np.uint32) >> np.random.default_rng(4).integers(0, 32, 5000).astype(np.uint32)
    places = np.random.default_rng(5).integers(0, 5000, 700)
    assert (token_codes.read_codes(*token_codes.write_codes(ids), places) == ids[places]).all()


def test_single_tokens_are_read_from_their_segments(spark):
    # Made-up texts, one of them null and one without an id.
    docs = spark.createDataFrame([(3, "some more words stand here"), (1, "x"), (None, "y"), (7, None), (5, "z " * 900)], "doc_id bigint, text string")
    segments = save(token_codes.encode_segments(docs, tokens.vocabulary_path(), 2), "single-tokens")
    ids = {r["doc_id"]: np.frombuffer(r["ids"], np.uint32) for r in token_codes.read_documents(segments).collect()}
    places = [(d, p) for d in (1, 3, 5, 7, 9) for p in (-1, 0, 1, 1, 4, 899, 5000)]
    got = token_codes.read_tokens(segments, spark.createDataFrame(places, "doc_id bigint, place bigint")).collect()
    assert sorted(map(tuple, got)) == sorted({(d, p, int(ids[d][p])) for d, p in places if d in ids and 0 <= p < len(ids[d])})


def test_reading_one_code_counts_its_own_block_only():
    ids = np.arange(1 << 18, dtype=np.uint32)
    levels, more, ranks = token_codes.write_codes(ids)
    # Set bits of all blocks but the one read: they must not matter.
    other = bytes(b"\xff" * 64) + more[0][64:-64] + bytes(b"\xff" * 64)
    place = np.array([1 << 17])
    assert token_codes.read_codes(levels, [other, *more[1:]], ranks, place) == ids[place]


def test_odd_words_encode_as_in_whole_texts():
    path = tokens.vocabulary_path()
    texts = ["don't I'LL a|endoftext|>b", "<|endoftext|> x<|ENDOFTEXT|>", "ÀB́ é́ ÷a İ Σας", "", None, "a1b2!'s", " x\x1cy"]
    plain = Tokenizer.from_file(path)
    for t, ids in zip(texts, tokens.WordTokenizer(path).encode(pa.array(texts))):
        assert ids.tolist()[:-1] == plain.encode(t or "", add_special_tokens=False).ids, t


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "eng", "ott", "ix"]}
    texts = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(40)), x) for i, x in enumerate(["aa", "bb"] * 40)]
    model = language_id.fit(spark.createDataFrame(texts, "doc_id bigint, text string, lang string"))
    odd = spark.createDataFrame([(1, "kalomi tulo", None), (2, "schreng ottix", None), (3, None, None), (4, "12 ..", None)], "doc_id bigint, text string, lang string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.predict(odd, model).collect()} == {1: "aa", 2: "bb", 3: "und", 4: "und"}
    assert language_id.predict(odd, language_id.fit(empty)).where("lang_pred != 'und'").count() == 0


def test_secrets_are_told_from_numbers(spark):
    # Made-up credentials and record numbers.
    value = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    findings = [(f'set token = "{value(i)}" here', "src", 1) if i % 2 else (f"order number {int(value(i)[:15], 16):018d} here", "src", 0) for i in range(200)]
    forest = secret_scan.fit(spark.createDataFrame(findings, "text string, path string, secret int"))
    docs = spark.createDataFrame([(1, f'a token = "{value(999)}"', "src"), (2, "order number 123456789012345678", None), (3, None, None)], "doc_id bigint, text string, source string")
    assert {r["doc_id"]: r["secret"] for r in secret_scan.scan(docs, forest).collect()} == {1: True, 2: False}


def test_passwords_of_any_length_and_characters_are_candidates():
    # Made-up credentials.
    values = {
        "password: hunter2 ok": "hunter2", "the password is Tr0ub4dor&3": "Tr0ub4dor&3", 'secret = "correct horse battery"': "correct horse battery",
        "note: token: aB.c$d!e@f": "aB.c$d!e@f", "Authorization: Bearer ab.cd-ef.gh": "ab.cd-ef.gh", "see http://h/x?key=abcDEF&n=1": "abcDEF", "API_KEY=onlyLettersHere": "onlyLettersHere",
    }
    for text, value in values.items():
        assert value in [x.value for x in secret_scan.find_candidates(text)], text
    assert len(secret_scan.find_candidates("a=b;" * 100_000)) == 100_000


def test_short_passwords_are_told_from_words(spark):
    # Made-up passwords.
    rng = random.Random(4)
    password = lambda: "".join(rng.choices("abcdefgXYZ2345$!.@", k=10))
    findings = [(f"my password: {password()} here", "src", 1) if i % 2 else (f"my password: {rng.choice(['see', 'lost', 'none', 'later'])} here", "src", 0) for i in range(200)]
    forest = secret_scan.fit(spark.createDataFrame(findings, "text string, path string, secret int"))
    docs = spark.createDataFrame([(1, "my password: dX4$a.g2!c here", "src"), (2, "my password: gone here", "src")], "doc_id bigint, text string, source string")
    assert {r["doc_id"]: r["secret"] for r in secret_scan.scan(docs, forest).collect()} == {1: True, 2: False}
