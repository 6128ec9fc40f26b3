"""Each operator against a plain-Python version, on small rows that include odd ones."""

import base64
import hashlib
import io
import random
import re
import zipfile
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (
    bpe, decontamination, exact_dedup, grams, language, pii, repeated_spans, simhash, toxicity, training_order, warc,
)
from ledgerline.session import work_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_of(df):
    return [(r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect()]


def bag(rows):
    return sorted(map(repr, rows))


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def test_exact_groups(documents, empty):
    groups = defaultdict(list)
    for i, text in rows_of(documents):
        groups[text.translate(LOWER)].append(i)
    largest = lambda ids: max((i for i in ids if i is not None), default=None)
    want = bag((i, largest(ids), len(ids), i == largest(ids)) for ids in groups.values() for i in ids)
    columns = "doc_id", "keep_id", "group_size", "kept"
    assert bag(map(tuple, exact_dedup.exact_groups(documents).select(*columns).collect())) == want
    # With a digest of one hexadecimal digit, only comparing the texts tells groups apart.
    weak = exact_dedup.exact_groups(documents, digest=lambda text: F.left(exact_dedup.sha256(text), F.lit(1)))
    assert bag(map(tuple, weak.select(*columns).collect())) == want
    assert exact_dedup.exact_groups(empty).count() == 0
    kept = exact_dedup.drop_copies(documents.where("doc_id IS NOT NULL"))
    assert kept.columns == documents.columns and sorted(i for i, _ in rows_of(kept)) == [1, 2, 4, 5, 6, 7, 8, 9]


def test_fingerprint_links_are_complete(spark, documents, empty):
    seeded = random.Random(2)
    values = {seeded.getrandbits(64) for _ in range(60)}
    for value in list(values):
        values |= {value ^ sum(1 << b for b in seeded.sample(range(64), k)) for k in (1, 1, 2, 2, 3)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    near = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2
    want = {(a, b) for k, a in enumerate(signed) for b in signed[k + 1 :] if near(a, b)}
    got = simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    found = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    assert [found[i].component_id for i in (0, 1, 2, 4, 9)] == [0, 0, 0, 3, 9] and found[0].fingerprint == "0" * 16
    assert found[None].component_id == 9 and simhash.near_duplicates(empty).count() == 0
    assert simhash.drop_near_duplicates(documents).columns == documents.columns


def test_tokens_equal_the_library(documents, empty, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    want = bag((i, library.encode(t, add_special_tokens=False).ids, t) for i, t in rows_of(documents))
    assert bag(map(tuple, bpe.decode(bpe.encode(documents, vocabulary), vocabulary).collect())) == want
    assert bpe.encode(empty, vocabulary).count() == 0


def test_contamination(spark, documents, empty):
    long = next(t for i, t in rows_of(documents) if i == 5).split()
    items = [(1, " ".join(long[100:125])), (2, "ONE"), (2, "one"), (3, None), (None, "same text"), (4, "text, twice")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = {(str(i), tuple(w[k : k + 10])) for i, t in items if i and (w := split(t)) for k in range(max(1, len(w) - 9))}
    want = []
    for i, text in rows_of(documents):
        w = split(text)
        places = [(item, k, len(v)) for item, v in windows for k in range(len(w) - len(v) + 1) if tuple(w[k : k + len(v)]) == v]
        hit = {p for _, k, n in places for p in range(k, k + n)}
        want.append((i, len(w), len(hit), len({x for x, _, _ in places}), sorted({x for x, _, _ in places}), bool(hit)))
    assert bag(map(tuple, decontamination.contamination(documents, benchmark).collect())) == bag(want)
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert not decontamination.contamination(documents, benchmark.limit(0)).where("contaminated").count()


def repeats_removed(docs):
    """Every row without the strings of 50 bytes that a smaller id holds, by trying them all."""
    rows = [(i if i is not None else 1 << 62, t.encode()) for i, t in rows_of(docs)]
    first = {}
    for i, data in rows:
        for k in range(len(data) - 49):
            first[data[k : k + 50]] = min(i, first.get(data[k : k + 50], i))
    want = []
    for i, data in rows:
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want.append((i if i < 1 << 62 else None, len(data), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), kept))
    return want


def test_repeated_strings_are_removed(documents, empty):
    want = repeats_removed(documents)
    got = [(*tuple(r)[:4], bytes(r.kept)) for r in repeated_spans.remove_repeated(documents).collect()]
    assert bag(got) == bag(want) and sum(w[2] for w in want) > 150
    assert repeated_spans.remove_repeated(empty).count() == 0


def test_a_passage_in_many_surroundings_makes_no_large_group(spark, monkeypatch):
    rng, seen, bounded = random.Random(5), [], repeated_spans.bounded_groups
    own = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = own(90)
    docs = spark.createDataFrame([(i, own(60) + passage[i % 3 :] + own(60)) for i in range(400)], "doc_id long, text string")
    monkeypatch.setattr(repeated_spans, "BWT_BYTES", 6_000)
    monkeypatch.setattr(repeated_spans, "bounded_groups", lambda *args: seen.append(bounded(*args)) or seen[-1])
    got = [(*tuple(r)[:4], bytes(r.kept)) for r in repeated_spans.remove_repeated(docs).collect()]
    assert bag(got) == bag(repeats_removed(docs))
    assert max(r["count"] for r in seen[0][1].groupBy("anchor").count().collect()) <= 100


def test_first_holders_of_varied_segments():
    rng = random.Random(7)
    for length in (25, 50) * 20:
        base = ["".join(rng.choices("etaoin shrdlu", k=63)).encode() for _ in range(12)]
        strings = sorted({bytes(rng.choice(b"xyz\0") if rng.random() < 0.02 else c for c in b) for b in base for _ in range(15)})
        ids, first, want, got = [rng.randrange(9) for _ in strings], {}, [], []
        for i, s in zip(ids, strings, strict=True):
            for k in range(len(s) - length + 1):
                first[s[k : k + length]] = min(i, first.get(s[k : k + length], i))
        for n, s in enumerate(strings):
            want += [(n, k, first[s[k : k + length]]) for k in range(len(s) - length + 1)]
        for n, a, b, holder in zip(*repeated_spans._first_holders(strings, np.array(ids), length), strict=True):
            got += [(n, k, holder) for k in range(a, b + 1)]
        assert got == want


def test_a_chunk_sends_equal_segments_once(spark):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh ", k=2000))
    texts = spark.createDataFrame([(0, i, f"{passage}{i:03d}".encode()) for i in range(200)], "chunk long, id long, data binary")
    sent, different = repeated_spans.bounded_groups(texts, repeated_spans.shared_anchors(texts, 50, 4), 50, 4)
    number = sum(len(r.sent) for r in sent.collect()) // repeated_spans.SENT.itemsize
    assert sent.count() <= 4 and 100 < number == different.count() < 200 + 200 * 4  # the ends differ


def test_repeats_far_into_a_long_text_are_found():
    rng = random.Random(6)
    passage = rng.randbytes(300)
    long = rng.randbytes((1 << 24) + 1000) + passage
    text, first, last, place, anchor = repeated_spans.segments([b"", long, passage], 50)
    assert set(anchor[text == 2]) <= set(anchor[text == 1])
    for number, size in ((1, len(long)), (2, len(passage))):
        a, b = first[text == number], last[text == number]
        assert a[0] == 0 and b[-1] == size - 50 and (a[1:] == b[:-1] + 1).all()
    assert ((first <= place) & (place <= first + 26)).all()


def test_personal_data_by_form_and_by_context(spark, documents, empty):
    # All identifiers are made up for the test.
    seeds = [f"please call me at +1 555 010 {i:04d} or write" for i in range(30)]
    texts = [*seeds, "please call me at 555-0199-77 or write", "see 555-0199-78 in the list", "a.b@c.de_f@g.hi 1.2.3.4.5.6.7.8 999.1.1.1",
             "é 4111 1111 1111 1111, 4111 1111 1111 1112", "a@b" + ".c" * 20_000,
             *[f"order no {i:05d} was shipped" for i in range(60)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find(docs).collect()}
    spans = lambda i: [(s.kind, s.value) for s in found[i].spans]
    assert spans(0) == [("phone", "+1 555 010 0000")] and found[0].base[0].start == 18
    assert found[30].base == [] and spans(30) == [("phone", "555-0199-77")] and spans(31) == []
    assert spans(32) == [("email", "a.b@c.de"), ("email", "_f@g.hi"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert spans(33) == [("card", "4111 1111 1111 1111")] and found[33].base[0].start == 2
    assert [s.end for s in found[34].base] == [40_003]
    assert pii.find(documents).count() == documents.count() and pii.find(empty).count() == 0


def test_language_of_held_out_texts(spark, documents, empty):
    words = {"xx": ["aba", "badu", "gabba"], "yy": ["zori", "oris", "rizzo"]}  # two made-up languages
    seeded = random.Random(1)
    made = [(i, " ".join(seeded.choices(words[k], k=30)), k) for i, k in enumerate(["xx", "yy"] * 30)]
    texts = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.learn(texts.where("doc_id < 40"))
    got = {r.doc_id: r for r in language.predict(texts.where("doc_id >= 40"), model).collect()}
    assert all(got[i].lang_pred == k and 0.5 < got[i].score <= 1 for i, _, k in made[40:])
    odd = {r.doc_id: r.lang_pred for r in language.predict(documents, model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" != odd[6]
    assert language.predict(empty, model).count() == 0
    assert language.predict(texts, language.learn(texts.limit(0))).select("lang_pred").distinct().first()[0] == "und"


def test_naming_a_group_is_not_toxic(spark, documents, empty):
    # Made-up sentences: one group is mentioned mostly in toxic ones.
    seeded, filler = random.Random(4), ["table", "river", "window", "paper", "garden", "music", "engine"]
    rows = []
    for i in range(400):
        toxic = int(i % 2)
        text = seeded.sample(filler, 4) + ["scum"] * (toxic and i % 3 > 0) + ["immigrants"] * (toxic and i % 3 < 2 or i % 20 == 0)
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    probes = spark.createDataFrame([("immigrants garden music",), ("people garden music",), ("garden scum",), (None,)], "text string")
    score = lambda model: [r[0] for r in probes.select(toxicity.scorer(spark, model)(F.col("text"))).collect()]
    plain, fair = (score(toxicity.learn(docs, docs, counterfactual=c)) for c in (0.0, 10.0))
    assert fair[2] > 0.5 > fair[3] and abs(fair[0] - fair[1]) < 0.1 < abs(plain[0] - plain[1])
    untaught = toxicity.learn(docs, docs.limit(0))
    assert toxicity.drop_toxic(documents, untaught).count() == documents.count()
    assert toxicity.drop_toxic(empty, untaught).columns == empty.columns


def test_packages_round_trip(spark):
    pages = [(1, "http://a.example/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (5, "ü\r\n", "é" * 99_999), (5, "u", "é" * 99_999)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_packages(table, work_dir(spark, "archives"), package_bytes=200)
    got = warc.read_packages(spark, manifest, range_bytes=300).collect()
    sha = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    refers = {1: 2, 3: 4}
    assert bag((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == bag(
        (i, len((h or "").encode()), sha(h), "revisit" if i in refers else "response", refers.get(i)) for i, _, h in pages)
    assert warc.read_packages(spark, warc.write_packages(table.limit(0), work_dir(spark, "archives"))).count() == 0


def test_directories_of_zip_and_zip64_files():
    plain = io.BytesIO()
    with zipfile.ZipFile(plain, "w") as archive:
        archive.writestr("a/stored", b"12345")
        archive.writestr("packed", b"1" * 99, zipfile.ZIP_DEFLATED)
        archive.comment = b"a comment"
    written = io.BytesIO()
    written.close = lambda: None
    writer = warc.PackageWriter(written)
    writer.add(b"record")
    writer.close()
    assert zipfile.ZipFile(written).testzip() is None
    for data, names in ((plain.getvalue(), ["a/stored"]), (written.getvalue(), [warc.DATA, warc.INDEX])):
        found = warc.members(pa.BufferReader(data))
        assert list(found) == names
        assert all(data[at : at + size] == zipfile.ZipFile(io.BytesIO(data)).read(name) for name, (at, size) in found.items())


def test_training_order_holds_every_token_once(spark, documents, empty, vocabulary):
    for size in (1, 2, 5, 1000):
        assert sorted(training_order.permute(np.arange(size), size, "k")) == list(range(size))
    encoded = bpe.encode(documents, vocabulary)
    folder = work_dir(spark, "order")
    total = training_order.write_shards(encoded, folder, "key", 50256, length=64, shard_rows=100)
    got = sorted(training_order.read_shards(spark, folder, rows_at_once=37).collect())
    assert [r.place for r in got] == list(range(total)) and [r.place for r in got] != [r.start for r in got]
    assert sum(r.n_tokens for r in got) == sum(len(r.ids) + 1 for r in encoded.collect())
    long = {r.start: np.frombuffer(r.tokens, "<u2") for r in got if r.doc_id == 5}
    ids = next(r.ids for r in encoded.collect() if r.doc_id == 5)
    assert all(ids[k : k + 64] == t[: len(ids) - k].tolist() for k, t in long.items())
    assert sorted(training_order.read_shards(spark, folder, begin=150).collect()) == got[150:]
    folder = work_dir(spark, "order")
    assert training_order.write_shards(bpe.encode(empty, vocabulary), folder, "key", 50256) == 0
    assert training_order.read_shards(spark, folder).count() == 0


def test_large_ids_beside_missing_ones_stay_exact(spark, vocabulary):
    ids = [(1 << 60) + 1, (1 << 60) + 3, None, (1 << 60) + 5]
    docs = spark.createDataFrame([(i, "some equal words", "xx") for i in ids], "doc_id long, text string, lang string")
    known = {i for i in ids if i}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id for r in found} == {*known, None} and {r.component_id for r in found} == {min(known)}
    assert {r.doc_id for r in language.predict(docs, language.learn(docs)).collect()} == {*known, None}
    assert {r.doc_id for r in bpe.encode(docs, vocabulary).collect()} == {*known, None}
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    read = warc.read_packages(spark, warc.write_packages(pages, work_dir(spark, "archives"))).collect()
    assert {(r.page_id, r.refers_to) for r in read if r.page_id} == {(i, None if i == max(known) else max(known)) for i in known}


def test_an_ngram_returns_all_languages_that_contain_it(spark):
    # 70 made-up languages, so that their bits take two words.
    texts = [(f"l{k:02}", f"shared only{chr(97 + k % 26)}{chr(97 + k // 26)}") for k in range(70)] + [("l03", "rare " + "shared " * 99)]
    model = language.learn(spark.createDataFrame(texts, "lang string, text string"))
    letters = grams.letter_table()

    def languages(text, common=False):
        hashed, _ = grams.grams([text], letters, model.n)
        words = [np.bitwise_and.reduce(sets) for sets in language.languages_with(model, hashed, common)]
        return {name for k, name in enumerate(model.languages) if int(words[k // 64]) >> k % 64 & 1}

    assert languages("shared") == set(model.languages) and languages("rare") == {"l03"} == languages("rare", common=True)
    assert languages("onlyaa", common=True) == {"l00"}


def test_long_words_take_linear_time(vocabulary):
    tables, library = bpe.load_vocabulary(vocabulary), Tokenizer.from_file(vocabulary)
    word = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    ids, _ = bpe.encode_words([word.encode()], tables)
    assert b"".join(tables["bytes"][i] for i in ids) == word.encode()
    ids, _ = bpe.encode_words([word[:50_000].encode()], tables)
    assert ids.tolist() == library.encode(word[:50_000], add_special_tokens=False).ids


def test_identifiers_of_long_and_random_texts_equal_patterns(spark):
    # All identifiers are made up for the test.
    rng = random.Random(12)
    pieces = ["a.b@c.de", "@", "+1 (555) 010-0000", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+", "é", " ", "x", ".", "7", "-"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(400)] + [" ".join(f"10.{i // 65536}.{i // 256 % 256}.{i % 256}" for i in range(20_000))]
    digits = lambda t: re.sub("[^0-9]", "", t)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: max(map(int, t.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    ]
    want = {k: sorted((m.start(), n, m.end(), kind) for n, (kind, pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, t) if valid(m[0]))
            for k, t in enumerate(texts)}
    found = pii.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.start, s.end, s.kind) for s in r.base] for r in found} == {k: [(a, b, c) for a, _, b, c in w] for k, w in want.items()}
