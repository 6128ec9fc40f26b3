"""The jobs over table folders: digests and folds of their results, and the pipeline's stages."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import queries
from ledgerline.session import work_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark):
    """Texts made up for the test: a tenth are labelled toxic and say so; some are copies,
    near copies or hold a benchmark passage."""
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(500)]
    text = lambda n=120: " ".join(rng.choices(words, k=n))
    passage, long = text(20), text(2000).split()
    docs = {i: text() + (" vile scum" * 5 if i % 10 == 3 else "") for i in range(300)}
    docs |= {300: docs[0].upper(), 301: docs[1], 302: " ".join(long), 303: " ".join([*long[:-1], "other"]), 304: f"{text()} {passage} {text()}", 305: None, 306: ""}
    root = work_dir(spark, "tables")
    save = lambda name, rows, kind: spark.createDataFrame(rows, kind).write.parquet(f"{root}/{name}.parquet")
    save("documents", [(i, t, "xx", "s", len(t or "")) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(i, 1, int(i % 10 == 3)) for i in range(300)], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, passage), (2, text(15))], "item_id long, text string")
    save("pages", [(i, "u", docs[i // 2]) for i in range(9)], "page_id long, url string, html string")
    return root, docs


def test_stages_drop_what_they_name_and_keep_the_rest(spark, tables, vocabulary):
    root, docs = tables
    kept, columns, left = queries.table(spark, root, "documents"), None, set(docs)
    gone = {
        "toxicity": {i for i in range(300) if i % 10 == 3}, "exact deduplication": {0, 1, 305},
        "near-duplicate removal": {303}, "benchmark decontamination": {304}, "tokenisation": set(),
    }
    for name, stage in corpus_pipeline.STAGES:
        columns = kept.columns
        kept = corpus_pipeline.staged(stage(spark, kept, root), "stage")
        left -= gone[name]
        assert {r.doc_id for r in kept.select("doc_id").collect()} == left, name
        assert name == "tokenisation" or kept.columns == columns
    library = Tokenizer.from_file(vocabulary)
    for row in kept.collect():
        assert row.ids == library.encode(docs[row.doc_id] or "", add_special_tokens=False).ids and row.text == (docs[row.doc_id] or "")


def test_digests_and_folds(spark, tables, vocabulary):
    root, docs = tables
    rows = lambda job: {r.doc_id: r for r in job(spark, root).collect()}
    library, groups = Tokenizer.from_file(vocabulary), defaultdict(list)
    for i, t in docs.items():
        groups[(t or "").translate(LOWER)].append(i)
    tokens, exact, toxic, language = map(rows, (
        queries.document_tokens, queries.exact_duplicate_documents, queries.document_toxicity, queries.document_language))
    for text, ids in groups.items():
        for i in ids:
            coded = library.encode(docs[i] or "", add_special_tokens=False).ids
            assert tuple(tokens[i]) == (i, len(coded), sha(",".join(map(str, coded))), sha(docs[i] or ""))
            assert tuple(exact[i]) == (i, max(ids), len(ids), i == max(ids), sha(text))
            assert toxic[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and toxic[i].predicted == (toxic[i].score >= 0.5)
            assert language[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
            assert language[i].lang_pred == ("xx" if text else "und") and 0 <= language[i].score <= 1
    pages = {r.page_id: (r.record_type, r.refers_to) for r in queries.page_archives(spark, root).collect()}
    assert pages == {i: ("revisit", i + 1) if i % 2 == 0 and i < 8 else ("response", None) for i in range(9)}
    best = queries.benchmark_matches(spark, root)
    assert best.where("item_id = 1 AND rank = 1").first().doc_id == 304 and best.groupBy("item_id").count().where(F.col("count") != 10).count() == 0
