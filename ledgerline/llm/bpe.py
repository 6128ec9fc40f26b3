"""Byte-level BPE encoding by prefix-sharing trie traversal, and decoding.

Spark splits every text into words; a batch's distinct words are then encoded together.
Sorted, they are the depth-first order of their trie: each word continues from the
prefix it shares with the one before.  The state of a trie node is the last token of
its prefix's encoding.  It follows from earlier states alone, because a token may end
an encoding exactly if it can stand beside the last token of what precedes it.  So a
shared prefix is worked out once, and a word's tokens are read back from its end.

The vocabulary is a ``tokenizers`` JSON file, read once by the driver and broadcast
(its size is fixed by the file).  Results equal those of that library.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, small_batches

NEVER = 1 << 60
DOCS_AT_ONCE = 500
PAIRS_KEPT = 1_000_000  # token pairs whose fit a task remembers


def _byte_letters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def first_merge_across(left: int, right: int, parts: dict, ranks: dict) -> tuple[int, int] | None:
    """The pieces that BPE joins first across the seam of two adjacent tokens, or None
    if the tokens stand.  On each side the piece at the seam grows from one byte to the
    whole token, in the order of the merges' ranks."""
    ends, starts = [left], [right]
    while ends[-1] in parts:
        ends.append(parts[ends[-1]][1])
    while starts[-1] in parts:
        starts.append(parts[starts[-1]][0])
    while True:
        a, b = ends[-1], starts[-1]
        grow_a = ranks[parts[ends[-2]]] if len(ends) > 1 else NEVER
        grow_b = ranks[parts[starts[-2]]] if len(starts) > 1 else NEVER
        across = ranks.get((a, b), NEVER)
        if across < grow_a and across <= grow_b:  # of equal merges, the leftmost comes first
            return a, b
        if grow_a == grow_b == NEVER:
            return None
        (ends if grow_a <= grow_b else starts).pop()


def load_vocabulary(path: str) -> dict[str, Any]:
    """Tables of a byte-level BPE vocabulary file, as plain data."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, ids = _byte_letters(), spec["model"]["vocab"]
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
    ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
    parts = {ids[a + b]: (ids[a], ids[b]) for a, b in reversed(merges)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    text_of = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in special}
    whole = {i for i in text_of if i not in parts}  # tokens that are the encoding of their own bytes
    for a, b in merges:
        pair = ids[a], ids[b]
        if whole.issuperset(pair) and first_merge_across(*pair, parts, ranks) == pair:
            whole.add(ids[a + b])
    spelled = [text_of.get(i, b"") for i in range(max([*ids.values(), *special.values()]) + 1)]
    for text, i in special.items():
        spelled[i] = text.encode()
    return {"ids": {text_of[i]: i for i in whole}, "parts": parts, "ranks": ranks, "special": special, "bytes": spelled}


def encode_words(words: list[bytes], vocabulary: dict[str, Any]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of distinct, sorted, non-empty words, end to end, and where each word's
    begin (one more than there are words)."""
    parts, ranks, find = vocabulary["parts"], vocabulary["ranks"], vocabulary["ids"].get
    stands = vocabulary.setdefault("stands", {})  # token pairs met so far, and whether they may stand side by side
    last, start = [-1], [0]  # for every prefix length: the last token, and where it begins
    out, begins, before = [], [0], b""  # the words' tokens, each word's from its end
    for word in words:
        length = len(word)
        short = min(len(before), length)
        differ = int.from_bytes(before[:short]) ^ int.from_bytes(word[:short])
        shared = short - (differ.bit_length() + 7) // 8
        del last[shared + 1 :], start[shared + 1 :]
        for end in range(shared + 1, length + 1):
            # Just one token fits.  It often goes on from the last one; else the shortest are tried first.
            begin, further = start[-1], end
            while True:
                token = find(word[begin:end])
                if token is not None:
                    if not begin:
                        break
                    pair = last[begin] << 32 | token
                    fits = stands.get(pair)
                    if fits is None:
                        if len(stands) >= PAIRS_KEPT:
                            stands.clear()
                        fits = stands[pair] = first_merge_across(last[begin], token, parts, ranks) is None
                    if fits:
                        break
                further -= 1
                begin = further
            last.append(token)
            start.append(begin)
        end = length
        while end:
            out.append(last[end])
            end = start[end]
        begins.append(len(out))
        before = word
    ends = np.array(begins, np.int64)
    turned = np.repeat(ends[:-1] + ends[1:] - 1, np.diff(ends)) - np.arange(len(out))
    return np.array(out, np.int32)[turned], ends


def split_pattern(special: list[str]) -> tuple[str, str]:
    """Java patterns that cut a text into the words that BPE works on: one for texts
    without special tokens, one that keeps those whole and ends a word before them."""
    space, other = r"\p{IsWhite_Space}", r"[^\p{IsWhite_Space}\p{L}\p{N}]"
    usual = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?{other}+|{space}+(?!\P{{IsWhite_Space}})|{space}+"
    marks = "|".join(r"\Q" + t + r"\E" for t in sorted(special, key=len, reverse=True))
    return usual, f"{marks}|{space}+(?={marks})|" + usual.replace(f"{other}+", f"(?:(?!{marks}){other})++")


def encode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``ids``, the token ids of the whole text.
    Null and empty texts have no tokens.  A special token's text in a document becomes
    that token."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary := load_vocabulary(vocabulary_path))
    usual, with_special = split_pattern(list(vocabulary["special"]))
    texts = read_documents(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    cut = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    has_special = F.lit(False)
    for token in vocabulary["special"]:
        has_special |= F.contains("text", F.lit(token))
    words = texts.select("doc_id", F.when(has_special, cut(with_special)).otherwise(cut(usual)).alias("words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        special = {t.encode(): i for t, i in vocabulary["special"].items()}
        # The distinct words of the batch before, about half of which come again, and their tokens.
        known: dict[bytes, int] = {}
        tokens, first, size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            lists = batch.column("words")
            coded = lists.flatten().dictionary_encode()
            distinct = coded.dictionary.cast(pa.binary()).to_pylist()
            fresh = sorted(w for w in distinct if w not in known and w not in special)
            more, begins = encode_words(fresh, vocabulary)
            marks = [w for w in distinct if w in special and w not in known]
            place = known | {w: len(known) + i for i, w in enumerate(fresh + marks)}
            held = len(tokens)
            tokens = np.concatenate((tokens, more, np.array([special[w] for w in marks], np.int32)))
            first = np.concatenate((first, held + begins[:-1], held + len(more) + np.arange(len(marks))))
            size = np.concatenate((size, np.diff(begins), np.ones(len(marks), np.int64)))
            of_batch = np.fromiter(map(place.__getitem__, distinct), np.int64, len(distinct))
            first, size = first[of_batch], size[of_batch]
            ends = np.cumsum(size)
            tokens = tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)]
            first, known = ends - size, {w: i for i, w in enumerate(distinct)}
            all_words, places = coded.indices.to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            for k in range(0, len(lists), DOCS_AT_ONCE):  # the ids take far more memory than the words
                offsets = places[k : k + DOCS_AT_ONCE + 1]
                word = all_words[offsets[0] : offsets[-1]]
                ends = np.concatenate(([0], np.cumsum(size[word])))
                ids = tokens[np.arange(ends[-1]) + np.repeat(first[word] - ends[:-1], size[word])]
                out = pa.ListArray.from_arrays(pa.array(ends[offsets - offsets[0]].astype(np.int32)), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(k, DOCS_AT_ONCE), out], ["doc_id", "ids"])

    return words.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` (``doc_id`` and ``ids``) with ``text``, the text its ids stand for.
    Bytes that are not UTF-8, possible when ids were cut or made up, become U+FFFD."""
    small_batches(encoded.sparkSession)
    spelled = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path)["bytes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(spelled.value, pa.binary())
        for batch in batches:
            lists = batch.column("ids")
            joined = table.take(lists.flatten())
            _, byte_offsets, data = joined.buffers()
            at = np.frombuffer(byte_offsets, np.int32, len(joined) + 1)
            offsets = at[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
            texts = pa.StringArray.from_buffers(len(lists), pa.py_buffer(offsets.tobytes()), data)
            try:
                texts.validate(full=True)
            except pa.ArrowInvalid:
                texts = pa.array([t.decode("utf-8", "replace") for t in texts.cast(pa.binary()).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
