"""Alignment of two tokenizers over the same texts.

The tokens of both cut a text's bytes.  Where a token of each ends at the same
byte, a group ends; tokens of one group are linked.  Linked token ids tell which
tokens of one vocabulary stand for which of the other, for example to carry
embeddings or token weights over.

A text is encoded with one leading space by the byte-level tokenizer, and as it
is by the sentencepiece model, which adds that space itself.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterbook.llm.workspace import Workspace

GROUPS = "groups array<struct<byte_end: int, a: array<int>, b: array<int>>>"
#: Characters of text in one block; a longer text is a block of its own.
BLOCK_CHARS = 2_000_000
#: Blocks in one file: Parquet's writer and reader hold a hundred rows and more at once, whatever their size.
FILE_BLOCKS = 16
#: About how many bytes of aligned words a task remembers between blocks.
WORD_MEMORY = 60_000_000
#: Bytes that a known word takes besides its letters, groups and links.
WORD_BYTES = 300
#: A space where both tokenizers always cut: after a character that is no white space, and not at the end.
WORD_START = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
#: White space before a space, where words do not simply start at every space.
PAUSES = [f"{chr(c)} " for c in range(0x3001) if chr(c).isspace()]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(other)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentencepiece model (B), and the words that they have aligned.

    If neither vocabulary holds a token that reaches over the start of a word,
    texts are aligned word by word, and a repeated word costs a lookup.
    """

    def __init__(self, tokenizer: str, model: bytes):
        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_of, size = byte_characters(), self.b.get_piece_size()
        a_ids = self.a.get_vocab(False)
        self.a_bytes = [b""] * (max(a_ids.values()) + 1)
        for token, k in a_ids.items():
            self.a_bytes[k] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else b""
        self.b_is_byte = np.array([self.b.is_byte(k) for k in range(size)])
        pieces = [self.b.id_to_piece(k) for k in range(size)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if one else p.replace("▁", " ").encode() for p, one in zip(pieces, self.b_is_byte)]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.numbers = np.array([str(k) for k in range(max(len(self.a_bytes), size))], object)
        self.by_word = not any(WORD_START.search(f"{t.decode(errors='replace')}.") for t in (*self.a_bytes, *self.b_bytes))
        self.places: dict[str, int] = {}
        self.texts: list[str] = []
        # Of each word: tokens of A and B, groups, links, different links, and bytes of memory; in how many texts it was met; of each link: id pair and number.
        self.counts, self.met, self.links = np.zeros((0, 6), np.int64), np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
        self.learned: list[tuple[np.ndarray, np.ndarray]] = []

    def tidy(self) -> None:
        """If the known words take too much memory, forget those met once, or all if most were met again."""
        if self.counts[:, 5].sum() <= WORD_MEMORY:
            return
        keep = self.met > 1
        if self.counts[keep, 5].sum() > WORD_MEMORY * 0.7:
            keep[:] = False
        self.links = self.links[np.repeat(keep, self.counts[:, 4])]
        self.counts, self.met = self.counts[keep], np.zeros(keep.sum(), np.int64)
        self.texts = list(compress(self.texts, keep))
        self.places = dict(zip(compress(self.places, keep), range(len(self.texts))))

    def split(self, text: str) -> list[str]:
        """The words of a text, each without the space before it."""
        if not self.by_word:
            return [text]
        plain = text[0] != " " and text[-1] != " " and not any(pause in text for pause in PAUSES)
        return text.split(" ") if plain else WORD_START.split(text)

    def groups(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Ids of A and B, the group of each, and the groups' ends in bytes; None if either does not give back the text's bytes."""
        raw = f" {text}".encode()
        a_list, b_list = self.a.encode(f" {text}", add_special_tokens=False).ids, self.b.encode(text)
        if b"".join([self.a_bytes[k] for k in a_list]) != raw or b"".join([self.b_bytes[k] for k in b_list]) != raw:
            return None
        a, b = np.array(a_list), np.array(b_list)
        # The tokens' bytes make up the text, so that their lengths tell where each ends.
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        cut = np.zeros(len(raw) + 1, bool)
        cut[b_ends] = True
        a_last = cut[a_ends]
        ends = a_ends[a_last]
        cut[b_ends], cut[ends] = False, True
        b_last = cut[b_ends]
        return a, b, np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last, ends

    def know(self, words: Iterable[str]) -> None:
        """Align the words that are not known yet."""
        new = [word for word in dict.fromkeys(words) if word not in self.places]
        # White space at a word's end, which only the last word of a text has, would join with the space after it.
        closed = [word for word in new if not word[-1].isspace()]
        for some in [closed[k : k + 1000] for k in range(0, len(closed), 1000)] + [[word] for word in new if word[-1].isspace()]:
            self._learn(some)
        if new:
            counts, links = zip(*self.learned)
            self.counts, self.links = np.concatenate([self.counts, *counts]), np.concatenate([self.links, *links])
            self.met, self.learned = np.append(self.met, np.zeros(len(new), np.int64)), []

    def _learn(self, words: list[str]) -> None:
        """Align new words, all in one text; words that are not given back have no groups."""
        found = self.groups(" ".join(words))
        if found is None and len(words) > 1:
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2 :])
            return
        first = len(self.texts)
        self.places.update(zip(words, range(first, first + len(words))))
        if found is None:
            self.texts.append("")
            self.learned.append((np.array([[0, 0, 0, 0, 0, WORD_BYTES + 4 * len(words[0])]]), np.zeros((0, 2), np.int64)))
            return
        a, b, a_group, b_group, ends = found
        lengths = np.array([len(w.encode()) + 1 for w in words])
        word = np.searchsorted(np.cumsum(lengths), ends)
        a_count, b_count = np.bincount(a_group), np.bincount(b_group)
        a_until, b_until = np.cumsum(a_count), np.cumsum(b_count)
        # The ids of each group, those of A first, with the mark that follows each; a line for each word.
        parts = np.full((len(a) + len(b), 2), ",", object)
        parts[np.arange(len(a)) + (b_until - b_count)[a_group], 0] = self.numbers[a]
        parts[np.arange(len(b)) + a_until[b_group], 0] = self.numbers[b]
        parts[a_until + b_until - b_count - 1, 1] = "|"
        parts[a_until + b_until - 1, 1] = np.where(np.append(word[1:] > word[:-1], True), "\n", ";")
        texts = "".join(parts.ravel().tolist()).split("\n")[:-1]
        self.texts += texts
        # Each group's different ids of A meet its different ids of B.
        size = len(self.b_bytes)
        a_key, a_times = np.unique(a_group * len(self.a_bytes) + a, return_counts=True)
        b_key, b_times = np.unique(b_group * size + b, return_counts=True)
        group, a = np.divmod(a_key, len(self.a_bytes))
        n = np.bincount(b_key // size)
        entry = np.repeat(np.arange(len(group)), n[group])
        other = _runs((np.cumsum(n) - n)[group], n[group])
        links = np.stack([a[entry] * size + b_key[other] % size, a_times[entry] * b_times[other]], 1)
        sums = [np.bincount(word, c, len(words)) for c in (a_count, b_count, np.ones(len(ends)), a_count * b_count)]
        different = np.bincount(word[group[entry]], minlength=len(words))
        memory = WORD_BYTES + 2 * lengths + np.array([len(t) for t in texts]) + 16 * different
        self.learned.append((np.stack([*sums, different, memory], 1).astype(np.int64), links))


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as each length says."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def read_tokenizers(tokenizer: str | None = None, model: str | None = None) -> tuple[str, bytes]:
    """The two tokenizer files, by default those of the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(tokenizer or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def aligned_tokens(docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """``doc_id`` and the token groups of every text: the byte where each ends and its ids of both tokenizers.

    Null and empty texts, and texts that a tokenizer does not give back byte for
    byte, have no groups.  Repeated rows stay; other columns are not read.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*files)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = pair.groups(text.as_py()) if text.as_py() else None
                groups = []
                if found is not None:
                    a, b, a_group, b_group, ends = found
                    a_parts, b_parts = (np.split(ids, np.cumsum(np.bincount(group))[:-1]) for ids, group in ((a, a_group), (b, b_group)))
                    groups = [{"byte_end": end, "a": i, "b": j} for end, i, j in zip(ends, a_parts, b_parts)]
                yield pa.RecordBatch.from_pylist([{"doc_id": doc, "groups": groups}], schema=schema)

    group = pa.struct([("byte_end", pa.int32()), ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])
    schema = pa.schema([("doc_id", pa.int64()), ("groups", pa.list_(group))])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, f"doc_id long, {GROUPS}")


DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
ENTRIES = "documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string, entries: long>>"
BLOCK = f"{ENTRIES}, links array<long>, holders array<long>, entry_link array<int>, entry_times array<int>"


def alignment_weights(docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """How each document's tokens align, and how common its links are in all documents.

    ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and linked pairs of
    token occurrences.  ``groups_sha256``: digest of the groups, written as
    ``a1,a2|b1;a3|b2,b3``.  A link's weight is the number of documents in which its
    two ids are linked: ``count_sum`` adds the weights, ``n_best`` counts the links
    that have the highest weight of their A id.

    Null and empty texts, and texts that a tokenizer does not give back byte for
    byte, get zeros and an empty digest.  Repeated rows count as documents of
    their own.  Very long texts are read whole.

    Documents are packed into blocks, so that an id pair is shuffled once for each
    block and not for each document that holds it.
    """
    work = Workspace(docs.sparkSession, "token-alignment")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*files)
        for batch in batches:
            ids, texts, first, chars = batch.column("doc_id").to_pylist(), batch.column("text"), 0, 0
            for k, text in enumerate(texts):
                chars += len(text.as_py() or "")
                if chars >= BLOCK_CHARS or k == len(texts) - 1:
                    yield _block(pair, ids[first : k + 1], texts.slice(first, k + 1 - first))
                    first, chars = k + 1, 0

    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, BLOCK)
    blocks = work.save(packed.withColumn("block", F.monotonically_increasing_id()), "blocks", maxRecordsPerFile=FILE_BLOCKS)
    counts = blocks.select(F.inline(F.arrays_zip("links", "holders"))).groupBy("links").agg(F.sum("holders").alias("weight"))
    counts = work.save(counts, "weights")
    b_size = len(TokenizerPair(*files).b_bytes)
    a_id = F.floor(F.col("links") / b_size).alias("a_id")
    best = counts.groupBy(a_id).agg(F.max("weight").alias("highest"))
    rated = counts.select("*", a_id).join(best, "a_id").select("links", "weight", (F.col("weight") == F.col("highest")).alias("best"))
    found = blocks.select("block", F.posexplode("links").alias("place", "links")).join(rated, "links").select(F.col("block").alias("found_in"), "place", "weight", "best")
    documents = blocks.select("block", "documents", "entry_link", "entry_times")
    return documents.groupBy("block").cogroup(found.groupBy("found_in")).applyInArrow(_weigh, f"{DOCUMENT}, n_best long, count_sum long")


def _block(pair: TokenizerPair, ids: list[int | None], texts: pa.Array) -> pa.RecordBatch:
    """The documents of a block and, per document, the places of its links in the block's list of links."""
    split = [pair.split(text.as_py()) if text.as_py() else [] for text in texts]
    pair.know(chain.from_iterable(split))
    places = [[pair.places[word] for word in words] for words in split]
    del split
    doc, word = np.repeat(np.arange(len(ids)), [len(found) for found in places]), np.fromiter(chain.from_iterable(places), np.int64)
    # A text with a word that is not given back has no groups.
    lost = np.bincount(doc, pair.counts[word, 2] == 0, len(ids)) > 0
    digests = ["" if gone or not found else hashlib.sha256(";".join([pair.texts[k] for k in found]).encode()).hexdigest() for found, gone in zip(places, lost)]
    del places
    doc, word = doc[~lost[doc]], word[~lost[doc]]
    totals = np.stack([np.bincount(doc, pair.counts[word, k], len(ids)) for k in range(4)], 1).astype(np.int64)
    # Each document's words with their numbers, then the links of these words.
    n_words = max(len(pair.texts), 1)
    key, repeats = np.unique(doc * n_words + word, return_counts=True)
    doc, word = np.divmod(key, n_words)
    pair.met += np.bincount(word, minlength=len(pair.met))
    per_word = pair.counts[:, 4]
    n = per_word[word]
    at = _runs((np.cumsum(per_word) - per_word)[word], n)
    links, link = np.unique(pair.links[at, 0], return_inverse=True)
    key, entry = np.unique(np.repeat(doc, n) * max(len(links), 1) + link, return_inverse=True)
    total = np.bincount(entry, np.repeat(repeats, n) * pair.links[at, 1], len(key)).astype(np.int64)
    doc, link = np.divmod(key, max(len(links), 1))
    pair.tidy()
    fields = [pa.array(ids, pa.int64()), *(pa.array(totals[:, k]) for k in range(4)), pa.array(digests, pa.string()), pa.array(np.bincount(doc, minlength=len(ids)))]
    documents = pa.StructArray.from_arrays(fields, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "entries"])
    columns = [documents, pa.array(links), pa.array(np.bincount(link, minlength=len(links))), pa.array(link.astype(np.int32)), pa.array(total.astype(np.int32))]
    return pa.RecordBatch.from_arrays([_one_list(c) for c in columns], ["documents", "links", "holders", "entry_link", "entry_times"])


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _weigh(block: pa.Table, found: pa.Table) -> pa.Table:
    """A block's documents with the weights of their links."""
    flat = {name: block.column(name).combine_chunks().flatten() for name in ("documents", "entry_link", "entry_times")}
    weight, best = np.zeros(found.num_rows, np.int64), np.zeros(found.num_rows, np.int64)
    place = found.column("place").to_numpy()
    weight[place], best[place] = found.column("weight").to_numpy(), found.column("best").to_numpy()
    link, times = flat["entry_link"].to_numpy(), flat["entry_times"].to_numpy().astype(np.int64)
    documents = pa.Table.from_struct_array(flat["documents"])
    ends = np.cumsum(documents.column("entries").to_numpy())
    for name, value in (("n_best", best), ("count_sum", weight)):
        sums = np.concatenate([[0], np.cumsum(value[link] * times)])[np.concatenate([[0], ends])]
        documents = documents.append_column(name, pa.array(np.diff(sums)))
    return documents.drop_columns(["entries"])
