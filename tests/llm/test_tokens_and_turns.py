"""Token alignment, chat formatting and turn repair against brute force and exact round trips, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from meterbook.llm import token_alignment
from meterbook.llm.chat_format import ChatGrammar, conversation_digests, format_conversations, read_formatted
from meterbook.llm.token_alignment import TokenizerPair, aligned_tokens, alignment_weights, read_tokenizers
from meterbook.llm.turn_repair import Edits, faults, repair_conversations, repair_report, repair_turns

ROWS = "conv_id long, turn long, role string, text string, turns string"


@pytest.fixture(scope="module")
def files():
    return read_tokenizers()


def plain_groups(pair: TokenizerPair, text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups found by walking both token lists byte by byte."""
    if not text:
        return []
    a, b = pair.a.encode(f" {text}", add_special_tokens=False).ids, pair.b.encode(text)
    raw = f" {text}".encode()
    if b"".join(pair.a_bytes[k] for k in a) != raw or b"".join(pair.b_bytes[k] for k in b) != raw:
        return []
    found, group, a_end, b_end = [], ([], []), 0, 0
    while a or b:
        if a_end <= b_end and a:
            a_end += len(pair.a_bytes[a[0]])
            group[0].append(a.pop(0))
        else:
            b_end += len(pair.b_bytes[b[0]])
            group[1].append(b.pop(0))
        if a_end == b_end:
            found.append(group)
            group = ([], [])
    return found


def test_alignment_matches_a_walk_over_the_bytes(spark, files):
    # Made-up texts: characters of several bytes, control strings, odd white space, and U+2581, which one tokenizer reads as a space.
    parts = ["a", "word", "the", "ing", "é", "漢", "😀", "ﬁ", " ", "  ", "\n", "\t", " \n", "\r", "\x1c", "　", "▁", "<s>", "<|endoftext|>", "<0x41>", "'s", "12", "...", " " * 19, "a" * 17]
    chance = random.Random(1)
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 9))) for _ in range(400)]
    texts += [None, "", " ", texts[0], "same words here", "same words here", " ".join(texts[:50]) * 200]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)] + [(None, "no id", 1, "x"), (0, texts[0], 1, "x")], "doc_id long, text string, n_a int, block string")
    pair = TokenizerPair(*files)
    assert pair.by_word
    want, holders, highest = [], Counter(), Counter()
    for row in docs.collect():
        groups = plain_groups(pair, row.text)
        links = Counter((i, j) for a, b in groups for i in a for j in b)
        holders.update(links.keys())
        want.append((row.doc_id, groups, links))
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    expected = []
    for doc_id, groups, links in want:
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected.append((
            doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
            sum(n for link, n in links.items() if holders[link] == highest[link[0]]), sum(n * holders[link] for link, n in links.items()),
        ))
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(alignment_weights(docs, files).collect()) == order(expected)
    whole = aligned_tokens(docs.where("doc_id < 30"), files).collect()
    assert order((r.doc_id, [(g.a, g.b) for g in r.groups]) for r in whole) == order((d, g) for d, g, _ in want if d is not None and d < 30)
    assert all(r.groups[-1].byte_end == len(f" {texts[r.doc_id]}".encode()) for r in whole if r.groups)
    assert alignment_weights(docs.limit(0), files).count() == 0


def test_known_words_keep_to_their_memory(files, monkeypatch):
    # Made-up words, most of them in one text only.
    monkeypatch.setattr(token_alignment, "WORD_MEMORY", 2_000_000)
    chance, pair = random.Random(5), TokenizerPair(*files)
    word = lambda: "".join(chance.choices("aeinrst", k=9))
    texts = [" ".join(["often", *(word() for _ in range(300)), "often"]) for _ in range(100)]
    tracemalloc.start()
    try:
        for k in range(0, 100, 5):
            block = token_alignment._block(pair, list(range(5)), pa.array(texts[k : k + 5]))
            for text, found in zip(texts[k : k + 5], block.column("documents")[0].as_py()):
                groups = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in plain_groups(pair, text))
                assert found["groups_sha256"] == hashlib.sha256(groups.encode()).hexdigest()
        del block, found, groups
        assert tracemalloc.get_traced_memory()[0] < 3_000_000
    finally:
        tracemalloc.stop()
    assert "often" in pair.places and len(pair.places) < 10_000


def test_blocks_are_spread_over_files(spark, files):
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 2)
    try:
        docs = spark.range(100).selectExpr("id AS doc_id", "concat('text ', id) AS text").coalesce(1)
        weights = alignment_weights(docs, files)
        saved = [spark.read.parquet(path).count() for path in weights.inputFiles() if "/blocks-" in path]
        assert weights.count() == 100 and sum(saved) == 50 and max(saved) <= 16
    finally:
        spark.conf.set(batch, before)


def test_formatted_conversations_are_read_back(spark):
    # Made-up turns that hold marks, escaped marks and parts of marks.
    parts = ["[INST]", "[/INST]", "</s>", "<s>", "<\\s>", "<\\\\/s>", "<", "[", "\\", "/s>", "a", "\n", "[TEXT]", "ROLE]", "[\\ROLE]"]
    chance, grammar = random.Random(2), ChatGrammar()
    for _ in range(3000):
        roles = chance.choices(["user", "assistant", "system", "tool", "", "[INST]", "<\\s>"], k=chance.randint(0, 4))
        turns = [(role, "".join(chance.choices(parts, k=chance.randint(0, 5)))) for role in roles]
        formatted, places = grammar.format(turns)
        assert grammar.parse(formatted) == turns
        assert [grammar.unescape(formatted[a:b]) for _, a, b in places] == [text for _, text in turns]
    assert grammar.format([("user", "plain \\ [text]")])[0] == "[INST]plain \\ [text][/INST]"
    assert [grammar.parse(text) for text in ("x", "[INST]x", "[INST]x</s>", "[ROLE]x[/ROLE]", "[TEXT]x[/TEXT]")] == [None] * 5
    rows = [(1, 1, "assistant", "</s>é", "x"), (1, 0, "user", "hi", "x"), (1, None, None, None, "x"), (1, 2, "assistant", "b", "x"), (1, 2, "assistant", "b", "x"), (2, 0, "user", "w " * 50_000, "x"), (None, 0, "user", "", "x")]
    table = spark.createDataFrame(rows, ROWS)
    read = {r.conv_id: r for r in read_formatted(format_conversations(table)).collect()}
    assert [tuple(t) for t in read[1].turns] == [("", ""), ("user", "hi"), ("assistant", "</s>é"), ("assistant", "b"), ("assistant", "b")]
    assert read[1].learned == ["</s>é", "b", "b"] and read[2].turns[0].text == "w " * 50_000 and read[None].learned == []
    digests = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert (digests[1].loss_chars, digests[1].loss_sha256) == (7, hashlib.sha256("</s>ébb".encode()).hexdigest())
    assert digests[2].turns_sha256 == hashlib.sha256(f"user\n{'w ' * 50_000}\n".encode()).hexdigest()
    assert conversation_digests(table.limit(0)).count() == 0


def every_repair(turns: list[tuple[str, str]], inserts: int = 3) -> tuple[int, str]:
    """The cheapest edits found by trying all of them."""
    found, best = faults(turns), []

    def go(k: int, roles: str, cost: int, audit: str, left: int) -> None:
        if best and cost > best[0][0]:
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best[:] = [min([*best, (cost, audit)])]
        if left:
            for role in "ua":
                go(k, roles + role, cost + 5, audit + "I", left - 1)
        if k < len(turns):
            go(k + 1, roles, cost + 2, audit + "D", left)
            if found[k] not in ("blank", "duplicate"):
                extra = 5 if found[k] == "truncated" else 0
                go(k + 1, roles + turns[k][0][:1], cost + extra, audit + "K", left)
                for role in "ua":
                    go(k + 1, roles + role, cost + extra + 1, audit + "R", left)

    go(0, "", 0, "", inserts)
    return best[0]


def test_repairs_are_the_cheapest_and_sort_first():
    # Made-up conversations with all kinds of damage.
    chance = random.Random(3)
    for _ in range(600):
        turns = [(chance.choice(["user", "assistant", "system", "user", "assistant", " "]), chance.choice(["a.", "b!", "c", "", "d?", "e.", "f."])) for _ in range(chance.randint(0, 6))]
        done = repair_turns(turns)
        assert (done.cost, done.audit) == every_repair(turns), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in done.turns))


def test_edit_lists_compare_like_strings():
    def edits(letters: str) -> Edits:
        node = Edits()
        for letter in letters:
            node = Edits(node, letter)
        return node

    chance = random.Random(4)
    for _ in range(2000):
        a, b = ("".join(chance.choices("DK", k=chance.randint(0, 7))) for _ in range(2))
        assert edits(a).before(edits(b)) == (a < b) and edits(a).letters() == a


def test_conversations_are_repaired_and_reported(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi.", "x"), (1, 1, "user", "Hi.", "x"), (1, 4, "user", "Yes?", "x"),
        (2, None, "user", None, "x"), (3, None, None, "Text.", "x"), (None, 0, "user", "No id.", "x"),
    ]
    table = spark.createDataFrame(rows, ROWS)
    done = {r.conv_id: r for r in repair_conversations(table).collect()}
    one = done[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 0, 2, 3, "KKDR")
    assert [tuple(t) for t in one.turns] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Yes?")]
    assert (done[2].gaps, done[2].blank, done[2].audit, done[3].audit, done[None].audit) == (0, 1, "D", "D", "D")
    ids = table.unionByName(spark.createDataFrame([(9, 0, "user", "Gone.", "x")], ROWS))
    report = {r.conv_id: r for r in repair_report(table, ids).collect()}
    assert report[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Yes?").hexdigest()
    assert (report[9].cost, report[9].audit, report[9].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert len(report) == 5 and repair_report(table.limit(0), table.limit(0)).count() == 0
