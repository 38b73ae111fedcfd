"""Licence notices in wrapped, commented and long paragraphs, set in text that is made up for these tests."""

from __future__ import annotations

import random
import textwrap

import pytest

from meterbook.llm.licences import NOTICES, STEP, _notice_terms, _telling_words, fit_licences, licence_notices

NOUNS = "river garden teacher market window letter bridge story winter village engine doctor music orange paper".split(" ")
VERBS = "finds sells paints follows releases distributes uses makes permits carries reads".split(" ")
ENDS = "in the morning,with great care,without any help,for a small price,under the old roof,and may return,to any person".split(",")
#: Licences whose names no training example holds.
UNSEEN = ["Licensed under the Zope Public License", "Released under the Open Data Commons Attribution License", "Distributed under the terms of the Ruby License"]


def prose(seed: int, sentences: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"The {draw.choice(NOUNS)} {draw.choice(VERBS)} a {draw.choice(NOUNS)} {draw.choice(ENDS)}." for _ in range(sentences))


@pytest.fixture(scope="module")
def trained(spark):
    docs = spark.createDataFrame([(k, prose(k, 40)) for k in range(60)], "doc_id long, text string")
    return docs, fit_licences(docs)


def found(spark, model, texts: list[str | None]) -> list[tuple]:
    # Extra columns bear names that the scan uses itself.
    rows = [(k, text, "x", 1.0) for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id int, text string, family string, probability double")
    return sorted((r.doc_id, r.paragraph, r.family) for r in licence_notices(table, model).collect())


def test_notices_are_found_however_they_are_wrapped(spark, trained):
    wanted = [(family, notice) for family, notices in NOTICES.items() for notice in notices] + [("unknown", notice) for notice in UNSEEN]
    texts, expected = [], []
    for k, (family, notice) in enumerate(wanted):
        for width in (60, 72, 79):
            header = "\n".join(f"# {line}" for line in textwrap.wrap(f"Copyright 2020 The Authors. {notice}.", width))
            texts.append(f"{prose(900 + k, 5)}\n#\n{header}\n \n{prose(990 + k, 5)}")
            expected.append((len(expected), 1, family))
    assert found(spark, trained[1], texts) == expected


def test_notices_are_found_inside_very_long_paragraphs(spark, trained):
    wanted = [(family, notices[-1]) for family, notices in NOTICES.items()]
    texts = [f"{prose(k, 400)} {notice}. {prose(k + 50, 400)}" for k, (_, notice) in enumerate(wanted)]
    assert found(spark, trained[1], texts) == [(k, 0, family) for k, (family, _) in enumerate(wanted)]


def test_ordinary_text_holds_no_notice(spark, trained):
    docs, model = trained
    assert licence_notices(docs, model).count() == 0
    assert found(spark, model, [None, "", " \n\n ", "12 + 3", "The license of the driver was lost.", prose(77, 2000)]) == []


def test_two_notices_of_a_paragraph_are_two_rows_and_repeated_rows_repeat(spark, trained):
    text = f"{NOTICES['MIT'][0]}. {prose(5, 60)} {NOTICES['MIT'][0]}. {prose(6, 60)} {UNSEEN[0]}."
    table = spark.createDataFrame([(None, text), (None, text), (3, NOTICES["BSD"][1])], "doc_id long, text string")
    rows = [(r.doc_id or 0, r.family) for r in licence_notices(table, trained[1]).collect()]
    assert sorted(rows) == [(0, "MIT")] * 4 + [(0, "unknown")] * 2 + [(3, "BSD")]


def test_empty_table(spark, trained):
    empty = trained[0].limit(0)
    assert licence_notices(empty, fit_licences(empty)).count() == 0


def test_every_notice_fits_a_window_and_half_of_it_holds_a_telling_word():
    for notice in (n for notices in NOTICES.values() for n in notices):
        terms, telling = _notice_terms(notice), _telling_words(notice)
        assert 2 * sum(telling.isdisjoint(t.split(" ")) for t in terms) < len(terms)
        assert len(notice.replace("/", " ").replace("-", " ").split()) <= STEP + 1
