"""Passages that repeat across documents are cut once, whatever stands before them."""

from __future__ import annotations

import numpy as np
import pytest

from riskhouse.llm import text_hashes
from riskhouse.llm.repeated_passages import chunk_ends, remove_repeated_passages


def words(seed, count):
    draw = np.random.default_rng(seed)
    return " ".join("".join(map(chr, draw.integers(97, 123, draw.integers(2, 9)))) for _ in range(count))


def cleaned(spark, rows, schema="doc_id long, text string"):
    return {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, schema)).select("doc.doc_id", "text", "cuts").collect()}


def test_passage_is_cut_from_all_but_the_first(spark):
    passage, short = words(0, 60), words(1, 30)
    rows = [(i, f"{words(10 + i, 7 * i + 3)} {passage} {words(50 + i, 20)}\n{short}") for i in range(20)]
    rows += [(100, words(90, 300)), (101, ""), (102, None), (103, "é" * 50_000), (104, "one")]
    got = cleaned(spark, rows)
    assert len(got) == len(rows)
    assert got[0].text == rows[0][1] and not got[0].cuts
    for i in range(1, 20):
        left, body = got[i].text, rows[i][1].encode()
        assert passage not in left and short in left
        assert left.startswith(words(10 + i, 7 * i + 3)) and len(got[i].cuts) == 1
        span = got[i].cuts[0]
        assert body[span.start : span.start + span.length].decode().strip() in passage
    for i, text in rows[20:]:
        assert got[i].text == text and not got[i].cuts


def test_copies_and_repeated_rows(spark):
    text = words(3, 200)
    got = cleaned(spark, [(1, text, 0), (1, text, 0), (2, text, 0)], "doc_id long, text string, repeats int")
    assert got[1].text == text and got[2].text == ""
    assert cleaned(spark, []) == {}
    short = cleaned(spark, [(1, "two words"), (2, "two words"), (3, " "), (4, " ")])
    assert [short[i].text for i in (1, 2, 3, 4)] == ["two words", "two words", " ", " "]


def test_passages_are_measured_and_cut_exactly(spark):
    rows, left = [], {}
    for count in (45, 49, 50, 51, 55, 58):
        passage = words(count, count)
        for i in range(40):
            doc, before, after = 1000 * count + i, words(5000 + 97 * count + i, i), words(9000 + 89 * count + i, 40 - i)
            rows.append((doc, f"{before} {passage} {after}"))
            left[doc] = f"{before}  {after}" if i and count >= 50 else rows[-1][1]
    assert {doc: row.text for doc, row in cleaned(spark, rows).items()} == left


def test_passages_within_one_text(spark):
    passage, between = words(5, 70), words(6, 9)
    got = cleaned(spark, [(1, f"{passage} {between} {passage}"), (2, "la " * 200)])
    assert got[1].text == f"{passage} {between} "
    assert got[2].text.split() == ["la"] * 50


def test_chunks_resist_insertions():
    tail = words(4, 400).encode()
    found = []
    for text in (tail, b"new start, " + tail):
        body, bounds = np.frombuffer(text, np.uint8), np.array([0, len(text)])
        _, ends, first = text_hashes.words(body, bounds)
        found.append(set(chunk_ends(body, bounds, ends, first, 50)))
    plain, moved = found
    assert len(plain) > 40 and len({end + 2 for end in plain} - moved) <= 2


def brute_force(rows, min_words):
    """The words left of each text when every window is compared with all before it."""
    first, left = {}, {}
    for doc, text in sorted(rows):
        listed = text.split(" ")
        cut = set()
        for nth in range(len(listed) - min_words + 1):
            place = first.setdefault(tuple(listed[nth : nth + min_words]), (doc, nth))
            if place[0] != doc or nth >= place[1] + min_words:
                cut.update(range(nth, nth + min_words))
        left[doc] = [word for i, word in enumerate(listed) if i not in cut]
    return left


@pytest.mark.parametrize("min_words,letters", [(8, 2), (50, 1), (50, 6)])
def test_equals_a_comparison_of_all_windows(spark, min_words, letters):
    draw = np.random.default_rng(min_words + letters)
    known = ["".join(map(chr, draw.integers(97, 123, letters))) for _ in range(40)]
    source = draw.choice(known, 40 * min_words)
    rows = []
    for doc in range(150):  # runs of the source, of about a passage's length, between other words
        text = []
        for _ in range(4):
            start, length = draw.integers(0, 38 * min_words), draw.integers(min_words // 2, 2 * min_words)
            text += [*source[start : start + length], *draw.choice(known, draw.integers(0, 5))]
        rows.append((doc, " ".join(text)))
    got = {r.doc_id: r.text.split() for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words).select("doc.doc_id", "text").collect()}
    assert got == brute_force(rows, min_words)


def test_null_ids_come_first(spark):
    text = words(8, 60)
    got = remove_repeated_passages(spark.createDataFrame([(1, text), (None, text)], "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in got.select("doc.doc_id", "text").collect()} == {(None, text), (1, "")}
