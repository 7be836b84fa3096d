"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from linkrank.llm import phrases
from tests.llm.conftest import SCHEMA


def expected_phrases(rows, least, per_language):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        candidates = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        longest = Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    inner = phrase[at : at + size]
                    longest[inner] = max(longest[inner], a)
        scored = []
        for phrase, a in candidates.items():
            if phrase in longest and 100 * longest[phrase] >= 80 * a:
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]], k) for k in range(1, len(phrase))]
            score, _, left, right = min((2000000 * a // (left + right), k, left, right) for left, right, k in cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_language], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.mark.parametrize(("least", "per_language", "most_bits"), [(30, 2000, 27), (5, 40, 6)])
def test_collocations_against_plain_counting(spark, odd_rows, no_docs, monkeypatch, least, per_language, most_bits):
    monkeypatch.setattr(phrases, "MOST_BITS", most_bits)  # a full bitmap lets everything pass
    draw = random.Random(3)
    words = ["New", "york", "city", "é", "Ünder", "z😀", "the", "of", "a\x00b", "(x)", *[f"w{i}" for i in range(40)]]
    fixed = ["new york city hall", "the of", "É é é é é é", "new york"]
    texts = []
    for _ in range(700):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else draw.choice(words[: draw.choice([6, 50])]) for _ in range(30)]
        texts.append("".join(part + draw.choice([" ", " ", " ", "\t ", ". ", "\r\n", ",", "\v"]) for part in parts))
    rows = [(i, text, draw.choice(["en", "de", None]), *[None] * 5) for i, text in enumerate(texts)]
    rows += odd_rows
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), least=least, per_language=per_language)
    expected = expected_phrases([row[1:3] for row in rows], least, per_language)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len(expected) > 50
    if least == 30:
        assert phrases.collocations(no_docs).count() == 0


def test_windows_are_dealt_out_by_their_first_two_words(spark, odd_rows):
    """So all longer prefixes are added up where the windows are, and whole windows are shuffled only once."""
    counts = phrases.phrase_counts(spark.createDataFrame(odd_rows, SCHEMA), "text", "lang", 1)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert any("word_2" in line for line in dealt) and not any("word_3" in line for line in dealt)
