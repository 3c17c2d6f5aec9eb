"""Phrase mining against counting every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from kiez.llm import phrases

SCHEMA = "text string, lang string, phrase string, n string"
# Invented words, some joined by characters that don't part words.
WORDS = ["ola", "Brim", "tesk", "é", "日本", "a\xa0b", "x\x00", "vonda-kirr", "ÉPLU", "(sont"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    some = lambda: "".join(min(rng.choices(WORDS, k=2), key=len) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", ".", "\x0b"]) for _ in range(rng.randint(0, 60)))
    out = [(some(), rng.choice(["aa", "bb", "bb", None]), "p", "n") for _ in range(300)]
    return out + [(None, "aa", None, None), ("", None, None, None), ("  \t\n..", "cc", None, None), ("ola " * 9000, "bb", "p", "n"), out[0], out[0], ("w" * 50_000, "aa", "p", "n")]


def brute_force(rows, min_count, share, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= share * f[p[i:j]]}
        found = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_equal_a_full_count(spark, rows, top, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 3000)
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA), min_count=8, top=top)
    want = brute_force(rows, 8, 80, top)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 20


def test_a_useless_sample_changes_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    want = sorted(map(tuple, phrases.mine_phrases(docs, min_count=8).collect()))
    monkeypatch.setattr(phrases, "SAMPLE_PERCENT", 0)
    monkeypatch.setattr(phrases, "SLOTS", 2**15)  # and a filter with many wrong bits
    assert sorted(map(tuple, phrases.mine_phrases(docs, min_count=8).collect())) == want


def test_no_texts(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
