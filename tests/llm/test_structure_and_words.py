"""Conversation repair, spelling variants and quality scores, on small rows made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest
from aerotab.llm import classifier, repair, variants

TURNS = "conv_id long, turn long, role string, text string, conv string"


def cheapest(letters):
    """Cost and audit by trying all edits with up to two insertions in each place."""
    best = None
    choices = [["K", "R", "D"] if letter.isalpha() else ["D"] for letter in letters]
    for edits in itertools.product(*choices):
        for gaps in itertools.product(["", "I", "II"], repeat=len(letters) + 1):
            state, cost, audit = "", 0, ""
            for gap, edit, letter in zip(gaps, [*edits, ""], [*letters, ""], strict=True):
                for _ in gap:
                    state, cost, audit = ("a" if state == "u" else "u"), cost + 2, audit + "I"
                audit += edit
                if edit == "D":
                    cost += 3
                elif edit:
                    wanted = "a" if state == "u" else "u"
                    kept = letter.lower()
                    if edit == "K" and kept != wanted and not (kept == "s" and state == ""):
                        break
                    state, cost = (kept if edit == "K" else wanted), cost + 2 * (edit == "R") + letter.isupper()
            else:
                if state in ("", "a"):
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_edits_are_cheapest():
    chance = random.Random(3)
    for _ in range(150):
        letters = "".join(chance.choices("suaxSUAX0123", weights=[2, 6, 6, 1, 1, 2, 2, 1, 1, 1, 1, 1], k=chance.randrange(1, 5)))
        cut = chance.randrange(1, len(letters) + 1)
        runs = [part for part in (letters[:cut], letters[cut:]) if part]
        assert repair.solve(runs) == cheapest(letters), letters
    cost, audit = repair.solve(["uaua" * 16] * 200)
    assert cost == 0 and audit == "K" * 12_800


def test_repaired_conversations(spark):
    long = [(5, n, "ua"[n % 2] == "u" and "user" or "assistant", f"turn {n}.") for n in range(300) if n != 150]
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "cut off"),
        (2, None, None, None), (3, 0, "system", "Rules!"), (None, 2, "assistant", "No user."), *long,
    ]
    turns = spark.createDataFrame([(*row, "own column") for row in rows], TURNS)
    repaired, report = repair.repair(turns)
    found = {r.conv_id: r for r in report.collect()}
    assert (found[1].gaps, found[1].duplicate, found[1].truncated, found[1].illegal, found[1].cost, found[1].audit) == (2, 1, 1, 1, 6, "KKDD")
    assert (found[2].blank, found[2].cost, found[2].audit) == (1, 3, "D") and found[3].audit == "D"
    assert found[None].audit == "IK" and (found[5].gaps, found[5].cost) == (1, 2)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.place, r.part)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[None] == ["user:", "assistant:No user."] and 2 not in texts
    assert [t[0] for t in texts[5]] == ["u", "a"] * 150
    ids = spark.createDataFrame([(1,), (2,), (5,), (9,), (None,)], "conv_id long")
    for r in repair.repair_report(turns, ids).collect():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(texts.get(r.conv_id, [])).encode()).hexdigest()
        assert r.conv_id != 9 or (r.audit, r.cost, r.gaps) == ("", 0, 0)
    assert repair.repair(turns.limit(0))[1].count() == 0


def test_near_words_equal_brute_force(spark, monkeypatch):
    # Small cells, so that words visit each other's.
    monkeypatch.setattr(variants, "CELL_WORDS", 64)
    chance = random.Random(8)
    words = {"".join(chance.choices("abcdéß", k=chance.randrange(5, 8))) for _ in range(900)} | {"straße", "strasse", "x" * 60}
    counts = {word: chance.choice([3, 4, 7, 9, 20, 55]) for word in sorted(words)}
    texts = [" ".join(f"{w.upper() if w.isascii() else w}," for w, n in counts.items() if n > k) for k in range(55)]
    docs = spark.createDataFrame([(t, n) for n, t in enumerate([*texts, None, "", "rare1words abcd"])], "text string, word int")
    found = {r.word: r for r in variants.spelling_variants(docs).collect()}
    assert {w: r.n for w, r in found.items()} == counts

    def near(a, b):
        short, long = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(long) == len(short) + 1 and any(long[:n] + long[n + 1:] == short for n in range(len(long)))

    form = {}
    for a in counts:
        close = [b for b in counts if near(a, b)]
        best = min(close, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 2 * counts[a] else None
        assert (found[a].n_near, found[a].form, found[a].form_n) == (len(close), form[a], form[a] and counts[form[a]]), a
    for word, row in found.items():
        while form[word]:
            word = form[word]
        assert row.root == word
    assert variants.spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("spoil", [str.upper, lambda t: re.sub(" ", "### ", t), lambda t: (t.split()[0] + " ") * 40])
def test_quality_of_unseen_words(spark, spoil):
    def prose(n):
        return " ".join("".join(random.Random(50 * n + k).choices("abcdefgh", k=5)) for k in range(40)).capitalize() + "."

    texts = [spoil(prose(n)) if n % 5 == 0 else prose(n) for n in range(300)] + ["", None]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(n, int(n % 5 > 0)) for n in range(300)] + [(None, 1), (7, None)], "doc_id long, quality int")
    rows = classifier.score(docs, classifier.train(docs, labels)).collect()
    assert all(r.predicted == int(r.doc_id % 5 > 0) for r in rows if r.doc_id < 300)
    assert len({r.score for r in rows if r.doc_id >= 300}) == 1
    plain = classifier.score(docs.limit(3), classifier.train(docs, labels.limit(0)))
    assert {r.score for r in plain.collect()} == {0.5} and classifier.score(docs.limit(0), classifier.train(docs, labels.limit(0))).count() == 0
